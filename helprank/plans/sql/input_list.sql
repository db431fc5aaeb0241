-- The nine inputs of the model.
['age', 'price', 'user_district', 'gender', 'user_interest', 'category', 'title', 'description',
 'help_request_district']
