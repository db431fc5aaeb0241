SELECT DISTINCT * FROM training_history WHERE epoch % 10 = 0
