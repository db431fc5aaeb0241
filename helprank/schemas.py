"""Schema definitions for the source tables and the snapshots extracted from them."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampType()


def _table(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_USER_FIELDS = dict(
    id=_LONG,
    username=_STRING,
    email=_STRING,
    address=_STRING,
    city=_STRING,
    country=_STRING,
    phone=_STRING,
    display_name=_STRING,
    district=_STRING,
    occupation=_STRING,
    date_of_birth=DateType(),
)
_REQUEST_FIELDS = dict(
    id=_LONG, district=_STRING, price=_DOUBLE, title=_STRING, description=_STRING
)
_CALL_FIELDS = dict(call_id=_LONG, called_at=_TIMESTAMP)
_TENSOR_ROW_FIELDS = dict(
    model_version=_STRING, tensor=_STRING, row_no=_INT, weights=ArrayType(FloatType())
)

DATABASE_TABLES = {
    "app_users": _table(**_USER_FIELDS, gender=_STRING),
    "interests": _table(user_id=_LONG, category_id=_LONG),
    "categories": _table(id=_LONG, name=_STRING),
    "help_requests": _table(**_REQUEST_FIELDS, category=_STRING, is_taken=_BOOLEAN),
    "help_request_categories": _table(help_request_id=_LONG, category_id=_LONG),
    "user_actions": _table(
        user_id=_LONG,
        help_request_id=_LONG,
        action_type=_STRING,
        created_at=_TIMESTAMP,
        stored_at=_TIMESTAMP,
    ),
}

SOURCE_TABLES = {
    **DATABASE_TABLES,
    "page_calls": _table(
        **_CALL_FIELDS, user_id=_LONG, page_start=_LONG, page_end=_LONG
    ),
    "new_user_calls": _table(
        **_CALL_FIELDS, body=_STRING, page_start=_LONG, page_end=_LONG
    ),
    "release_calls": _table(
        **_CALL_FIELDS,
        model_name=_STRING,
        user_data_name=_STRING,
        help_request_data_name=_STRING
    ),
    "request_archive": _table(file_path=_STRING, csv_text=_STRING),
    "training_history": _table(
        run_id=_LONG, epoch=_INT, loss=_DOUBLE, val_loss=_DOUBLE
    ),
    "help_request_times": _table(
        help_request_id=_LONG, posted_at=_TIMESTAMP, taken_at=_TIMESTAMP
    ),
    "model_weights": _table(**_TENSOR_ROW_FIELDS),
    "model_exports": _table(**_TENSOR_ROW_FIELDS),
}

USER_PROFILE_SCHEMA = _table(
    **_USER_FIELDS, age=_LONG, gender=_STRING, user_interest=_STRING
)
REQUEST_PROFILE_SCHEMA = _table(**_REQUEST_FIELDS, is_taken=_BOOLEAN, category=_STRING)
TRAINING_SET_SCHEMA = _table(
    user_id=_LONG,
    help_request_id=_LONG,
    action_rate=_INT,
    age=_LONG,
    user_district=_STRING,
    gender=_STRING,
    user_interest=_STRING,
    category=_STRING,
    title=_STRING,
    description=_STRING,
    help_request_district=_STRING,
    price=_DOUBLE,
)

# Key columns of a user-request pair. Each name also identifies its side of the pair.
USER_ID = "user_id"
REQUEST_ID = "help_request_id"
PAIR_KEYS = [USER_ID, REQUEST_ID]
