"""Column expressions that split RFC 4180 CSV text into records and fields.

`from_csv` reads one record and pads or truncates it to the schema, which hides malformed records. These
expressions preserve every record and field. The patterns use possessive quantifiers, so they never
backtrack and use constant stack space on fields of any length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"[^"]*+")*+(?:[^,\r]++|\r(?!\n))*+'
_NEXT_RECORD = rf"\G(?!\z)({_FIELD}(?:,{_FIELD})*+)(?:\r\n|\z)"
_NEXT_FIELD = rf"\G({_FIELD}),"

# The pattern a field must match for each type, ordered from the narrowest type to the widest.
TYPE_PATTERNS = {
    "integer": r"\A-?[0-9]++\z",
    "double": r"\A[-+]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][-+]?[0-9]++)?\z",
    "boolean": r"\A(?:True|False)\z",
}


def csv_records(text: Column) -> Column:
    """Split CSV text into records on CRLFs outside quotes, preserving the quoting."""
    return F.regexp_extract_all(text, F.lit(_NEXT_RECORD))


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields; empty fields become null."""
    return F.transform(
        F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_NEXT_FIELD)), _unquote
    )


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = field.startswith('"') & field.endswith('"')
    return F.when(field.isin("", '""'), None).when(is_quoted, unquoted).otherwise(field)
