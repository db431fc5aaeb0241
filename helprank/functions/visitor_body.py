"""Strict parsing of the JSON body of a visitor's API call.

Spark's JSON functions accept trailing text after the object, so they cannot validate that a body is well-formed.
Simple bodies (flat objects of unescaped strings and integers) take a fast path that uses regexes in the JVM.
Bodies with escapes, decimals, nesting or syntax errors fall back to a full parser in Python.
"""

import json
import re
from decimal import Decimal, InvalidOperation

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = r"[ \t\r\n]*+"
_PLAIN_TEXT = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_VALUE = rf"(?:{_PLAIN_TEXT}|-?(?:0|[1-9][0-9]*+)|null|true|false)"
_MEMBER = rf"{_SPACE}{_PLAIN_TEXT}{_SPACE}:{_SPACE}{_PLAIN_VALUE}{_SPACE}"
_SIMPLE_JSON_OBJECT = (
    rf"\A{_SPACE}\{{(?:{_MEMBER}(?:,{_MEMBER})*+|{_SPACE})\}}{_SPACE}\z"
)

_DIGITS = re.compile(r"-?[0-9]+")
_TEXT_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[][{}])', re.DOTALL)


def visitor_profile(body: Column) -> Column:
    """Parse the body into a struct of `age`, `gender` and `user_district`, or null if it is not a single JSON object.

    A field is null if its key is missing or its value has the wrong type. For duplicate keys, the last value is used.
    """

    @F.arrow_udf("struct<age: bigint, gender: string, user_district: string>")
    def decode_fallback(bodies: pa.Array) -> pa.Array:
        profile_type = pa.struct(
            {"age": pa.int64(), "gender": pa.string(), "user_district": pa.string()}
        )
        encoded = pc.dictionary_encode(bodies)
        return pa.array(
            [_decode(text) for text in encoded.dictionary.to_pylist()], profile_type
        ).take(encoded.indices)

    is_simple = body.rlike(_SIMPLE_JSON_OBJECT)
    return F.when(is_simple, _decode_simple_json(body)).otherwise(
        decode_fallback(F.when(~is_simple, body))
    )


def _decode_simple_json(body: Column) -> Column:
    def extract_field(key: str, pattern: str) -> Column:
        # Strings in a simple body never contain quotes, so this cannot match inside a string.
        matches = F.regexp_extract_all(
            body, F.lit(rf'"{key}"{_SPACE}:{_SPACE}({_PLAIN_VALUE})')
        )
        return F.get(
            F.regexp_extract_all(
                F.try_element_at(matches, F.lit(-1)), F.lit(rf"\A{pattern}\z")
            ),
            0,
        )

    return F.struct(
        extract_field("age", '"?(-?[0-9]++)"?').try_cast("bigint").alias("age"),
        extract_field("gender", '"([^"]*+)"').alias("gender"),
        extract_field("userDistrict", '"([^"]*+)"').alias("user_district"),
    )


def _decode(body: str) -> tuple | None:
    try:
        fields = _parse_json(_collapse_nested_json(body))
    except ValueError:
        return None
    if not isinstance(fields, dict):
        return None
    return (
        _coerce_int(fields.get("age")),
        _coerce_text(fields.get("gender")),
        _coerce_text(fields.get("userDistrict")),
    )


def _parse_json(text: str) -> object:
    return json.loads(
        text,
        parse_int=_parse_number,
        parse_float=_parse_number,
        parse_constant=_reject_constant,
    )


def _collapse_nested_json(body: str) -> str:
    """Validate each nested array or object and replace it with `[]`, so deep nesting cannot overflow the call stack."""
    stack = [[]]
    for token in _TEXT_OR_BRACKET.split(body):
        if token in ("[", "{"):
            stack.append([])
        stack[-1].append(token)
        if token in ("]", "}") and len(stack) > 2:
            _parse_json("".join(stack.pop()))
            stack[-1].append("[]")
    if len(stack) > 2:
        raise ValueError("a list or object is left open")
    return "".join(token for level in stack for token in level)


def _parse_number(literal: str) -> Decimal | None:
    try:
        return Decimal(literal)
    except InvalidOperation:
        return None


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _coerce_int(value: object) -> int | None:
    if isinstance(value, str) and _DIGITS.fullmatch(value):
        value = Decimal(value)
    if (
        isinstance(value, Decimal)
        and -(2**63) <= value < 2**63
        and value == value.to_integral_value()
    ):
        return int(value)
    return None


def _coerce_text(value: object) -> str | None:
    # JSON escapes can produce lone surrogates, which UTF-8 cannot encode; replace them with '?'.
    return value.encode(errors="replace").decode() if isinstance(value, str) else None
