import csv
import io
import itertools
import random
from datetime import UTC, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from helprank.functions import encoding, stamps, values, visitor_body
from helprank.functions.csv_text import csv_fields, csv_records
from helprank.functions.visitor_body import visitor_profile
from helprank.model.spec import DISTRICTS
from tests.made_up import INF, NAN


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type, inputs):
        df = spark.createDataFrame([(value,) for value in inputs], f"value {data_type}")
        return df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()

    return evaluate


def test_action_types_match_exactly(apply):
    action_types = [
        "dislike",
        "view",
        "like",
        "bookmark",
        "commit",
        "Like",
        "view ",
        None,
    ]
    assert apply(values.action_rate, "string", action_types) == [
        0,
        3,
        6,
        7,
        10,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("kind", "inputs", "filled"),
    [
        ("double", [NAN, -INF, None, -1.5], [0, 0, 0, -1.5]),
        ("bigint", [None, -3], [0, -3]),
        ("string", [None, "NA"], ["", "NA"]),
    ],
)
def test_fill_by_type(apply, kind, inputs, filled):
    assert apply(lambda value: values.fill_by_type(value, kind), kind, inputs) == filled


def test_vocabulary_code(apply):
    districts = ["Islands", "Eastern", "eastern", "Elsewhere", "", None]
    assert apply(
        lambda text: encoding.vocabulary_code(text, DISTRICTS), "string", districts
    ) == [0, 15, -1, -1, -1, -1]


def test_hash_code(apply):
    assert apply(
        lambda text: encoding.hash_code(text, 300), "string", ["搬屋 help", "", None]
    ) == [61, -1, -1]


def test_range_code_lower_bound_is_inclusive(apply):
    ages = [-5, 0, 9, 10, 45, 90, 120]
    assert apply(
        lambda age: encoding.range_code(age, range(10, 100, 10)), "bigint", ages
    ) == [0, 0, 0, 1, 4, 9, 9]


@pytest.mark.parametrize("sizes", [(3, 2, 4), (300, 200, 4)], ids=["listed", "hashed"])
def test_lookup_and_hashed_feature_crosses_give_same_buckets(apply, sizes):
    combinations = list(itertools.product(range(-1, 3), range(-1, 2), range(-1, 4)))
    codes = apply(
        lambda row: encoding.cross_code([row[0], row[1], row[2]], sizes, 20),
        "array<int>",
        combinations,
    )
    assert codes == [
        encoding.cross_bucket(combination, 20) for combination in combinations
    ]


def test_embedding_lookup_returns_zeros_for_missing_code(apply):
    embeddings = np.array([[0.1, 0.2], [0.3, 1e-300]])
    assert apply(
        lambda code: encoding.embedding_lookup(code, embeddings), "int", [1, -1]
    ) == [[0.3, 1e-300], [0, 0]]


@pytest.mark.parametrize("inclusive", [True, False])
def test_count_thresholds_below_is_exact_at_every_threshold(apply, inclusive):
    thresholds = np.arange(199) / 199
    scores = np.concatenate(
        [
            thresholds,
            np.nextafter(thresholds, 2),
            np.nextafter(thresholds, -2),
            [-1e300, 1e300],
        ]
    )
    counts = apply(
        lambda score: values.count_thresholds_below(
            score, 199, 198, inclusive=inclusive
        ),
        "double",
        scores.tolist(),
    )
    assert (
        counts
        == np.searchsorted(
            thresholds, scores, "right" if inclusive else "left"
        ).tolist()
    )


def test_timestamp_format_is_day_first_and_utc(apply):
    instant = datetime(2024, 6, 1, 7, 0, 5, tzinfo=timezone(timedelta(hours=8)))
    assert stamps.format_timestamp(instant) == "31052024_230005"
    assert stamps.instant_of("31052024_230005") == instant
    invalid_timestamps = ["30022024_000000", "01012024_240000", "01012024_000060", ""]
    assert apply(
        stamps.stamp_time, "string", ["31052024_230005", *invalid_timestamps]
    ) == [instant, None, None, None, None]


def test_hour_start_floors_pre_epoch_timestamps(apply):
    assert apply(
        stamps.hour_start, "timestamp", [datetime(1969, 12, 31, 23, 59, tzinfo=UTC)]
    ) == [datetime(1969, 12, 31, 23, tzinfo=UTC)]


def test_without_extension(apply):
    assert apply(
        stamps.without_extension, "string", ["0102.zip", ".zip", "ab", None]
    ) == ["0102", "", "", None]


def test_csv_parsing_matches_standard_library(apply):
    rng = random.Random(1)

    def random_field() -> str:
        return "".join(
            rng.choices(
                ['"', ",", "\r", "\n", "\r\n", " ", "a", "\\", "😅"], k=rng.randrange(5)
            )
        )

    files = [
        [
            [random_field() for _ in range(rng.randint(2, 5))]
            for _ in range(rng.randrange(6))
        ]
        for _ in range(300)
    ]
    files.append([['",\r\n' * 200_000, "x" * 1_000_000]])
    csv_texts = []
    for records in files:
        csv.writer(buffer := io.StringIO(newline="")).writerows(records)
        csv_texts.append(buffer.getvalue())
    actual = apply(
        lambda text: F.transform(csv_records(text), csv_fields), "string", csv_texts
    )
    assert actual == [
        [[value or None for value in record] for record in records] for records in files
    ]


def test_unescaped_quote_does_not_merge_adjacent_records(apply):
    # Synthetic input that violates the CSV quoting rules.
    assert apply(csv_records, "string", ['5" nail,a\r\n6" nail,b']) == [
        ['5" nail,a', '6" nail,b']
    ]


# Synthetic JSON literals, most of them deliberately invalid, mapped to the expected age.
AGES = {
    "45": 45,
    "45.000": 45,
    "4.5e1": 45,
    '"-045"': -45,
    "9223372036854775807": 2**63 - 1,
    "9223372036854775807.0": 2**63 - 1,
    "-9223372036854775808": -(2**63),
    **dict.fromkeys(
        [
            "9223372036854775808",
            "45.00000000000000000000000000000001",
            "1e999999999999999999999",
        ]
    ),
    **dict.fromkeys(
        [
            "9" * 5000,
            '"45.0"',
            '"+45"',
            '" 45"',
            '"45\\n"',
            '"٤٥"',
            '""',
            "true",
            "null",
            "[45]",
        ]
    ),
}


def test_age_must_be_a_64_bit_integer(apply):
    profiles = apply(
        visitor_profile, "string", [f'{{"age": {literal}}}' for literal in AGES]
    )
    assert [profile["age"] for profile in profiles] == list(AGES.values())


def test_request_body_must_be_strict_json(apply):
    # Synthetic request bodies that lenient parsers either accept or crash on.
    bodies = [
        "{'age': 1}",
        '{"age": 1,}',
        '{"age": NaN}',
        '{"age": 01}',
        "{} {}",
        '{"a": "\t"}',
        "{age: 1}",
    ]
    bodies.append("[" * 100_000)
    assert apply(visitor_profile, "string", bodies) == [None] * len(bodies)


def test_unpaired_surrogate_does_not_fail_job(apply):
    assert (
        apply(visitor_profile, "string", ['{"gender": "\\ud83d"}'])[0]["gender"] == "?"
    )


def test_simple_bodies_bypass_python_decoder_with_same_result(apply, monkeypatch):
    # Synthetic request bodies with duplicate keys or keys that also appear as values.
    bodies = [
        '{"age": 31, "gender": "Female", "userDistrict": "North"}',
        "\n{ }",
        '{"age":"7","age":null}',
    ]
    bodies += [
        '{"x": "age", "age" : "-07", "gender": "}{,: 沙", "gender": "", "userDistrict": 1}',
        '{"page": 3}',
    ]
    bodies += [
        '{"gender": "userDistrict", "age": 99999999999999999999}',
        '{"age": "1 ", "gender": true}',
    ]
    expected = list(map(visitor_body._decode, bodies))
    monkeypatch.setattr(visitor_body, "_decode", None)
    assert [
        tuple(profile.values()) for profile in apply(visitor_profile, "string", bodies)
    ] == expected


def test_deeply_nested_json_is_accepted_unless_malformed(apply):
    # Synthetic request bodies.
    bodies = [
        '{"extra": %s, "age": 3}' % ('[{"a":' * 20_000 + innermost + "}]" * 20_000)
        for innermost in ('"]"', "1,", "[1[]]")
    ]
    assert [
        profile and profile["age"]
        for profile in apply(visitor_profile, "string", bodies)
    ] == [3, None, None]
