"""Synthetic source tables for the tests. All users, requests and malformed strings are fictional."""

import csv
import io
import random
import shutil
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from helprank.schemas import REQUEST_PROFILE_SCHEMA, SOURCE_TABLES

NAN, INF = float("nan"), float("inf")
LOWEST, HIGHEST = -(2**63), 2**63 - 1

TEXTS = [
    *(
        None,
        "",
        " ",
        " padded ",
        "NA",
        "None",
        "null",
        "007",
        "#first",
        "a,b",
        "tab\tbed",
    ),
    *('"', '""', '"quoted"', 'a" ,b', "back\\slash\\", '\\"', '\0"'),
    *(
        "one\ntwo",
        "one\r\ntwo",
        "one\rtwo",
        "\r\n",
        "搬屋 😅",
        "café",
        "café",
        'long "line",\r\n' * 3000,
    ),
]
DISTRICTS = [
    "Eastern",
    "Eastern",
    "North",
    "Islands",
    "Wan Chai",
    "eastern",
    "North ",
    "Elsewhere",
    "",
    None,
]
GENDERS = ["Male", "Female", "Male", "Female", "male", "", None]
PRICES = [
    100.0,
    100.0,
    250.5,
    0.1 + 0.2,
    0.0,
    -0.0,
    -50.0,
    1e12,
    5e-324,
    NAN,
    INF,
    -INF,
    None,
]
ACTION_TYPES = [
    "dislike",
    "view",
    "view",
    "like",
    "bookmark",
    "commit",
    "share",
    "Like",
    "view ",
    "",
    None,
]
BOUNDS = [0, 0, 1, 3, 7, 20, 2000, HIGHEST, -1, -4, -9, -2000, LOWEST, None]
BODIES = [
    '{"age": 45, "gender": "Male", "userDistrict": "Eastern"}',
    ' {"age": 45.0, "gender": "Female", "userDistrict": "North"}\n',
    '{"age": "-007", "gender": "", "userDistrict": "\\u6c99\\u7530"}',
    '{"age": 1e3, "gender": "Female", "userDistrict": "", "extra": {"age": "x"}}',
    '{"age": "x", "age": 30, "gender": "Male", "userDistrict": "Islands"}',
    '{"age": 45.5, "gender": "Male", "userDistrict": "Eastern"}',
    '{"age": 45, "gender": 1, "userDistrict": "Eastern"}',
    '{"age": 45, "gender": "Male", "userdistrict": "Eastern"}',
    '{"age": 45, "gender": "Male", "userDistrict": "Eastern"} x',
    *("[]", "{}", "", None),
]


def write_tables(
    folder: Path,
    rows_by_table: Mapping[str, Sequence[tuple]],
    models_from: str | None = None,
) -> str:
    """Write every source table as Parquet. Tables missing from `rows_by_table` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES:
        pq.write_table(
            to_arrow_table(name, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    if models_from:
        for name in ("model_weights.parquet", "model_exports.parquet"):
            shutil.copyfile(Path(models_from, name), folder / name)
    return str(folder)


def to_arrow_table(table_name: str, rows: Sequence[tuple]) -> pa.Table:
    schema = to_arrow_schema(SOURCE_TABLES[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def to_csv_text(records: Sequence[Sequence]) -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows([REQUEST_PROFILE_SCHEMA.names, *records])
    return buffer.getvalue()


def make_edge_case_rows() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    choice = rng.choice
    user_ids = [LOWEST, -3, 0, 2**53 + 1, HIGHEST, *range(1, 36)]
    request_ids = [LOWEST, -1, 0, 2**53 + 1, HIGHEST, *range(1, 116)]
    category_names = [
        "Moving",
        "moving",
        "Moving",
        "Plants, herbs",
        "陪診",
        "🐾",
        "ＤＩＹ",
        "",
        None,
    ]
    user_fks = [*user_ids, 999, None]
    request_fks = [*request_ids, 999, None]
    category_fks = [*range(len(category_names)), 99, None]

    def random_timestamp() -> datetime:
        offset = timedelta(
            hours=12 * rng.randrange(33), microseconds=choice([-1, 0, 1])
        )
        return datetime(2024, 5, 15, tzinfo=UTC) + offset

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows + rows[::5], len(rows + rows[::5]))

    def make_calls(count: int, *column_values: Sequence) -> list[tuple]:
        return add_duplicates(
            [
                (call_id, random_timestamp(), *map(choice, column_values))
                for call_id in range(count)
            ]
        )

    def make_user(user_id: int) -> tuple:
        if user_id % 3 == 0:
            return user_id, *[None] * 7, "Eastern", None, date(1979, 12, 31), "Male"
        birth_date = choice(
            [
                date(1, 1, 1),
                date(1934, 6, 2),
                date(2004, 1, 1),
                date(2014, 12, 31),
                date(2031, 1, 1),
                None,
            ]
        )
        return (
            user_id,
            *rng.choices(TEXTS, k=7),
            choice(DISTRICTS),
            choice(TEXTS),
            birth_date,
            choice(GENDERS),
        )

    def make_request(request_id: int) -> tuple:
        is_taken = choice([False, False, None, True])
        if request_id % 3 == 0:
            return (
                request_id,
                choice(["Elsewhere", ""]),
                100.0,
                "Move sofa",
                "Heavy",
                "label",
                is_taken,
            )
        return (
            request_id,
            choice(DISTRICTS),
            choice(PRICES),
            choice(TEXTS),
            choice(TEXTS),
            choice(TEXTS),
            is_taken,
        )

    def make_action() -> tuple:
        timestamps = (
            choice([random_timestamp(), random_timestamp(), random_timestamp(), None])
            for _ in range(2)
        )
        return (
            choice(user_fks),
            choice([1, choice(request_fks), choice(request_fks)]),
            choice(ACTION_TYPES),
            *timestamps,
        )

    def make_csv_record() -> list:
        request_id = choice(
            [
                *"1234567",
                "-8",
                "009",
                str(HIGHEST),
                str(HIGHEST + 1),
                " 1",
                "1\n",
                "1.0",
                "٣",
                "",
            ]
        )
        price = choice(
            [
                "10",
                "10.0",
                "1e1",
                "0",
                "-0.0",
                ".5",
                "5.",
                "",
                "",
                "NaN",
                " 1",
                "ask me",
            ]
        )
        is_taken = choice([*["True", "False"] * 5, "true", ""])
        fields = [
            request_id,
            choice(["North", "North", ""]),
            price,
            choice(TEXTS),
            "same",
            is_taken,
            choice(["a", "a", "a,b"]),
        ]
        return choice([*[fields] * 12, fields[:4], [*fields, ""], []])

    def make_training_run(run_id: int) -> list[tuple]:
        loss_decay = choice([0, 0.002, 0.02])
        epochs = [
            epoch
            for epoch in range(choice([150, 251, 500]))
            if run_id % 2 or rng.random() < 0.95
        ]
        losses = [
            round(9 - loss_decay * epoch + rng.random() / 4, 1) for epoch in range(500)
        ]
        return [
            (
                run_id,
                epoch,
                choice([1.0, NAN, None]),
                choice([*[losses[epoch]] * 9, NAN, INF, None]),
            )
            for epoch in epochs
        ]

    versions = [
        "31122023_230000",
        "01012024_000000",
        "20012024_000000",
        "02022024_000000",
        "30022024_000000",
    ]
    archive = [
        (
            f"requests/{shard}/HelpRequestData_{version}.csv",
            to_csv_text([make_csv_record() for _ in range(12)]),
        )
        for version in versions
        for shard in range(3)
    ]
    archive += [
        ("HelpRequestData_15012024_000000.csv", to_csv_text([])),
        (
            "HelpRequestData_16012024_000000.csv",
            to_csv_text([["1", "7", "2", "True", "1e3", "True", ""]]),
        ),
        (
            "requests/0/OldHelpRequestData_01012024_000000.csv",
            to_csv_text([make_csv_record()]),
        ),
        (
            "requests/0/HelpRequestData_01012024_240000.csv",
            to_csv_text([make_csv_record()]),
        ),
    ]
    interest_user_ids = [
        user_id for user_id in user_fks if user_id is None or user_id % 3
    ]
    category_request_ids = [
        request_id for request_id in request_fks if request_id is None or request_id % 3
    ]
    return {
        "app_users": [make_user(user_id) for user_id in user_ids],
        "help_requests": [make_request(request_id) for request_id in request_ids],
        "categories": list(enumerate(category_names)),
        "interests": [
            (
                choice([1, choice(interest_user_ids), choice(interest_user_ids)]),
                choice(category_fks),
            )
            for _ in range(90)
        ],
        "help_request_categories": [
            (choice(category_request_ids), choice(category_fks)) for _ in range(150)
        ],
        "user_actions": add_duplicates(
            [(None,) * 5, *(make_action() for _ in range(900))]
        ),
        "page_calls": make_calls(500, user_fks, BOUNDS, BOUNDS),
        "new_user_calls": make_calls(400, BODIES, BOUNDS, BOUNDS),
        "release_calls": make_calls(
            120, ["a.zip", "b.zip", "c.tar", "c.zip", "x", None], "uvw", "rst"
        ),
        "request_archive": archive,
        "training_history": add_duplicates(
            [
                *(row for run_id in range(12) for row in make_training_run(run_id)),
                *((HIGHEST, epoch, NAN, NAN) for epoch in range(300)),
            ]
        ),
        "help_request_times": [
            (
                request_id,
                *(
                    choice(
                        [
                            random_timestamp(),
                            random_timestamp(),
                            random_timestamp(),
                            None,
                        ]
                    )
                    for _ in range(2)
                ),
            )
            for request_id in [*request_ids[:-6], 999]
        ],
    }


def make_learnable_rows() -> dict[str, list[tuple]]:
    """Return the edge-case rows with a learnable signal: users prefer their own district and well-paid requests."""
    tables = make_edge_case_rows()
    tables["user_actions"] = tables["user_actions"][:100]
    for user_id, *_, user_district, _, _, gender in tables["app_users"]:
        for request_id, district, price, *_ in tables["help_requests"]:
            is_well_paid = price is not None and 100 <= price < INF
            affinity = (
                2 * (district == user_district) + is_well_paid + (gender == "Female")
            )
            action_type = ["dislike", "view", "like", "bookmark", "commit"][affinity]
            tables["user_actions"].append(
                (user_id, request_id, action_type, None, None)
            )
    return tables
