from datetime import UTC, datetime

import pytest

from helprank.operators.archive import parse_records, rejected_records
from helprank.plans import archive
from helprank.schemas import REQUEST_PROFILE_SCHEMA
from helprank.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.faults import inject_failure
from tests.made_up import to_csv_text, write_tables

DECEMBER = "31122023_230000"
JANUARY = "01012024_000000"

# Synthetic files; in each one, every record after the first is deliberately malformed.
FILES = [
    (
        f"a/HelpRequestData_{DECEMBER}.csv",
        to_csv_text(
            [[1, "", 5, "", "", False, ""], [2, "short"], ["", "", 5, "", "", True, ""]]
        ),
    ),
    (
        f"a/HelpRequestData_{JANUARY}.csv",
        to_csv_text(
            [
                [1, "", "", "", "", True, ""],
                [3, "", "ask me", "", "", True, ""],
                [4, "", 5, "", "", "yes", ""],
            ]
        ),
    ),
    ("a/notes.csv", to_csv_text([[5, "", 5, "", "", True, ""]])),
]


@pytest.fixture
def source_dir(tmp_path):
    return write_tables(tmp_path / "source", {"request_archive": FILES})


def test_each_rejected_record_has_a_reason(spark, source_dir):
    rejected_df = rejected_records(
        parse_records(read_table(spark, source_dir, "request_archive"))
    )
    assert dict(collect_sorted_rows(rejected_df.select("reason", "record"))) == {
        "bad_field_count": "2,short",
        "bad_id": ",,5,,,True,",
        "bad_price": "3,,ask me,,,True,",
        "bad_is_taken": "4,,5,,,yes,",
        "bad_file_name": "5,,5,,,True,",
    }


def test_import_loads_each_file_once(spark, source_dir, root, tmp_path):
    archive.import_request_archive(
        spark, write_tables(tmp_path / "earlier", {"request_archive": FILES[:1]}), root
    )
    for _ in range(2):
        valid_df = archive.import_request_archive(spark, source_dir, root)
        assert collect_sorted_rows(valid_df.select("snapshot_version", "id")) == [
            (JANUARY, 1),
            (DECEMBER, 1),
        ]
    assert (
        spark.read.parquet(f"{root}/request-records/commits")
        .filter("outcome = 'rejected'")
        .count()
        == 5
    )


@pytest.mark.parametrize(
    ("hour", "versions"), [(22, []), (23, [DECEMBER]), (24, [JANUARY])]
)
def test_reads_latest_snapshot_as_of_timestamp(spark, source_dir, hour, versions):
    as_of = datetime.fromtimestamp(
        datetime(2023, 12, 31, tzinfo=UTC).timestamp() + 3600 * hour, UTC
    )
    snapshot_df = archive.read_snapshot_as_of(spark, source_dir, as_of=as_of)
    assert [row.snapshot_version for row in snapshot_df.collect()] == versions
    assert all(f"/{versions[0]}/" in path for path in snapshot_df.inputFiles())


def test_existing_snapshot_version_is_not_overwritten(
    spark, source_dir, root, tmp_path
):
    original_rows = collect_sorted_rows(
        archive.read_snapshot_as_of(spark, source_dir, root)
    )
    new_files = [
        (
            f"b/HelpRequestData_{JANUARY}.csv",
            to_csv_text([[9, "", 5, "", "", True, ""]]),
        )
    ]
    new_source_dir = write_tables(tmp_path / "later", {"request_archive": new_files})
    assert (
        collect_sorted_rows(archive.read_snapshot_as_of(spark, new_source_dir, root))
        == original_rows
    )


@pytest.mark.parametrize(
    "order", [(DECEMBER, JANUARY), (JANUARY, DECEMBER, JANUARY, DECEMBER)]
)
def test_merge_is_order_independent_and_idempotent(spark, warehouse, order):
    snapshots = {DECEMBER: [(1, 5.0), (2, 6.0)], JANUARY: [(1, None), (3, 7.0)]}
    state_table = archive.RequestStateTable(warehouse)
    for version in order:
        rows = [
            (request_id, None, price, None, None, False, None)
            for request_id, price in snapshots[version]
        ]
        state_table.merge(
            version, spark.createDataFrame(rows, REQUEST_PROFILE_SCHEMA), len(rows)
        )
    merged_df = state_table.read().selectExpr(
        "id", "price", "first_seen_at < last_seen_at", "is_removed"
    )
    assert collect_sorted_rows(merged_df) == [
        (1, None, True, False),
        (2, 6.0, False, True),
        (3, 7.0, False, False),
    ]


def test_interrupted_merge_resumes_and_ingests_late_arriving_files(
    spark, source_dir, root, warehouse, tmp_path, monkeypatch
):
    merge_calls = inject_failure(
        monkeypatch, archive.RequestStateTable, "merge", on_calls=[2]
    )
    with pytest.raises(InterruptedError):
        archive.merge_request_snapshots(spark, source_dir, root)
    assert collect_sorted_rows(
        archive.RequestStateTable(warehouse).read().select("id", "price")
    ) == [(1, 5.0)]
    assert collect_sorted_rows(
        archive.merge_request_snapshots(spark, source_dir, root).select("id", "price")
    ) == [(1, None)]

    late_file = (
        f"b/HelpRequestData_{DECEMBER}.csv",
        to_csv_text([[9, "", 7, "", "", True, ""]]),
    )
    merged_df = archive.merge_request_snapshots(
        spark, write_tables(tmp_path / "late", {"request_archive": [late_file]}), root
    )
    assert collect_sorted_rows(merged_df.select("id", "price", "is_removed")) == [
        (1, None, False),
        (9, 7.0, True),
    ]
    assert [version for _, version, *_ in merge_calls] == [
        DECEMBER,
        JANUARY,
        JANUARY,
        DECEMBER,
    ]
