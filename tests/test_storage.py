import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helprank.sources.folders import Folder
from helprank.sources.snapshots import NameConflictError, SnapshotStore, read_csv
from tests.compare import collect_sorted_rows

SCHEMA = StructType().add("id", "long").add("text", "string")


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, tmp_path / "new" / "folder")


@pytest.fixture
def table(spark):
    return lambda *rows: spark.createDataFrame(rows, SCHEMA)


@pytest.fixture
def failing(table):
    return table((1, "a"), (2, "b")).withColumn(
        "text", F.expr("if(id = 2, raise_error('stopped'), text)")
    )


def get_input_dirs(df) -> set[str]:
    return set(map(os.path.dirname, df.inputFiles()))


@pytest.mark.parametrize("name", ["", "..", "../elsewhere", "a/b"])
def test_folder_rejects_path_traversal_and_invalid_names(folder, name):
    with pytest.raises(ValueError, match="plain file name"):
        folder / name


def test_first_concurrent_writer_to_commit_wins(folder):
    with pytest.raises(FileExistsError), folder.create() as slow_writer:
        slow_writer.write_json("by.json", "slow")
        with folder.create() as fast_writer:
            fast_writer.write_json("by.json", "fast")
    assert folder.read_json("by.json") == "fast"
    assert os.listdir(os.path.dirname(folder.uri)) == ["folder"]


@pytest.mark.parametrize("name", ["first.csv", "first.parquet"])
def test_snapshots_are_atomic_and_immutable(folder, table, failing, name):
    snapshots = SnapshotStore(folder, SCHEMA)
    with pytest.raises(Exception, match="stopped"):
        snapshots.write(name, failing)
    with pytest.raises(FileNotFoundError):
        snapshots.read(name)

    snapshots.write(name, table((1, "a")))
    with pytest.raises(FileExistsError):
        snapshots.write(name, table((2, "b")))
    with pytest.raises(NameConflictError):
        snapshots.ensure(name, table((2, "b")))
    assert collect_sorted_rows(snapshots.ensure(name, table((1, "a")))) == [(1, "a")]
    assert collect_sorted_rows(snapshots.keep_first(name, table((2, "b")))) == [
        (1, "a")
    ]
    assert snapshots.names() == [name]


def test_read_csv_infers_schema_or_validates_explicit_schema(spark, folder, table):
    SnapshotStore(folder, SCHEMA).write(
        "rows.csv", table((2**40, "NA"), (None, "two\nlines"))
    )
    path = (folder / "rows.csv").uri
    assert read_csv(spark, path).schema == SCHEMA
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, path, StructType().add("text", "string").add("id", "string")
        ).collect()
