import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import list_files, values
from tickloom.jobs.compaction import compact
from tickloom.sources.folders import Folder
from tickloom.sources.tables import KeyedTable, Table

SCHEMA = "k int, v int, month string"


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture
def plain(spark, tmp_path):
    return Table(spark, tmp_path, SCHEMA, partition_by=["month"])


@pytest.fixture(params=[["month"], []], ids=["partitioned", "flat"])
def keyed(spark, tmp_path, request):
    return KeyedTable(spark, tmp_path, SCHEMA, key=["k"], partition_by=request.param)


def read_table_rows(table):
    return values(table.read(), "k", "v", "month")


def as_any_reader_sees(path):
    return duckdb.sql(f"SELECT k, v FROM '{path}/**/*.parquet' ORDER BY ALL").fetchall()


def test_missing_table_reads_as_empty_and_empty_upsert_is_noop(keyed, frame, tmp_path):
    assert not keyed.upsert(frame())
    assert keyed.read().columns == ["k", "v", "month"]
    assert read_table_rows(keyed) == list_files(tmp_path) == []


def test_read_rejects_directory_with_unmanaged_files(plain, tmp_path):
    (tmp_path / "part-0.parquet").touch()
    with pytest.raises(ValueError, match="not a table"):
        plain.read()


def test_replace_drops_stale_partitions_and_keeps_data_on_failed_write(
    plain, frame, tmp_path
):
    plain.replace(frame((1, 1, "01"), (2, 2, "02")))
    with pytest.raises(PySparkException):
        plain.replace(
            frame((3, 3, "03")).withColumn("v", F.raise_error("lost").cast("int"))
        )
    plain.stage(frame((4, 4, "04")))
    plain.replace(frame(), allow_empty=False)
    assert read_table_rows(plain) == [(1, 1, "01"), (2, 2, "02")]
    plain.replace(frame((5, 5, "02")))
    assert read_table_rows(plain) == [(5, 5, "02")]
    assert plain.entries() == ["month=02"] and as_any_reader_sees(tmp_path) == [(5, 5)]
    assert list(map(as_any_reader_sees, plain.superseded()[-2:])) == [
        [(4, 4)],
        [(1, 1), (2, 2)],
    ]
    plain.replace(frame())
    assert read_table_rows(plain) == []


@pytest.mark.parametrize("moves", [1, 2, 4])
def test_interrupted_replace_completes_on_reopen(
    plain, frame, tmp_path, monkeypatch, moves
):
    plain.replace(frame((1, 1, "01"), (2, 2, "02")))
    allowed_moves = iter(range(moves))
    original_move = Folder.move
    with monkeypatch.context() as patch, pytest.raises(StopIteration):
        patch.setattr(
            Folder, "move", lambda *args: (next(allowed_moves), original_move(*args))
        )
        plain.replace(frame((3, 3, "02"), (4, 4, "03")))
    reopened = Table(plain.spark, tmp_path, SCHEMA, partition_by=["month"])
    assert reopened.entries() == ["month=02", "month=03"]
    assert as_any_reader_sees(tmp_path) == [(3, 3), (4, 4)]


def test_upsert_replaces_whole_rows_and_writes_only_changes(keyed, frame, tmp_path):
    keyed.upsert(frame((1, 1, "01"), (2, 2, "02"), (3, 3, "02")))
    updates_df = frame((2, None, "02"), (3, 3, "02"), (4, 4, "03"))
    assert keyed.upsert(updates_df)
    assert read_table_rows(keyed) == [
        (1, 1, "01"),
        (2, None, "02"),
        (3, 3, "02"),
        (4, 4, "03"),
    ]
    assert as_any_reader_sees(tmp_path) == [(1, 1), (2, None), (3, 3), (4, 4)]
    files = list_files(tmp_path)
    assert not keyed.upsert(updates_df)
    assert list_files(tmp_path) == files


def test_upsert_reads_only_affected_partitions(spark, frame, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, key=["k"], partition_by=["month"])
    table.upsert(frame((1, 1, "01"), (2, 2, "02"), (3, 3, "03"), (4, 4, None)))
    for file in tmp_path.glob("month=02/*.parquet"):
        # Deliberately corrupt this partition so that reading it would fail the test.
        file.write_bytes(b"not parquet")
    updates_df = frame((1, 5, "01"), (3, 5, "03"), (4, 5, None))
    table.upsert(updates_df, combine={"v": F.col("v") + F.col("stored.v")})
    assert values(table.read(table.partitions_of(updates_df)), "v") == [6, 8, 9]


def test_compaction_keeps_latest_row_per_key(keyed, frame):
    keyed.append(frame((1, 1, "01"), (2, 2, "02")))
    keyed.upsert(frame((2, 9, "02")))
    keyed.append(frame((3, 3, "02")))
    compact(keyed)
    assert read_table_rows(keyed) == [(1, 1, "01"), (2, 9, "02"), (3, 3, "02")]
    assert keyed.scan().count() == 3


def test_failed_compaction_does_not_lose_or_duplicate_rows(
    plain, frame, tmp_path, monkeypatch
):
    plain.append(frame((1, 1, "01"), (2, 2, "02")))
    plain.append(frame((2, 2, "02")))
    rows = read_table_rows(plain)
    original_stage = plain.stage
    untouched_files = list_files(tmp_path / "month=01")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="every row"):
        patch.setattr(plain, "stage", lambda df: original_stage(df.limit(1)))
        compact(plain)
    assert read_table_rows(plain) == rows
    compact(plain)
    assert read_table_rows(plain) == rows
    assert list_files(tmp_path / "month=01") == untouched_files
    assert len(list(tmp_path.glob("month=02/*.parquet"))) == 1
