"""Output tables: plain Parquet directories that contain only their current rows.

Spark's overwrite mode clears a directory before the new data is written. Here each write is staged
in the sibling directory `<table>.writes` and moved into the table once complete. A recovery marker
records the moves first, so if a job fails mid-commit, the next job to open the table completes it.

Replaced files are not deleted. They remain under `<table>.writes/<time>/old`, and can be restored
from there until their owner expires them. Only one job may open a table at a time.
"""

import uuid
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from fnmatch import fnmatch

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructType

from tickloom.session import materialize
from tickloom.sources.folders import Folder, RecoveryMarker

# Spark's placeholder for a null value in a partition directory name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_staging_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder that holds staged writes and replaced files for the table at `path`."""
    return Folder(spark, f"{str(path).rstrip('/')}.writes")


class Table:
    """A Parquet table with a declared schema, optionally partitioned by `partition_by`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.writes = get_staging_folder(spark, path)
        self._root = Folder(spark, path)
        self._pending = RecoveryMarker(self.writes, "_pending")
        self._is_checked = False
        self._own_writes: set[str] = set()

    def entries(self) -> list[str]:
        """List the table's top-level files or partition directories, validating the layout."""
        self._finish_pending()
        names = self._root.names()
        pattern = f"{self.partition_by[0]}=*" if self.partition_by else "*.parquet"
        if not all(fnmatch(name, pattern) for name in names):
            raise ValueError(
                f"{self._root.path} holds files but is not a table of this layout"
            )
        self._is_checked = True
        return names

    def superseded(self) -> list[str]:
        """List the directories of replaced files and abandoned writes, which are safe to expire."""
        self._finish_pending()
        return [f"{self.writes.path}/{name}" for name in self.writes.names()]

    def partition(self) -> Column:
        """Return each row's partition path, such as 'year=2025/month=1', or '' if unpartitioned."""
        segments = [
            F.concat(
                F.lit(f"{name}="),
                F.nvl(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name in self.partition_by
        ]
        return F.concat_ws("/", *segments).alias("partition")

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the distinct partition paths of `df` to pass to `read`; None if unpartitioned."""
        if not self.partition_by:
            return None
        return sorted(
            name for (name,) in df.select(self.partition()).distinct().collect()
        )

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions or files. Skip missing paths."""
        return self.scan(paths).select(*self.schema.names)

    def scan(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Like `read`, but add `_file` (the path relative to the table root) and `_file_bytes`."""
        self._open()
        return self._scan(
            self._root, [*filter(self._root.has, [""] if paths is None else paths)]
        )

    def append(self, df: DataFrame) -> bool:
        """Append `df` and return whether any rows were written."""
        return self._write(df, replacing=[])

    def replace(self, df: DataFrame, allow_empty: bool = True) -> bool:
        """Overwrite the table with `df` and return whether any rows were written.

        If `df` is empty, the table is truncated only when `allow_empty` is set.
        """
        existing_paths = self.entries()
        written = self._write(df, replacing=existing_paths)
        if existing_paths and allow_empty and not written:
            self.publish(self._new_write(), existing_paths)
        return written

    def stage(self, df: DataFrame) -> str | None:
        """Write `df` to the staging folder and return the write ID, or None if `df` is empty."""
        write_id = self._new_write()
        staging_dir = self.writes.child(f"{write_id}/new")
        self._declared(df).write.parquet(
            staging_dir.path, partitionBy=self.partition_by
        )
        if staging_dir.names() and (
            self.partition_by or not self.read_staged(write_id).isEmpty()
        ):
            return write_id
        self.writes.discard(write_id)
        return None

    def read_staged(self, write_id: str) -> DataFrame:
        """Read the rows of a staged write that has not been published yet."""
        return self._scan(self.writes.child(f"{write_id}/new"), [""]).select(
            *self.schema.names
        )

    def publish(self, write_id: str, replacing: Sequence[str] = ()) -> None:
        """Commit a write staged by this instance, superseding the paths in `replacing`."""
        self._own_writes.remove(write_id)
        self._open()
        self._pending.post({"write": write_id, "replacing": list(replacing)})
        self._finish_pending()
        self.writes.discard(f"{write_id}/new" if replacing else write_id)

    def _new_write(self) -> str:
        write_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        self._own_writes.add(write_id)
        return write_id

    def _open(self) -> None:
        """Complete any interrupted commit. Validate the layout only once, as it lists the root."""
        self._finish_pending()
        if not self._is_checked:
            self.entries()

    def _finish_pending(self) -> None:
        if (commit := self._pending.read()) is None:
            return
        backup_dir = self.writes.child(f"{commit['write']}/old")
        for path in commit["replacing"]:
            if not backup_dir.has(path):
                self._root.move(path, f"{backup_dir.path}/{path}")
        self.writes.child(f"{commit['write']}/new").merge_into(self._root)
        self._pending.withdraw()

    def _write(self, df: DataFrame, replacing: Sequence[str]) -> bool:
        # Rebalancing avoids small files within a partition while still splitting large partitions.
        rebalanced_df = (
            df.hint("rebalance", *self.partition_by) if self.partition_by else df
        )
        if write_id := self.stage(rebalanced_df):
            self.publish(write_id, replacing)
        return bool(write_id)

    def _scan(self, folder: Folder, paths: Sequence[str]) -> DataFrame:
        if not paths:
            empty_df = self.spark.createDataFrame([], self.schema).limit(0)
            return empty_df.selectExpr("*", "'' AS _file", "0L AS _file_bytes")
        reader = self.spark.read.schema(self.schema).option("basePath", folder.path)
        file_path = F.concat_ws(
            "/", F.nullif(self.partition(), F.lit("")), "_metadata.file_name"
        )
        return reader.parquet(*[f"{folder.path}/{path}" for path in paths]).withColumns(
            {"_file": file_path, "_file_bytes": F.col("_metadata.file_size")}
        )

    def _declared(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.names).to(self.schema)


class KeyedTable(Table):
    """A table with one row per `key`. The key must determine the partition column values.

    Keys must be unique within each write. Use `append` only for keys known to be new.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)

    def upsert(
        self,
        df: DataFrame,
        precedence: Sequence[Column | str] = (),
        combine: Mapping[str, Column] | None = None,
    ) -> bool:
        """Insert new rows and update changed ones. Return whether any rows were written.

        An existing row is kept if it ranks higher by `precedence` than the incoming row. `combine`
        maps column names to merge expressions for matched keys; these can reference the incoming
        row's columns and the existing row as the struct `stored`.

        Only the partitions in `df` are read, and only files with a changed row are rewritten.
        """
        self._open()
        if not self._root.has():
            return self.append(df)
        df = materialize(self._declared(df))
        values = F.struct(*self._comparable_values())
        rank = F.struct(*precedence)
        stored_cols = {
            "stored": F.struct(*self.schema.names),
            "_values": values,
            "_rank": rank,
        }
        stored_df = self.scan(self.partitions_of(df)).withColumns(stored_cols)
        joined_df = df.join(
            stored_df.select(*self.key, *stored_cols, "_file"), self.key, "left"
        )
        is_new = F.col("_file").isNull()
        if combine:
            merged = {
                name: F.when(is_new, df[name]).otherwise(combine[name])
                for name in combine
            }
            joined_df = joined_df.withColumns(merged)
        is_update = (values != F.col("_values")) & (rank >= F.col("_rank"))
        changes_df = materialize(
            joined_df.filter(is_new | is_update).select(*self.schema.names, "_file")
        )
        files = [file for (file,) in changes_df.select("_file").distinct().collect()]
        stale_files = sorted(filter(None, files))
        unchanged_df = self.read(stale_files).join(changes_df, self.key, "left_anti")
        return bool(files) and self._write(
            changes_df.drop("_file").unionByName(unchanged_df), stale_files
        )

    def _comparable_values(self) -> list[Column]:
        return [
            (
                F.map_entries(field.name)
                if isinstance(field.dataType, MapType)
                else F.col(field.name)
            )
            for field in self.schema
            if field.name not in self.key
        ]
