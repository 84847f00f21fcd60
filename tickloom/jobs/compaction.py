"""Compaction of the small files that frequent runs leave in a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from tickloom.session import materialize
from tickloom.sources import stores
from tickloom.sources.tables import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


def compact(table: Table, file_bytes: int = TARGET_FILE_BYTES) -> None:
    """Rewrite only the partitions that have more files than needed at `file_bytes` per file.

    The compacted files are staged and published only after their row counts are validated, so a
    failure at any point cannot lose or duplicate rows.
    """
    partition = table.partition()
    required_files = F.ceil(F.sum("_file_bytes") / file_bytes)
    # Collects at most one row per partition directory.
    target_file_counts = dict(
        table.scan()
        .select(partition, "_file", "_file_bytes")
        .distinct()
        .groupBy("partition")
        .agg(F.when(F.count("*") > required_files, required_files).alias("files"))
        .dropna()
        .collect()
    )
    if not target_file_counts:
        return
    entries = sorted(target_file_counts) if table.partition_by else table.entries()
    df = table.read(entries)
    num_files = F.map_from_arrays(
        F.lit(list(target_file_counts)), F.lit(list(target_file_counts.values()))
    )[partition]
    hashable_cols = [
        field.name for field in table.schema if not isinstance(field.dataType, MapType)
    ]
    file_number = F.pmod(F.xxhash64(*hashable_cols), num_files)
    staged = table.stage(df.repartition(*table.partition_by, file_number))
    if _count_rows_by_partition(
        table, table.read_staged(staged)
    ) != _count_rows_by_partition(table, df):
        raise RuntimeError(
            "The merged files do not hold every row; the table is unchanged"
        )
    table.publish(staged, replacing=entries)


def compact_table(
    spark: SparkSession, kind: str, path: str, file_bytes: int = TARGET_FILE_BYTES
) -> list[str]:
    """Compact any table defined in `stores` and return the directories that can now be expired."""
    table = getattr(stores, kind)(spark, path)
    compact(table, file_bytes)
    return table.superseded()


def compact_archive(
    spark: SparkSession, archive: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the news archive and return article and file statistics per day."""
    table = stores.news_archive(spark, archive)
    partition_cols = table.partition_by
    file_count = F.count_distinct("_file")
    files_before_df = materialize(
        table.scan().groupBy(*partition_cols).agg(file_count.alias("files_before"))
    )
    compact(table, file_bytes)
    return (
        table.scan()
        .groupBy(*partition_cols)
        .agg(
            F.count("*").alias("articles"),
            F.count_distinct("news_id").alias("distinct_ids"),
            F.sum(F.length("title") + F.length("description")).alias("text_chars"),
            file_count.alias("files_after"),
        )
        .join(files_before_df, partition_cols)
        .select(
            *partition_cols,
            "articles",
            "distinct_ids",
            "text_chars",
            "files_before",
            "files_after"
        )
    )


def _count_rows_by_partition(table: Table, df: DataFrame) -> dict[str, int]:
    return dict(df.groupBy(table.partition()).count().collect())
