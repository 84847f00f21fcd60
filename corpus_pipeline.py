"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of (spark, docs, sf_dir). All but the last preserve the schema of `docs`.
Every stage processes long texts without truncation, accepts null ids and duplicate rows, tolerates
extra columns of any name, and returns an empty DataFrame for empty input. See each stage's
operator for its tie-breaking rules.
"""

import argparse
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm import credentials, lines, packing, quality, simhash, tokens
from tickloom.llm.queries import END_OF_DOCUMENT_ID, read_table
from tickloom.session import build_session, new_work_folder
from tickloom.sources.folders import Folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return quality.drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicated line only in its first document. Rows left empty are not dropped."""
    return lines.drop_duplicate_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. All texts without words form a single cluster."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in each text with a placeholder. No rows are dropped."""
    return credentials.redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into sequences. A null text becomes one end-of-document token."""
    chunks_df = packing.split_into_pieces(
        docs, tokens.load_vocabulary(compiled=True), END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(chunks_df)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Apply the stages to `documents.parquet` in `sf_dir`, and return the last one's result.

    Each stage is written as Parquet under `output_dir`, by default a new folder under
    `spark.checkpoint.dir`, and read again by the next, so a lost executor costs one stage at most.

    With `resume`, the stages that an earlier run over the same documents finished in `output_dir`
    are read, not computed. Without it, their folders are an error. Nothing is ever overwritten.
    """
    base_dir = output_dir or new_work_folder(spark, "corpus")
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        path = (
            _resolve_output_path(spark, f"{base_dir}/{name}")
            if resume
            else f"{base_dir}/{name}"
        )
        if not (resume and _has_success_marker(spark, path)):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and print the token and sequence counts."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "--data-dir", required=True, help="the folder of documents.parquet"
    )
    parser.add_argument(
        "--out", required=True, help="the folder that gets each stage's result"
    )
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages finished in --out"
    )
    args = parser.parse_args(argv)
    packed_df = run(build_session(), args.data_dir, args.out, args.resume)
    num_sequences, num_tokens = packed_df.selectExpr(
        "count(DISTINCT sequence_id)", "sum(length)"
    ).first()
    print(f"{num_tokens or 0} tokens in {num_sequences} sequences")


def _has_success_marker(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).has("_SUCCESS")


def _resolve_output_path(spark: SparkSession, path: str) -> str:
    """Return the first of `path`, `path-2`, ... without partial output from an interrupted run."""
    candidates = (path if attempt == 1 else f"{path}-{attempt}" for attempt in count(1))
    return next(
        p
        for p in candidates
        if _has_success_marker(spark, p) or not Folder(spark, p).has()
    )


if __name__ == "__main__":
    main()
