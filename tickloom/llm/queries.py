"""Predefined corpus reports, each a function of (spark, data_dir).

The data directory contains `documents.parquet` and, for toxicity, `labels.parquet`. Reports replace
output texts and token ids with their SHA-256 digests, so that runs can be compared cheaply.
"""

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    credentials,
    language,
    lines,
    packing,
    quality,
    simhash,
    substrings,
    tokens,
    toxicity,
)
from tickloom.llm.batches import broadcast_model
from tickloom.sources.inputs import ensure_parallelism

END_OF_DOCUMENT_ID = 2


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts, a digest of the strong spans, and all spans."""
    findings = F.col("findings")

    def count_findings(kind: str) -> Column:
        matches = F.filter(findings, lambda span: span["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return credentials.scan_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *map(count_findings, ("assign", "access", "hex")),
        F.sha2(format_spans(F.filter(findings, lambda span: ~span["weak"])), 256).alias(
            "base_sha256"
        ),
        format_spans(findings).alias("spans"),
        F.size(F.filter(findings, lambda span: span["linked"]))
        .cast("long")
        .alias("n_linked"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report quality metrics and results. `base_failed` flags too short or repetitive documents."""
    report = quality.quality_report(_read_documents(spark, data_dir))
    base_rules = F.lit(["length", "repeated_phrases"])
    return report.select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ],
        F.arrays_overlap("broken_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report words removed by 35-word substring dedup and a digest of each remaining text."""
    report = substrings.substring_report(read_table(spark, data_dir))
    return report.select("doc_id", "n_words", "n_removed", _kept_text_sha256())


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash in hex and the lowest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third's labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    model = toxicity.train_toxicity(read_table(spark, data_dir), labels)
    scores = toxicity.score_toxicity(_read_documents(spark, data_dir), model)
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out third."""
    model = language.train_language_model(
        read_table(spark, data_dir).filter(~_is_held_out())
    )
    predictions = language.identify_language(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines dropped as duplicates of earlier ones and a digest of each remaining text."""
    report = lines.line_report(read_table(spark, data_dir))
    return report.select("doc_id", "n_lines", "n_dropped", _kept_text_sha256())


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document piece in the packed 1,024-token training sequences."""
    documents = _read_documents(spark, data_dir)
    vocabulary = tokens.load_vocabulary(compiled=True)
    return packing.pack_pieces(
        packing.split_into_pieces(documents, vocabulary, END_OF_DOCUMENT_ID)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded text."""
    vocabulary_bc = broadcast_model(spark, tokens.load_vocabulary())

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = tokens.encode_batches(batches, vocabulary_bc.value)
        for batch in tokens.decode_batches(encoded, vocabulary_bc.value):
            ids = [row.values.to_numpy().astype("<u4") for row in batch["ids"]]
            digests = {
                "n_tokens": [len(row) for row in ids],
                "ids_sha256": [hashlib.sha256(row).hexdigest() for row in ids],
                "decoded_sha256": [
                    hashlib.sha256(t).hexdigest() for t in batch["text"].tolist()
                ],
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **digests})

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return tokens.to_utf8_texts(_read_documents(spark, data_dir)).mapInArrow(
        round_trip, schema
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions to use all cores, regardless of file count."""
    return ensure_parallelism(read_table(spark, data_dir))


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _kept_text_sha256() -> Column:
    return F.sha2("kept_text", 256).alias("kept_sha256")
