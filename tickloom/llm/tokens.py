"""Encode a corpus into BPE token ids and decode it again. Neither requires a shuffle.

The vocabulary is broadcast. Its size depends only on the tokenizer file, not on the corpus.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import broadcast_model, slice_by_text_size, slice_by_weight
from tickloom.llm.bpe import CompiledVocabulary, Vocabulary
from tickloom.llm.documents import document_id, text_or_empty

_SLICE_BYTES = 1 << 22
_SLICE_TOKENS = 1 << 18


def load_vocabulary(
    filename: str = "byte_bpe_50k.json",
    directory: str | None = None,
    compiled: bool = False,
) -> Vocabulary:
    """Load the vocabulary from `filename` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    vocabulary_cls = CompiledVocabulary if compiled else Vocabulary
    return vocabulary_cls.from_file(
        Path(directory or os.environ["TOKENIZER_DIR"], filename)
    )


def encode_documents(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return `doc_id` and the token `ids` of the full text for each row.

    Special tokens are not added, but any that appear in the text get their ids. A null or empty
    text has no ids. Rows are encoded independently, so duplicates and null ids are supported.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    vocabulary_bc = broadcast_model(documents.sparkSession, vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return encode_batches(batches, vocabulary_bc.value)

    return to_utf8_texts(documents).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into `doc_id` and `text`, including special tokens.

    Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid UTF-8,
    such as from a sequence truncated mid-character, is replaced with U+FFFD.
    """
    vocabulary_bc = broadcast_model(encoded.sparkSession, vocabulary)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in decode_batches(batches, vocabulary_bc.value):
            yield batch.select(["doc_id", "text"])

    token_ids = encoded.select(document_id(), F.col("ids").cast("array<int>"))
    decoded = token_ids.mapInArrow(decode, "doc_id long, text binary")
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


def to_utf8_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` as UTF-8 bytes, the input schema of `encode_batches`."""
    text = F.make_valid_utf8(text_or_empty()).cast("binary")
    return documents.select(document_id(), text.alias("text"))


def encode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Encode one partition for `encode_documents`. Later steps can chain on in the same worker."""
    for batch in slice_by_text_size(batches, _SLICE_BYTES):
        ids = vocabulary.encode(batch["text"].to_pylist())
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})


def decode_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[pa.RecordBatch]:
    """Decode one partition for `decode_documents`, appending the bytes of `ids` as `text`."""
    for batch in batches:
        lengths = batch["ids"].value_lengths().fill_null(0).to_numpy()
        for chunk in slice_by_weight(batch, lengths, _SLICE_TOKENS):
            yield chunk.append_column("text", vocabulary.decode(chunk["ids"]))
