"""Pack tokenized documents into training sequences using best-fit vector bin packing.

A sequence is a bin with three capacities: tokens, documents, and attention cost (the sum of its
pieces' squared lengths). Pieces are placed longest first, each into the best-fitting bin that has
room in all three dimensions (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).

Pieces are hash-partitioned into shards that are packed independently. Every shard has the length
distribution of the whole corpus, even if a few sources or duplicates dominate it, so sharding
costs about one partially filled sequence per shard.
"""

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.batches import expand_ranges, sizes_to_offsets, broadcast_model
from tickloom.llm.bpe import Vocabulary
from tickloom.llm.tokens import encode_batches, to_utf8_texts
from tickloom.session import materialize

SEQUENCE_TOKENS = 1024
PIECES_PER_SHARD = 32_768

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKING_ORDER = [("length", "descending")] + [
    (name, "ascending") for name in ("doc_id", "piece", "ids_crc32")
]

FitCostFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def residual_norm(
    room: np.ndarray, need: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Score bins by the squared norm of their weighted residual capacity. Lower is better."""
    return np.square((room - need) * weights).sum(axis=1)


def dot_product(room: np.ndarray, need: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score bins by the weighted dot product of free capacity and demand. Lower is better."""
    return room @ (need * weights * weights)


@dataclass(frozen=True)
class BestFit:
    """Best-fit packing settings: sequence capacities and the cost function for choosing a bin.

    `attention` defaults to the cost of one full-length piece. `weights` scale the free fractions
    of the token, document and attention capacities. By default tokens dominate, since unused
    tokens are wasted as padding, and the other two break near-ties.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.002, 0.002)
    misfit: FitCostFn = residual_norm

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's bin and offset in that bin. `lengths` must be sorted descending."""
        capacity = np.array(
            [self.tokens, self.documents, self.attention or self.tokens**2]
        )
        demands = np.column_stack([lengths, np.ones_like(lengths), lengths**2])
        if (demands > capacity).any():
            raise ValueError(
                "A piece exceeds the capacity of an empty sequence; cut shorter ones"
            )
        weights = np.array(self.weights) / capacity
        remaining = np.tile(capacity, (len(lengths), 1)).copy("F")
        bins = np.arange(len(lengths))
        offsets = np.zeros_like(lengths)

        # Pieces that need over half of any capacity cannot share a bin, so each opens a new one.
        num_bins = np.count_nonzero((2 * demands > capacity).any(axis=1))
        remaining[:num_bins] -= demands[:num_bins]
        for piece_idx in range(num_bins, len(lengths)):
            demand = demands[piece_idx]
            candidates = np.flatnonzero(remaining[:num_bins, 0] >= demand[0])
            candidates = candidates[
                (remaining[candidates, 1] >= demand[1])
                & (remaining[candidates, 2] >= demand[2])
            ]
            if len(candidates):
                bin_idx = candidates[
                    self.misfit(remaining[candidates], demand, weights).argmin()
                ]
            else:
                bin_idx, num_bins = num_bins, num_bins + 1
            bins[piece_idx], offsets[piece_idx] = (
                bin_idx,
                self.tokens - remaining[bin_idx, 0],
            )
            remaining[bin_idx] -= demand
        return bins, offsets


def split_into_pieces(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    piece_tokens: int = SEQUENCE_TOKENS,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split into pieces of at most `piece_tokens` tokens.

    Only a document's first piece can be shorter than that. Each output row has `doc_id`, the
    `piece` index, its `start` in the document, its `length`, the CRC-32 of its token ids and, if
    `with_ids` is set, the `ids` themselves. A null or empty text yields one piece containing only
    `end_id`. Duplicate rows and null ids are processed like any other row.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    vocabulary_broadcast = broadcast_model(documents.sparkSession, vocabulary)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for encoded_batch in encode_batches(batches, vocabulary_broadcast.value):
            piece_batch = _build_piece_batch(encoded_batch, end_id, piece_tokens)
            yield piece_batch if with_ids else piece_batch.drop_columns("ids")

    return to_utf8_texts(documents).mapInArrow(
        split_batches, _PIECE_SCHEMA + ", ids array<int>" * with_ids
    )


def pack_pieces(
    pieces_df: DataFrame,
    best_fit: BestFit = BestFit(),
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign a `sequence_id` and an `offset` to each piece from `split_into_pieces`.

    Pieces within a sequence are contiguous, starting at offset zero. Equal-length pieces are
    placed in order of `doc_id` and `piece`, and ties between sequences go to the earliest opened,
    so the result does not depend on how the input is partitioned.
    """
    pieces_df = materialize(pieces_df)
    num_shards = 1 + pieces_df.count() // shard_pieces
    shard_id = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(num_shards))

    def pack_shard(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by(_PACKING_ORDER)
        bins, offsets = best_fit.place(sorted_table["length"].to_numpy())
        with_sequence_ids = sorted_table.append_column(
            "sequence_id", [bins * num_shards + key[0].as_py()]
        )
        return with_sequence_ids.append_column("offset", [offsets])

    schema = f"{pieces_df.schema.toDDL()}, sequence_id long, offset long"
    return pieces_df.groupBy(shard_id).applyInArrow(pack_shard, schema)


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces with token ids into `ids`, `doc_ids` and `lengths` per sequence."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _build_piece_batch(
    encoded_batch: pa.RecordBatch, end_id: int, piece_tokens: int
) -> pa.RecordBatch:
    token_counts = encoded_batch["ids"].value_lengths().to_numpy()
    ids = np.insert(
        encoded_batch["ids"].flatten().to_numpy(), np.cumsum(token_counts), end_id
    )
    piece_counts = token_counts // piece_tokens + 1
    first_lengths = token_counts % piece_tokens + 1
    row_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
    lengths = np.where(
        piece_indices == 0, first_lengths[row_indices], piece_tokens
    ).astype(np.int64)
    offsets = sizes_to_offsets(lengths)
    uint32_ids = ids.astype("<u4")
    return pa.record_batch(
        {
            "doc_id": encoded_batch["doc_id"].take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": first_lengths[row_indices]
            + piece_indices * piece_tokens
            - lengths,
            "length": lengths,
            "ids_crc32": [
                zlib.crc32(uint32_ids[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "ids": pa.ListArray.from_arrays(offsets, ids),
        }
    )
