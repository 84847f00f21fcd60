"""Helpers for tasks that process Arrow batches of text."""

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size, serialised with cloudpickle like the functions using it.

    A plain broadcast pickles classes by reference, which fails where code is shipped by value.
    """
    return spark.sparkContext.broadcast(_Cloudpickled(model))


def slice_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `target_bytes` of `text` to bound a task's memory use."""
    for batch in batches:
        yield from slice_by_weight(
            batch, pc.binary_length(batch["text"]).to_numpy(), target_bytes
        )


def slice_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, target_weight: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose row weights sum to about `target_weight`.

    Rows are never split, so the last row of a slice may push it over the target.
    """
    boundaries = [
        *find_run_starts(sizes_to_offsets(weights)[:-1] // target_weight).tolist(),
        batch.num_rows,
    ]
    for start, stop in pairwise(boundaries):
        yield batch.slice(start, stop - start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments of `sizes`, plus the final end offset."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges [start, start + size)."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


class _Cloudpickled:
    """Wrapper that serialises its value with cloudpickle and unpickles as that value."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
