"""Hamming-distance self-join of 64-bit fingerprints by pairwise traversal of their binary trie.

The traversal starts with the root paired with itself. Each step pairs the children of both nodes,
counts a mismatch where they take different branches, and prunes the pair once its mismatches exceed
the error budget. Spark expands the upper levels until the fingerprints under a node pair fit in one
task, which then continues to the leaves. Dense subtrees are expanded further before partitioning.

Two matching fingerprints have at most half their mismatches in one of their halves. The trie is
therefore traversed twice, once with each half as the prefix, and the prefix gets half the budget.
This limits the number of candidate pairs in the dense upper levels.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.skew import broadcast_or_salted_join
from tickloom.session import materialize

MAX_ROWS_PER_TASK = 200_000

_BITS, _HALF = 64, 32
_LEVELS_PER_STEP = 4
_MAX_FRONTIER_PAIRS = 1 << 16


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, task_rows: int = MAX_ROWS_PER_TASK
) -> DataFrame:
    """Return edges (`a`, `b`) that span each connected component of matching fingerprints.

    Distinct `fingerprint` values match if they differ in at most `max_distance` bits. Each task
    reduces its matches to a spanning forest, so a dense cluster yields about one edge per member
    rather than all pairs. No task processes more than `task_rows` fingerprints at a time. The input
    is read more than once.
    """
    if max_distance < 0 or task_rows < 2:
        raise ValueError("max_distance must be at least 0, and task_rows at least 2")
    paths = F.array("fingerprint", _swap_halves(F.col("fingerprint")))
    members = fingerprints.select(F.posexplode(paths).alias("swapped", "path"))
    members = members.withColumn("errors", F.lit(0).cast("long"))
    n_fingerprints = fingerprints.count()
    task_inputs = []
    for depth in range(_LEVELS_PER_STEP, _BITS + 1, _LEVELS_PER_STEP):
        members = _expand_to_depth(members, depth, _error_budget(depth, max_distance))
        if n_fingerprints >> depth > task_rows:
            continue
        oversized = materialize(
            _find_oversized_pairs(members, task_rows), n_fingerprints
        )
        if not (n_oversized := oversized.count()):
            task_inputs.append(members.select("pair", "path"))
            break
        flagged = materialize(
            broadcast_or_salted_join(
                members, oversized, "pair", "path", n_oversized, "left"
            )
        )
        task_inputs.append(
            flagged.filter(F.col("has_both_nodes").isNull()).select("pair", "path")
        )
        members = flagged.filter("has_both_nodes")
    pair_members = reduce(DataFrame.union, task_inputs).select("pair.*", "path")
    edges = pair_members.groupBy("swapped", "depth", "errors", "node").applyInArrow(
        lambda group: _build_spanning_forest(group, max_distance),
        "swapped int, a long, b long",
    )
    unswapped = [
        F.when(F.col("swapped") == 1, _swap_halves(F.col(name))) for name in "ab"
    ]
    return edges.select(
        *[F.coalesce(path, name).alias(name) for path, name in zip(unswapped, "ab")]
    )


def _error_budget(depth: int, max_distance: int) -> int:
    """Return the maximum number of mismatched bits allowed for a node pair at `depth`."""
    return max_distance // 2 if depth <= _HALF else max_distance


def _swap_halves(bits: Column) -> Column:
    return F.shiftleft(bits, _HALF).bitwiseOR(F.shiftrightunsigned(bits, _HALF))


def _expand_to_depth(members: DataFrame, depth: int, budget: int) -> DataFrame:
    """Return one row per fingerprint and node pair at `depth` that includes its node.

    `errors` is the XOR mask of the two nodes' prefixes.
    """
    branch_masks = [
        mask for mask in range(1 << _LEVELS_PER_STEP) if mask.bit_count() <= budget
    ]
    error_mask = F.shiftleft("errors", _LEVELS_PER_STEP).bitwiseOR(F.col("turn"))
    expanded = members.withColumn("turn", F.explode(F.lit(branch_masks))).withColumn(
        "errors", error_mask
    )
    prefix = F.shiftrightunsigned("path", _BITS - depth)
    min_prefix = F.least(prefix, prefix.bitwiseXOR(F.col("errors"))).alias("node")
    pair_key = F.struct("swapped", F.lit(depth).alias("depth"), "errors", min_prefix)
    within_budget = expanded.filter(F.bit_count("errors") <= budget)
    return within_budget.select(
        "swapped", "path", "errors", prefix.alias("own"), pair_key.alias("pair")
    )


def _find_oversized_pairs(members: DataFrame, task_rows: int) -> DataFrame:
    """Return the node pairs with more than `task_rows` fingerprints.

    `has_both_nodes` is false if either node is empty, in which case the pair can be pruned.
    """
    prefix_xor = F.min("own").bitwiseXOR(F.max("own")).alias("spread")
    pair_sizes = members.groupBy("pair").agg(F.count("*").alias("size"), prefix_xor)
    has_both_nodes = (F.col("spread") == F.col("pair.errors")).alias("has_both_nodes")
    return pair_sizes.filter(F.col("size") > task_rows).select("pair", has_both_nodes)


def _build_spanning_forest(members: pa.Table, max_distance: int) -> pa.Table:
    """Connect each fingerprint under one node pair to the minimum of its local component."""
    swapped, depth, error_mask = (
        members[name][0].as_py() for name in ("swapped", "depth", "errors")
    )
    paths = np.sort(members["path"].to_numpy().view(np.uint64))
    roots = np.arange(len(paths))
    for left_idx, right_idx in _traverse_trie(
        paths, depth, (error_mask % 2**_BITS).bit_count(), max_distance
    ):
        roots = _union_components(roots, left_idx, right_idx)
    non_roots = np.flatnonzero(roots != np.arange(len(paths)))
    endpoints = {
        "a": paths[non_roots].view(np.int64),
        "b": paths[roots[non_roots]].view(np.int64),
    }
    return pa.table(
        {"swapped": np.full(len(non_roots), swapped, np.int32), **endpoints}
    )


def _traverse_trie(
    paths: np.ndarray, depth: int, mismatches: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of matching index pairs from the sorted `paths` under one node pair.

    A node is an index range of `paths`. A frontier has one column per node pair, with the rows
    `low`, `high`, `other_low`, `other_high` and `mismatches`. Large frontiers are traversed depth
    first in batches to bound memory use.
    """
    n_paths = len(paths)
    boundary = np.count_nonzero(paths >> (_BITS - depth) == paths[0] >> (_BITS - depth))
    initial_pair = (
        [0, boundary, boundary, n_paths, mismatches]
        if mismatches
        else [0, n_paths, 0, n_paths, 0]
    )
    stack = [(depth, np.array(initial_pair).reshape(5, 1))]
    while stack:
        depth, frontier = stack.pop()
        low, high, other_low, other_high, mismatches = frontier
        is_candidate = (
            (low < high)
            & (other_low < other_high)
            & (mismatches <= _error_budget(depth, max_distance))
        )
        is_leaf = is_candidate & (high - low == 1) & (other_high - other_low == 1)
        left_idx = low[is_leaf]
        right_idx = other_low[is_leaf]
        is_match = (left_idx != right_idx) & (
            np.bitwise_count(paths[left_idx] ^ paths[right_idx]) <= max_distance
        )
        if is_match.any():
            yield left_idx[is_match], right_idx[is_match]
        internal_pairs = frontier[:, is_candidate & ~is_leaf]
        for offset in range(0, internal_pairs.shape[1], _MAX_FRONTIER_PAIRS):
            children = _expand_child_pairs(
                paths, internal_pairs[:, offset : offset + _MAX_FRONTIER_PAIRS], depth
            )
            stack.append((depth + 1, children))


def _expand_child_pairs(
    paths: np.ndarray, frontier: np.ndarray, depth: int
) -> np.ndarray:
    low, high, other_low, other_high, mismatches = frontier
    find_split = partial(_find_split_index, paths, _BITS - 1 - depth)
    middle = find_split(low)
    other_middle = find_split(other_low)
    # For a node paired with itself, (right, left) duplicates (left, right), so give it an empty range.
    mirrored_high = np.where(mismatches == 0, middle, high)
    return np.block(
        [
            [low, middle, low, middle],
            [middle, high, middle, mirrored_high],
            [other_low, other_middle, other_middle, other_low],
            [other_middle, other_high, other_high, other_middle],
            [mismatches, mismatches, mismatches + 1, mismatches + 1],
        ]
    )


def _find_split_index(paths: np.ndarray, bit: int, low: np.ndarray) -> np.ndarray:
    """Return the index at which paths with `bit` set begin, for each node starting at `low`."""
    return np.searchsorted(paths, (paths[low] >> bit | 1) << bit)


def _union_components(
    roots: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Union each (`left_idx`, `right_idx`) pair and return every index's component minimum."""
    while (is_disjoint := roots[left_idx] != roots[right_idx]).any():
        left_idx = roots[left_idx[is_disjoint]]
        right_idx = roots[right_idx[is_disjoint]]
        np.minimum.at(
            roots, np.maximum(left_idx, right_idx), np.minimum(left_idx, right_idx)
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
