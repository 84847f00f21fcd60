"""A byte-level BPE vocabulary with a linear-time backtracking encoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible,
meaning that the pair is the encoding of its own bytes (Berglund and van der Merwe, "Formalizing
BPE Tokenization", 2023). The encoder therefore applies no merges. It uses an Aho-Corasick
automaton to find the longest token at each position, falls back to shorter ones if that token is
incompatible with the previous one, and backtracks when no candidate remains.
"""

import json
from array import array
from collections.abc import Callable, Hashable, Sequence
from functools import cached_property
from pathlib import Path
from typing import Any, Self

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tickloom.llm.batches import expand_ranges, sizes_to_offsets
from tickloom.llm.pretokenize import Pretokenizer

_NO_TOKEN = -1
# These limits cap each worker's caches at about 150 MB.
_PIECE_CACHE_SIZE = 650_000
_MAX_CACHED_PIECE_BYTES = 32
_PAIR_CACHE_SIZE = 300_000
_MAX_MERGE_PIECE_BYTES = 256


class Vocabulary:
    """A BPE vocabulary: tokens indexed by id, ordered merge rules, and special tokens with ids.

    Lookup tables are built lazily, so only the plain lists are serialised to the executors.
    """

    def __init__(
        self,
        tokens: Sequence[bytes],
        merges: Sequence[tuple[int, int]],
        special_tokens: dict[bytes, int],
    ):
        self._tokens = list(tokens)
        self._merges = list(merges)
        self._special = special_tokens
        self._pretokenizer = Pretokenizer(special_tokens)
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._offsets = sizes_to_offsets(np.array([len(token) for token in tokens]))

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a plain byte-level BPE from the JSON format of the `tokenizers` library."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec)
        vocab = spec["model"]["vocab"]
        byte_decoder = _byte_alphabet()
        special_tokens = {
            added["content"].encode(): added["id"] for added in spec["added_tokens"]
        }
        id_to_token = {
            token_id: text.translate(byte_decoder).encode("latin-1")
            for text, token_id in vocab.items()
        }
        id_to_token |= {token_id: token for token, token_id in special_tokens.items()}
        merge_pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        tokens = [
            id_to_token.get(token_id, b"") for token_id in range(max(id_to_token) + 1)
        ]
        return cls(
            tokens,
            [(vocab[left], vocab[right]) for left, right in merge_pairs],
            special_tokens,
        )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as token ids. Each distinct piece in the batch is encoded once."""
        data = b"".join(texts)
        text_offsets = sizes_to_offsets(
            np.array([len(text) for text in texts], np.int64)
        )
        piece_offsets = self._pretokenizer.boundaries(data, text_offsets)
        pieces = _binary_array(data, piece_offsets).dictionary_encode()
        ids_per_piece = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        id_offsets = ids_per_piece.offsets.take(
            np.searchsorted(piece_offsets, text_offsets)
        )
        return pa.ListArray.from_arrays(id_offsets, ids_per_piece.values)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes via the offset table, skipping unknown ids."""
        ids = id_lists.flatten().fill_null(_NO_TOKEN).to_numpy().astype(np.int64)
        starts = self._offsets.take(ids, mode="clip")
        sizes = self._offsets.take(ids + 1, mode="clip") - starts
        id_offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        data = self._bytes[expand_ranges(starts, sizes)]
        return _binary_array(data.tobytes(), sizes_to_offsets(sizes)[id_offsets])

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        packed = self._backtracker.encode_all(pieces.to_numpy(zero_copy_only=False))
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        return pa.ListArray.from_arrays(
            sizes_to_offsets(sizes), np.frombuffer(b"".join(packed), "i4")
        )

    @cached_property
    def _backtracker(self) -> "_Backtracker":
        return _Backtracker(self._tokens, self._merges, self._special)

    def __getstate__(self) -> dict:
        cached_attrs = ("_backtracker", "_merger")
        return {
            name: value
            for name, value in vars(self).items()
            if name not in cached_attrs
        }


class CompiledVocabulary(Vocabulary):
    """Produces the same ids in a third of the time by merging typical pieces in native code.

    Merging takes quadratic time, so long pieces still fall back to the backtracking encoder.
    """

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        sizes = pc.binary_length(pieces).to_numpy()
        has_separator = pc.match_substring(pieces, "\0").to_numpy(zero_copy_only=False)
        needs_fallback = has_separator | (sizes > _MAX_MERGE_PIECE_BYTES)
        encoder, rank_to_id = self._merger
        joined = b"\0".join(
            pieces.filter(~needs_fallback).to_numpy(zero_copy_only=False)
        )
        ids = rank_to_id[encoder.encode_to_numpy(joined.decode())]
        token_offsets = sizes_to_offsets(np.diff(self._offsets)[ids])
        id_offsets = np.searchsorted(
            token_offsets, sizes_to_offsets(sizes[~needs_fallback])
        )
        fallback_ids = Vocabulary._encode_pieces(self, pieces.filter(needs_fallback))
        combined = pa.concat_arrays(
            [pa.ListArray.from_arrays(id_offsets, ids), fallback_ids]
        )
        return combined.take(
            np.argsort(np.argsort(needs_fallback, stable=True), stable=True)
        )

    @cached_property
    def _merger(self) -> tuple[tiktoken.Encoding, np.ndarray]:
        """A tiktoken encoder for NUL-separated pieces, and its rank-to-token-id mapping."""
        merged_tokens = [
            self._tokens[left] + self._tokens[right] for left, right in self._merges
        ]
        ranked_tokens = dict.fromkeys(
            [*(bytes([code]) for code in range(256)), *merged_tokens, *self._special]
        )
        ranks = {token: rank for rank, token in enumerate(ranked_tokens)}
        token_to_id = {token: token_id for token_id, token in enumerate(self._tokens)}
        encoder = tiktoken.Encoding(
            "pieces", pat_str=r"[^\x00]+", mergeable_ranks=ranks, special_tokens={}
        )
        return encoder, np.array(
            [token_to_id[token] for token in ranked_tokens], np.int32
        )


class _BoundedCache(dict):
    """Memoises `compute`, clearing the cache once it holds `max_size` entries."""

    def __init__(self, compute: Callable[[Any], Any], max_size: int):
        self._compute, self._limit = compute, max_size

    def __missing__(self, key: Hashable) -> Any:
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class _Backtracker:
    """Backtracking encoder holding a vocabulary's lookup tables and a cache of recent pieces."""

    def __init__(
        self,
        tokens: list[bytes],
        merges: list[tuple[int, int]],
        special_tokens: dict[bytes, int],
    ):
        self._special = special_tokens
        self._sizes = [len(token) for token in tokens]
        self._pair_rank = {pair: rank for rank, pair in enumerate(merges)}
        self._rank = [_NO_TOKEN] * len(tokens)
        self._parts = [(_NO_TOKEN, _NO_TOKEN)] * len(tokens)

        token_to_id = {token: token_id for token_id, token in enumerate(tokens)}
        reachable = {bytes([code]): token_to_id[bytes([code])] for code in range(256)}
        for rank, (left, right) in enumerate(merges):
            parts_reachable = tokens[left] in reachable and tokens[right] in reachable
            if parts_reachable and not self._merges_across(left, right, before=rank):
                merged_id = reachable[tokens[left] + tokens[right]] = token_to_id[
                    tokens[left] + tokens[right]
                ]
                self._rank[merged_id], self._parts[merged_id] = rank, (left, right)

        # Matching reversed tokens against reversed text reports matches by their start position.
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._shorter = [_NO_TOKEN] * len(tokens)
        for token, token_id in reachable.items():
            self._automaton.add_word(token[::-1].decode("latin-1"), token_id)
            prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
            self._shorter[token_id] = next(
                (reachable[p] for p in prefixes if p in reachable), _NO_TOKEN
            )
        self._automaton.make_automaton()

        # Pair compatibility is computed lazily; the full table would have billions of entries.
        self._clashes = _BoundedCache(
            lambda pair: self._merges_across(*pair), _PAIR_CACHE_SIZE
        )
        self._known = _BoundedCache(self._encode, _PIECE_CACHE_SIZE)

    def encode_all(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return each piece's token ids, packed as 32-bit integers."""
        cache, encode_uncached = self._known, self._encode
        return [
            cache[p] if len(p) <= _MAX_CACHED_PIECE_BYTES else encode_uncached(p)
            for p in pieces
        ]

    def _encode(self, piece: bytes) -> bytes:
        """Encode one piece as packed token ids.

        Runs in linear time: each prefix has a unique encoding, so no position is reached twice.
        """
        if piece in self._special:
            return array("i", [self._special[piece]]).tobytes()
        sizes = self._sizes
        next_prefix = self._shorter
        incompatible = self._clashes
        # The longest token starting at each position, keyed by the number of bytes after it.
        longest_match = dict(
            reversed([*self._automaton.iter(piece[::-1].decode("latin-1"))])
        )
        bytes_after, tokens = len(piece) - 1, []
        token = longest_match[bytes_after]
        while True:
            if token == _NO_TOKEN:
                last_token = tokens.pop()
                bytes_after += sizes[last_token]
                token = next_prefix[last_token]
            elif tokens and incompatible[tokens[-1], token]:
                token = next_prefix[token]
            else:
                tokens.append(token)
                bytes_after -= sizes[token]
                if bytes_after < 0:
                    return array("i", tokens).tobytes()
                token = longest_match[bytes_after]

    def _merges_across(
        self, left: int, right: int, before: float = float("inf")
    ) -> bool:
        """Return whether BPE would merge across the boundary of two tokens before building both.

        Their merges are undone in reverse rank order. On equal ranks, BPE merges the left first.
        """
        while self._pair_rank.get((left, right), before) >= before:
            if self._rank[left] > self._rank[right]:
                before = self._rank[left]
                left = self._parts[left][1]
            elif self._rank[right] != _NO_TOKEN:
                before = self._rank[right] + 1
                right = self._parts[right][0]
            else:
                return False
        return True


def _binary_array(data: bytes, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _byte_alphabet() -> dict[int, int]:
    """Map code points from U+0100 up to the non-printable bytes they denote in vocabulary files."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return dict(
        enumerate((code for code in range(256) if code not in printable), 0x100)
    )


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, unsupported_model_options))
        or any(
            added.get(option)
            for added in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer or further options is supported"
        )
