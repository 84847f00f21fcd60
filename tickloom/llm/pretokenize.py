r"""Pre-tokenization: split texts into the pre-tokens within which byte-level BPE applies merges.

Pre-tokens are the matches of this pattern, computed per batch with vectorized array operations:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Iterable

import numpy as np
from tokenizers import Regex, normalizers

from tickloom.llm.batches import expand_ranges

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class Pretokenizer:
    """Finds pre-token boundaries.

    Each special token is a single pre-token, and the text on either side is split independently.
    """

    def __init__(self, special_tokens: Iterable[bytes] = ()):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = _classify_code_points()

    def boundaries(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of all pre-tokens in the UTF-8 texts concatenated in `data`."""
        special_spans = np.array(
            self._special_spans(data, text_offsets), np.int64
        ).reshape(-1, 2)
        byte_values = np.frombuffer(data + bytes(3), np.uint8)
        is_hard_boundary = np.zeros(len(byte_values), bool)
        is_hard_boundary[text_offsets] = is_hard_boundary[special_spans.ravel()] = True

        char_classes = self._kinds_of_bytes(byte_values)
        is_whitespace = char_classes == _BLANK
        is_start = is_hard_boundary.copy()
        is_start[1:] |= (char_classes[1:] != char_classes[:-1]) & (
            byte_values[:-1] != ord(" ")
        )
        whitespace_run_ends = np.flatnonzero(
            is_whitespace[:-1] & ~is_whitespace[1:] & ~is_hard_boundary[1:]
        )
        is_start[_character_starts(byte_values, whitespace_run_ends)] = True
        _mark_contractions(is_start, byte_values, is_hard_boundary)

        is_start[
            expand_ranges(
                special_spans[:, 0] + 1, special_spans[:, 1] - special_spans[:, 0] - 1
            )
        ] = False
        return np.flatnonzero(is_start[: len(data) + 1])

    def _special_spans(self, data: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
        return [
            match.span()
            for text_span in text_spans
            for match in self._special.finditer(data, *text_span)
        ]

    def _kinds_of_bytes(self, byte_values: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = self._kinds[:256].take(byte_values)
        lead_offsets = np.flatnonzero(byte_values >= 0xC0)
        widths = (
            2
            + (byte_values[lead_offsets] >= 0xE0).astype(np.int8)
            + (byte_values[lead_offsets] >= 0xF0)
        )
        for width in (2, 3, 4):
            starts = lead_offsets[widths == width]
            code_points = byte_values[starts].astype(np.int32) & (0x7F >> width)
            for i in range(1, width):
                code_points = code_points << 6 | byte_values[starts + i] & 0x3F
            char_classes[starts + np.arange(width)[:, None]] = self._kinds.take(
                code_points, mode="clip"
            )
        return char_classes


def _classify_code_points() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses the `tokenizers` regex engine because the classes depend on the Unicode version. Only the
    first four planes contain letters, numbers or whitespace. Surrogates are skipped because they
    are not valid characters.
    """
    code_points = np.r_[0:0xD800, 0xE000:0x40000].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    char_classes = np.full(code_points[-1] + 1, _OTHER, np.uint8)
    for char_class, complement_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_BLANK, r"\S+"),
    ):
        class_chars = normalizers.Replace(Regex(complement_pattern), "").normalize_str(
            all_chars
        )
        char_classes[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = char_class
    return char_classes


def _character_starts(byte_values: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    for _ in range(3):
        byte_offsets = byte_offsets - (byte_values[byte_offsets] & 0xC0 == 0x80)
    return byte_offsets


def _mark_contractions(
    is_start: np.ndarray, byte_values: np.ndarray, is_hard_boundary: np.ndarray
) -> None:
    """Mark a contraction as a pre-token in `is_start` only if its apostrophe already starts one."""
    apostrophe_offsets = np.flatnonzero((byte_values == ord("'")) & is_start)
    for contraction in _CONTRACTIONS:
        starts = apostrophe_offsets
        for i, expected_byte in enumerate(contraction[1:], 1):
            starts = starts[
                (byte_values[starts + i] == expected_byte)
                & ~is_hard_boundary[starts + i]
            ]
        is_start[starts + 1] = False
        is_start[starts + len(contraction)] = True
