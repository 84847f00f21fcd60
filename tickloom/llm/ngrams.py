"""Hashed character n-gram features for the text classifiers."""

from dataclasses import dataclass

import numpy as np

from tickloom.llm.batches import find_run_starts

# Odd 32-bit multipliers: one for the rolling hash, one to mix it into the high bits.
_ROLL = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)
_SPACE = np.uint32(ord(" "))


@dataclass(frozen=True)
class CharNgrams:
    """Hashes n-grams of `shortest` to `longest` characters into 2^`bits` features.

    The text is lowercased, control characters are treated as spaces, and both ends are padded with
    a space so that the n-grams capture every word boundary.
    """

    shortest: int
    longest: int
    bits: int

    @property
    def size(self) -> int:
        """The number of features."""
        return 1 << self.bits

    def hashes(self, text: str) -> np.ndarray:
        """Return the feature index of every n-gram in the text, including duplicates."""
        code_points = np.frombuffer(f" {text} ".lower().encode("utf-32-le"), np.uint32)
        code_points = rolling_hashes = np.maximum(code_points, _SPACE)
        hashes_by_length = [rolling_hashes]
        for offset in range(1, self.longest):
            rolling_hashes = rolling_hashes[:-1] * _ROLL + code_points[offset:]
            hashes_by_length.append(rolling_hashes)
        return np.concatenate(hashes_by_length[self.shortest - 1 :]) * _SPREAD >> (
            32 - self.bits
        )

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the text's distinct feature indices in ascending order, and their counts."""
        features = np.sort(self.hashes(text))
        run_starts = find_run_starts(features)
        return features[run_starts], np.diff(run_starts, append=len(features))
