"""Vocabulary file resolution and BPE merge lookup."""

import os
from collections.abc import Sequence
from pathlib import Path

import numpy as np

from parcelworks.errors import InputError

# Sentinel rank for pairs with no merge rule.
NO_RANK = np.iinfo(np.int32).max


def vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of ``name`` in ``folder`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    if not path.is_file():
        raise InputError(
            f"there is no vocabulary {path}; name its folder or set TOKENIZER_DIR"
        )
    return path


class MergeTable:
    """Lookup table of BPE merge rules, each given as (left symbol, right symbol, rank, merged symbol)."""

    def __init__(self, merges: Sequence[tuple[int, int, int, int]]) -> None:
        left, right, ranks, merged = np.array(sorted(merges), np.int64).T
        self._pairs = left << 32 | right
        self._ranks = ranks.astype(np.int32)
        self._merged = merged.astype(np.int32)
        self._dict: dict[tuple[int, int], tuple[int, int]] = {}

    def look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rank and merged symbol of each pair. Pairs with no merge rule get ``NO_RANK``."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs[:-1].searchsorted(pairs)
        return (
            np.where(self._pairs[indices] == pairs, self._ranks[indices], NO_RANK),
            self._merged[indices],
        )

    def as_dict(self) -> dict[tuple[int, int], tuple[int, int]]:
        """Return a cached mapping from pair to (rank, merged symbol), for single-pair lookups."""
        if not self._dict:
            entries = zip(
                self._pairs.tolist(),
                self._ranks.tolist(),
                self._merged.tolist(),
                strict=True,
            )
            self._dict = {
                divmod(pair, 2**32): (rank, merged) for pair, rank, merged in entries
            }
        return self._dict
