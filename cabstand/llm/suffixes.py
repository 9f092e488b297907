"""Vectorized suffix sort steps: bucket the suffixes, then sort each bucket to a fixed depth."""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from cabstand.llm.batches import find_run_starts

_DIGIT_BYTES = 8
_WINDOWS_PER_BATCH = 1 << 17

# The rolling hash base can be any odd number; this is 2^64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15


def iter_anchored_runs(
    data: np.ndarray, lengths: np.ndarray, depth: int, grams_per_window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Group the ``depth``-byte windows of concatenated texts into runs that share an anchor.

    A window's anchor is its minimizer: the smallest of its ``grams_per_window`` n-gram hashes.
    Identical windows have the same anchor, and consecutive windows share one for
    ``grams_per_window / 2`` bytes on average. All windows in a run are anchored on the same n-gram
    occurrence, so a run contains no duplicate windows.

    Yields arrays of each run's start offset in ``data``, window count and anchor.
    """
    ends = np.cumsum(lengths)
    bounds = np.concatenate([ends, ends - depth + 1])
    for offset in range(0, len(data) - depth + 1, _WINDOWS_PER_BATCH):
        hashes = _gram_hashes(
            data[offset : offset + _WINDOWS_PER_BATCH + depth - 1],
            depth - grams_per_window + 1,
        )
        anchors = _sliding_minimum(hashes, grams_per_window)
        is_start = np.ones(len(anchors), bool)
        is_start[1:] = (anchors[1:] != anchors[:-1]) | (
            hashes[: len(anchors) - 1] == anchors[:-1]
        )
        is_start[
            bounds[(bounds >= offset) & (bounds < offset + len(anchors))] - offset
        ] = True
        starts = np.flatnonzero(is_start)
        counts = np.diff(starts, append=len(anchors))
        positions = offset + starts
        in_one_text = (
            positions + depth <= ends[np.searchsorted(ends, positions, side="right")]
        )
        yield positions[in_one_text], counts[in_one_text], anchors[starts[in_one_text]]


def find_tied_suffixes(
    data: bytes, suffixes: np.ndarray, buckets: np.ndarray, depth: int
) -> np.ndarray:
    """Return the suffixes whose first ``depth`` bytes match another suffix in the same bucket.

    Uses an MSD radix sort with 8-byte digits, stopping at ``depth``. Each pass reorders only groups
    whose digits differ and drops singleton groups. ``buckets`` holds the initial group ids,
    ascending from 0.
    """
    digit_at = np.ndarray(len(data), ">u8", data + bytes(_DIGIT_BYTES), strides=(1,))
    suffixes, groups = suffixes.copy(), buckets
    for offset in range(0, depth, _DIGIT_BYTES):
        if not len(suffixes):
            break
        digits = digit_at[offset:][suffixes] >> np.uint64(
            8 * max(0, offset + _DIGIT_BYTES - depth)
        )
        needs_sort = np.zeros(groups[-1] + 1, bool)
        needs_sort[
            groups[1:][(groups[1:] == groups[:-1]) & (digits[1:] != digits[:-1])]
        ] = True
        to_sort = np.flatnonzero(needs_sort[groups])
        order = to_sort[np.lexsort((digits[to_sort], groups[to_sort]))]
        suffixes[to_sort], digits[to_sort] = suffixes[order], digits[order]
        sizes = np.diff(find_run_starts(groups, digits), append=len(digits))
        suffixes = suffixes[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        groups = np.repeat(np.arange(len(sizes)), sizes)
    return suffixes


def _gram_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial rolling hash, modulo 2^64, of every ``length``-byte n-gram."""
    powers, inverses = _powers(1 << len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
    differences = prefix_sums[length:] - prefix_sums[:-length]
    return (differences * inverses[: len(differences)]).view(np.int64)


@lru_cache(maxsize=8)
def _powers(count: int) -> list[np.ndarray]:
    exponents = np.arange(count, dtype=np.uint64)
    return [
        np.uint64(base) ** exponents
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
    ]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = np.minimum(values[:-shift], values[shift:])
        covered += shift
    return values
