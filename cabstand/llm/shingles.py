"""Vectorized helpers for near-duplicate detection: shingling, MinHash sketches and comparison."""

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabstand.llm.batches import pack, make_struct_array
from cabstand.llm.words import (
    Words,
    factorize,
    distinct,
    hash_strings,
    ngram_hashes,
    word_positions,
    mix_hashes,
)

TOKEN_DTYPE = np.dtype(np.uint16)

_CELLS_PER_BATCH = 1 << 21


def shingle_sets(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, after lowercasing A-Z.

    A text with fewer than ``shingle_words`` words produces a single shingle of all its words.
    """
    words = Words.of(pc.ascii_lower(texts))
    counts = words.counts()
    word_hashes = hash_strings(words.vocabulary)[words.ids]
    hashes = mix_hashes(
        ngram_hashes(word_hashes, word_positions(counts), shingle_words)
    )
    hashes_by_text = np.split(hashes, np.cumsum(counts)[:-1])
    return [
        distinct(text_hashes[min(shingle_words, len(text_hashes)) - 1 :])
        for text_hashes in hashes_by_text
    ]


def packed_sets(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Serialize the result of :func:`shingle_sets` as one binary value per text."""
    return pa.array(
        [shingle_set.tobytes() for shingle_set in shingle_sets(shingle_words, texts)],
        pa.binary(),
    )


def sketches(shingle_words: int, n_tokens: int, texts: pa.Array) -> pa.Array:
    """Compute ``n_shingles``, a ``digest`` of the shingle set and MinHash ``tokens`` for each text.

    A token is the minimum shingle hash under one random permutation, XOR-folded to 16 bits. The
    probability that two sets match on a token equals their Jaccard similarity.
    """
    sets = shingle_sets(shingle_words, texts)
    sizes = np.array([len(shingle_set) for shingle_set in sets])
    shingles = np.concatenate(sets).astype(np.uint32)
    offsets = (np.cumsum(sizes) - sizes)[sizes > 0]
    permuted = np.empty_like(shingles)
    min_hashes = [
        np.minimum.reduceat(np.multiply(shingles, multiplier, out=permuted), offsets)
        for multiplier in _hash_multipliers(n_tokens)
    ]
    tokens = np.zeros((len(sets), n_tokens), TOKEN_DTYPE)
    tokens[sizes > 0] = np.transpose([hashes ^ hashes >> 16 for hashes in min_hashes])
    return make_struct_array(
        n_shingles=sizes,
        digest=[hashlib.sha256(shingle_set).digest()[:16] for shingle_set in sets],
        tokens=pack(tokens.ravel(), np.full(len(sets), n_tokens)),
    )


def count_matching_tokens(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the matching tokens for every pair of sketches from ``left`` and ``right``."""
    return np.array([(right == tokens).sum(axis=1, dtype=np.int16) for tokens in left])


def jaccard_adjacency(
    shingles: np.ndarray, sizes: np.ndarray, percent: int
) -> np.ndarray:
    """Given concatenated sets, return the adjacency matrix for Jaccard similarity >= ``percent``."""
    ids = factorize(shingles)
    rows = np.repeat(np.arange(len(sizes)), sizes)
    doc_freq = np.bincount(ids)
    intersections = np.full((len(sizes), len(sizes)), (doc_freq == len(sizes)).sum())
    is_informative = (doc_freq > 1) & (doc_freq < len(sizes))
    rows = rows[is_informative[ids]]
    columns = (np.cumsum(is_informative) - 1)[ids[is_informative[ids]]]
    n_columns = is_informative.sum()
    batch_width = max(_CELLS_PER_BATCH // len(sizes), 1)
    for start in range(0, n_columns, batch_width):
        in_batch = (columns >= start) & (columns < start + batch_width)
        incidence = np.zeros(
            (len(sizes), min(batch_width, n_columns - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return 100 * intersections >= percent * (sizes[:, None] + sizes - intersections)


def first_reachable(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the lowest index in its component."""
    labels = adjacency.argmax(axis=1)
    while (
        labels != (min_labels := np.where(adjacency, labels, len(labels)).min(axis=1))
    ).any():
        labels = min_labels[min_labels]
    return labels


@cache
def _hash_multipliers(count: int) -> np.ndarray:
    """Return ``count`` odd multipliers, each of which defines a permutation of 32-bit hashes."""
    return mix_hashes(np.arange(1, count + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
