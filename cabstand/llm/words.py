"""Vectorized tokenization of text batches, and 64-bit hashing of words and n-grams."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cabstand.llm.batches import as_bytes, find_run_starts

# The two odd multipliers of the SplitMix64 finalizer.
_HASH_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in their original order.

    For each word, ``ids`` holds its ``vocabulary`` index and ``rows`` holds its text's row index.
    A word is a maximal run of characters other than space and U+0009 to U+000D.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        rows = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        ids = encoded.indices.to_numpy().astype(np.int64)
        return cls(encoded.dictionary, ids, rows, len(texts))

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.bincount(self.rows, minlength=self.n_texts)

    def totals(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``values``, one integer per vocabulary entry, over the words of each text."""
        weights = np.asarray(values, np.float64)[self.ids]
        return np.bincount(self.rows, weights, self.n_texts).astype(np.int64)

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as arrays of row indices, word IDs and counts."""
        vocab_size = max(len(self.vocabulary), 1)
        pair_keys, counts = np.unique(
            self.rows * vocab_size + self.ids, return_counts=True
        )
        return pair_keys // vocab_size, pair_keys % vocab_size, counts


def plain(texts: pa.Array) -> pa.Array:
    """Normalize texts to valid lowercase UTF-8, replacing each ASCII punctuation mark with a space."""
    lowercased = (
        text.decode(errors="replace").lower().encode() for text in as_bytes(texts)
    )
    return pa.array(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in lowercased], pa.string()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings)), np.uint64, len(strings)
    )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on all input bits."""
    mixed = (hashes ^ (hashes >> np.uint64(30))) * _HASH_MIX_MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> np.uint64(27))) * _HASH_MIX_MULTIPLIERS[1]
    return mixed ^ (mixed >> np.uint64(31))


def ngram_hashes(
    word_hashes: np.ndarray, positions: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram ending at each word, using shorter n-grams at the start of a text.

    ``positions`` holds the zero-based position of each word within its text.
    """
    hashes = word_hashes
    for _ in range(ngram_size - 1):
        prefix_hashes = mix_hashes(np.roll(hashes, 1))
        prefix_hashes[positions == 0] = 0
        hashes = prefix_hashes + word_hashes
    return hashes


def word_positions(counts: np.ndarray) -> np.ndarray:
    """Return each word's zero-based position within its text, given the word count of each text."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Much faster than ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def factorize(keys: np.ndarray | pa.Array) -> np.ndarray:
    """Encode keys as zero-based integer codes, assigned in order of first occurrence."""
    return pc.dictionary_encode(keys).indices.to_numpy().astype(np.int64)
