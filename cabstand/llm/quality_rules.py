"""Quality filters based on word counts, repetition and compression-ratio bands.

The compression ratio of prose depends mostly on its length. Templates, loops and lists compress far
better, while encoded or random data barely compresses. A normal document-level ratio can mask
either, so each document's chunks are checked against the same bands.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame

from cabstand.llm.batches import (
    Batches,
    as_bytes,
    map_batches,
    iter_slices,
    make_struct_array,
    apply_text_udf,
)
from cabstand.llm.tables import text_or_empty
from cabstand.llm.words import Words, factorize

_SYMBOLS = b"#*$%&|<>"

# Whitespace and UTF-8 continuation bytes, neither of which starts a word character.
_NON_WORD_CHAR_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_REPEAT_WINDOW = 3

# For fitting, ratios are quantized to thousandths of the band midpoint at the text's length.
_BAND_STEPS = 1000

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, compression_ratio double, odd_chunk_share double, "
    "reason string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    Each entry in ``bands`` is a length in bytes with the minimum and maximum zstandard ratio
    (compressed / uncompressed size) allowed at that length. Bounds between lengths are interpolated
    on a log scale. The defaults leave a wide margin around prose in Latin and CJK scripts.
    """

    fewest_words: int = 50
    most_repeat_percent: int = 50
    chunk_bytes: int = 1024
    most_odd_chunk_share: float = 1 / 3
    level: int = 3
    bands: tuple[tuple[int, float, float], ...] = (
        (64, 0.55, 1.25),
        (256, 0.40, 1.05),
        (1024, 0.28, 0.76),
        (4096, 0.22, 0.68),
        (16384, 0.18, 0.62),
        (65536, 0.15, 0.58),
    )

    def __post_init__(self) -> None:
        lengths = [0, *(length for length, _, _ in self.bands)]
        if self.chunk_bytes < 1 or not self.bands or lengths != sorted(set(lengths)):
            raise ValueError(
                f"need a positive chunk size and bands of rising length: {self}"
            )
        if any(lower >= upper for _, lower, upper in self.bands):
            raise ValueError(
                f"a band's least ratio must lie below its greatest: {self}"
            )

    def limits(self, lengths: ArrayLike) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper compression-ratio bounds for each length."""
        band_lengths, lower, upper = np.transpose(self.bands)
        interpolate = partial(
            np.interp, np.log(np.maximum(lengths, 1)), np.log(band_lengths)
        )
        return interpolate(lower), interpolate(upper)

    def side_of_band(self, lengths: np.ndarray, ratios: np.ndarray) -> np.ndarray:
        """Return -1 below the band, 1 above it, and 0 if within it or too short for any band."""
        lower, upper = self.limits(lengths)
        return ((ratios > upper).astype(int) - (ratios < lower)) * (
            lengths >= self.bands[0][0]
        )


def measure_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, full-text quality metrics, ``kept`` and any rejection ``reason`` per row.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` words in
    a trigram that occurs more than once in the text. ``base_failed`` flags too few words or too
    much repetition. ``odd_chunk_share`` is the fraction of bytes in chunks outside their band.

    Rows are evaluated independently, regardless of ids or duplicates, and without a shuffle. Null
    text is treated as empty: it has a null ratio and is rejected as too short. Texts longer than
    the last band use that band, other columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", _metrics_column(docs, rules).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`measure_quality`, with all their columns."""
    return docs.filter(_metrics_column(docs, rules)["kept"])


def fit_bands(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    tail: float = 0.01,
    margin: float = 0.1,
) -> QualityRules:
    """Return ``rules`` with bands fitted to the compression ratios of ``docs`` and their chunks.

    Use this for scripts or text types that the default bands do not suit. Each sample (a text or
    chunk) is assigned to the band nearest its length. The fraction ``tail`` is trimmed from each
    end, and the bounds are then widened by the fraction ``margin``. Ratios are aggregated in a
    fixed-size histogram. A band with fewer than ``1 / tail`` samples is interpolated from its
    neighbours. If no band has enough, as with empty input, the rules are returned unchanged.

    Null and empty texts are skipped, duplicate rows each count, and other columns are ignored.
    """
    if not (0 < tail < 0.5 and 0 < margin < 1):
        raise ValueError(
            "the tail must lie between 0 and 0.5, and the margin between 0 and 1"
        )
    texts = docs.select(text_or_empty().alias("text"))
    quantized = map_batches(
        texts, partial(_quantize_ratios, rules), "band long, step long"
    )
    histogram = quantized.groupBy("band", "step").count().toArrow()
    band_ids, steps, counts = (column.to_numpy() for column in histogram.columns)
    populated_bands = np.flatnonzero(np.bincount(band_ids, counts) * tail >= 1)
    if not len(populated_bands):
        return rules
    quantiles = partial(np.quantile, q=[tail, 1 - tail], method="inverted_cdf")
    bounds = [
        quantiles(steps[band_ids == band], weights=counts[band_ids == band])
        for band in populated_bands
    ]
    lengths = [length for length, _, _ in rules.bands]
    lower, upper = (
        (
            np.interp(range(len(lengths)), populated_bands, bound)
            * _band_step_size(rules, lengths)
            * factor
        ).tolist()
        for bound, factor in zip(np.transpose(bounds), (1 - margin, 1 + margin))
    )
    return replace(rules, bands=tuple(zip(lengths, lower, upper)))


def count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a trigram repeated within that text."""
    vocab_size = len(words.vocabulary)
    ngram_ids = words.rows * vocab_size + words.ids
    for offset in range(1, _REPEAT_WINDOW):
        ngram_ids = factorize(ngram_ids[:-1] * vocab_size + words.ids[offset:])
    in_same_text = words.rows[: len(ngram_ids)] == words.rows[_REPEAT_WINDOW - 1 :]
    is_repeated = in_same_text & (
        np.bincount(ngram_ids[in_same_text], minlength=len(ngram_ids))[ngram_ids] > 1
    )
    is_covered = np.zeros(len(words.ids), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[offset : offset + len(ngram_ids)] |= is_repeated
    return np.bincount(words.rows[is_covered], minlength=words.n_texts)


def _metrics_column(docs: DataFrame, rules: QualityRules) -> Column:
    return apply_text_udf(docs, partial(_compute_metrics, rules), _METRICS_SCHEMA)


def _compute_metrics(rules: QualityRules, texts: pa.Array) -> pa.Array:
    raw_texts = as_bytes(texts)
    words = Words.of(texts)
    n_words = words.counts()
    n_repeat_words = count_repeated_words(words)
    too_short = n_words < rules.fewest_words
    too_many_repeats = 100 * n_repeat_words > rules.most_repeat_percent * n_words
    lengths, ratios = _measure_compression(rules, raw_texts)
    band_side = rules.side_of_band(lengths, ratios)
    outlier_fraction = _count_outlier_chunk_bytes(
        rules, raw_texts, lengths
    ) / np.maximum(lengths, 1)
    failures = {
        "too_short": too_short,
        "repeated_words": too_many_repeats,
        "repetitive": band_side < 0,
        "incompressible": band_side > 0,
        "odd_chunks": outlier_fraction > rules.most_odd_chunk_share,
    }
    reasons = np.select(list(failures.values()), list(failures), "")
    return make_struct_array(
        n_words=n_words,
        word_chars=[
            len(text.translate(None, _NON_WORD_CHAR_BYTES)) for text in raw_texts
        ],
        n_symbols=lengths - [len(text.translate(None, _SYMBOLS)) for text in raw_texts],
        n_dup_lines=[_count_duplicate_lines(text) for text in raw_texts],
        n_repeat_words=n_repeat_words,
        base_failed=too_short | too_many_repeats,
        kept=reasons == "",
        compression_ratio=pa.array(ratios, mask=lengths == 0),
        odd_chunk_share=outlier_fraction,
        reason=pa.array(reasons, pa.string(), mask=reasons == ""),
    )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _measure_compression(
    rules: QualityRules, samples: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and compression ratio of each sample."""
    compress = zstandard.ZstdCompressor(level=rules.level).compress
    lengths = np.fromiter(map(len, samples), np.int64, len(samples))
    compressed_lengths = np.fromiter(
        (len(compress(sample)) for sample in samples), np.int64, len(samples)
    )
    return lengths, compressed_lengths / np.maximum(lengths, 1)


def _split_into_chunks(rules: QualityRules, raw_texts: list[bytes]) -> list[bytes]:
    chunk_size = rules.chunk_bytes
    return [
        text[start : start + chunk_size]
        for text in raw_texts
        for start in range(0, len(text), chunk_size)
    ]


def _count_outlier_chunk_bytes(
    rules: QualityRules, raw_texts: list[bytes], lengths: np.ndarray
) -> np.ndarray:
    rows = np.repeat(np.arange(len(raw_texts)), -(-lengths // rules.chunk_bytes))
    sizes, ratios = _measure_compression(rules, _split_into_chunks(rules, raw_texts))
    return np.bincount(
        rows, sizes * (rules.side_of_band(sizes, ratios) != 0), len(raw_texts)
    )


def _band_step_size(rules: QualityRules, lengths: ArrayLike) -> np.ndarray:
    return np.mean(rules.limits(lengths), axis=0) / _BAND_STEPS


def _quantize_ratios(rules: QualityRules, texts: Batches) -> Batches:
    """Yield ``band`` and the quantized ratio ``step`` for texts and chunks long enough for a band."""
    band_lengths = np.array([length for length, _, _ in rules.bands])
    midpoints = np.sqrt(band_lengths[:-1] * band_lengths[1:])
    for batch in texts:
        for row_slice in iter_slices(batch["text"]):
            raw_texts = as_bytes(batch["text"][row_slice])
            samples = [
                text for text in raw_texts if len(text) > rules.chunk_bytes
            ] + _split_into_chunks(rules, raw_texts)
            lengths, ratios = _measure_compression(
                rules, [s for s in samples if len(s) >= band_lengths[0]]
            )
            steps = np.rint(ratios / _band_step_size(rules, lengths)).astype(np.int64)
            yield pa.record_batch(
                {"band": np.searchsorted(midpoints, lengths), "step": steps}
            )
