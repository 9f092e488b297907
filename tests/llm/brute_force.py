"""Unoptimized pure-Python reference implementations of the corpus operators."""

import math
import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

Texts = Sequence[str | None]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return (text or "").encode().lower().decode()


def ngrams(items: Sequence, n: int) -> list:
    """Return all contiguous subsequences of length ``n``."""
    return [items[start : start + n] for start in range(len(items) - n + 1)]


def compute_base_metrics(text: str | None) -> tuple:
    """Compute the base quality metrics for a text.

    Return the counts of words, word characters, symbols, duplicate lines and words in repeated
    trigrams, followed by whether the text fails the base rules.
    """
    words = tuple(split_words(text))
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(ngrams(words, 3))
    repeat_starts = [
        start for start, gram in enumerate(ngrams(words, 3)) if counts[gram] > 1
    ]
    n_repeated = len({start + offset for start in repeat_starts for offset in range(3)})
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def compute_contamination(
    text: str | None, benchmark_items: Sequence[tuple], n: int = 10
) -> tuple:
    """Return the word count, the number of words in benchmark n-grams, and the matched item IDs."""

    def tokenize(raw_text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(raw_text))
        )

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in benchmark_items:
        ngram_size = min(n, len(tokenize(item_text)))
        item_ngrams = set(ngrams(tokenize(item_text), ngram_size)) - {()}
        for start, gram in enumerate(ngrams(words, ngram_size)):
            if gram in item_ngrams:
                matched_positions.update(range(start, start + ngram_size))
                matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def compute_source_targets(
    sizes: dict, weights: Sequence[float], budget: float, max_epochs: int
) -> dict:
    """Compute each source's target size, iteratively redistributing budget above the epoch cap."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weight = {
        source: weights[rank % len(weights)] for rank, source in enumerate(sources)
    }
    capped: dict = {}
    while uncapped := [source for source in sizes if source not in capped]:
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weight.get, uncapped)
        )
        over_cap = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if scale * weight[s] > max_epochs * sizes[s]
        }
        if not over_cap:
            return capped | {source: scale * weight[source] for source in uncapped}
        capped |= over_cap
    return capped


def find_connected_components(texts: Texts, n: int, threshold_pct: int) -> list[tuple]:
    """Cluster texts by all-pairs Jaccard similarity of their shingles.

    Return each text's index, distinct shingle count and the lowest index in its component.
    """
    tokenized = [tuple(split_words(lowercase_ascii(text))) for text in texts]
    shingle_sets = [
        set(ngrams(words, min(n, len(words)))) - {()} for words in tokenized
    ]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if labels[a] != labels[b] and (
            overlap := len(shingle_sets[a] & shingle_sets[b])
        ):
            if 100 * overlap >= threshold_pct * (
                len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                low, high = sorted((labels[a], labels[b]))
                labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles), labels[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def compute_backoff_scores(
    texts: Texts, order: int, backoff_factor: float, trusted: Texts | None = None
) -> list[tuple]:
    """Return each text's word count, backoff count, unseen word count and log10 score.

    N-gram counts come from ``trusted`` if given, otherwise from the other texts (leave-one-out).
    """

    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(split_words(re.sub(r"[!-/:-@\[-`{-~]", " ", (text or "").lower())))

    def count_ngrams(corpus: Texts) -> Counter:
        orders = range(1, order + 1)
        counts = Counter(
            g
            for words in map(tokenize, corpus)
            for n in orders
            for g in ngrams(words, n)
        )
        counts[()] = sum(len(tokenize(text)) for text in corpus)
        return counts

    corpus_counts = count_ngrams(texts if trusted is None else trusted)
    results = []
    for text in texts:
        words, ref_counts = tokenize(text), corpus_counts - count_ngrams(
            [text] if trusted is None else []
        )
        ref_counts[()] = max(ref_counts[()], 1)
        score, n_backed_off, n_unseen = 0.0, 0, 0
        for end in range(1, len(words) + 1):
            gram = words[max(end - order, 0) : end]
            weight = 1.0
            n_backed_off += not ref_counts[gram]
            while gram and not ref_counts[gram]:
                gram, weight = gram[1:], weight * backoff_factor
            n_unseen += not gram
            score += math.log10(
                weight * (ref_counts[gram] if gram else 1) / ref_counts[gram[:-1]]
            )
        results.append((len(words), n_backed_off, n_unseen, score))
    return results


def find_repeated_spans(texts: Texts, min_bytes: int) -> list[tuple]:
    """Return each text's byte length, repeated spans and remaining bytes by counting all windows."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        window for text in encoded_texts for window in ngrams(text, min_bytes)
    )
    results = []
    for text in encoded_texts:
        mask = bytearray(len(text))
        for start, window in enumerate(ngrams(text, min_bytes)):
            if counts[window] > 1:
                mask[start : start + min_bytes] = b"\1" * min_bytes
        runs = [
            list(run)
            for repeated, run in groupby(range(len(text)), mask.__getitem__)
            if repeated
        ]
        remaining = bytes(byte for byte, repeated in zip(text, mask) if not repeated)
        results.append((len(text), [(run[0], run[-1] + 1) for run in runs], remaining))
    return results
