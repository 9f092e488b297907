"""Toxicity labeling functions (voters): lexicons, patterns, and terms induced from labeled text."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    median,
    octet_length,
    posexplode,
    sqrt,
    substring,
    try_divide,
)

from cabstand.llm.batches import Batches, map_batches, iter_slices, apply_text_udf
from cabstand.llm.shingles import TOKEN_DTYPE, sketches
from cabstand.llm.tables import Store
from cabstand.llm.words import Words, hash_strings, plain

# Common abusive English words, by category.
LEXICONS = {
    "insult": "bastard clown cretin dumbass fool idiot idiots imbecile jerk loser moron scumbag",
    "contempt": "brainless disgusting dumb filthy pathetic stupid ugly useless vile worthless",
    "dehumanising": "cockroaches degenerate filth garbage parasites scum subhuman trash vermin",
    "profanity": "arsehole asshole bitch bullshit crap dickhead fuck fucking prick shit wanker",
}

# Abusive English phrases, as RE2 patterns for lowercase text with punctuation replaced by spaces.
PATTERNS = {
    "name_calling": r"\byou(?: are| re)? (?:such an?|nothing but|a piece of|a waste of)\b",
    "threat": r"\b(?:i|we)(?: will| ll) (?:kill|hurt|destroy|beat|find) you\b",
    "dismissal": r"\b(?:shut up|go to hell|get lost|drop dead|kill yourself)\b",
    "hatred": r"\b(?:(?:i|we) (?:hate|despise) (?:you|them|all)|nobody (?:likes|wants) you)\b",
}

MAX_TERMS = 2000

_STEM_LENGTHS = range(3, 9)
_LEXICON_PARTS = 6

# Hits must exceed this fraction of the words, so an isolated match in a long text does not fire.
_MIN_SHARE = 0.0005

# Thresholds for density voters over all lexicons combined: (min hits, min fraction of words).
_DENSITIES = ((1, 0.02), (2, 0.002), (2, 0.01), (4, 0.005))

# An induced term must occur mostly in toxic texts, and the association must be significant.
_MIN_PRECISION = 0.75
_MIN_LOG_LIKELIHOOD_RATIO = 12.0

# Cap the distinct words counted per stem in each text, so no single text dominates.
_MAX_OCCURRENCES_PER_TEXT = 4

_DEDUP_SHINGLE_WORDS = 3
_DEDUP_MINHASH_TOKENS = 7


@dataclass(frozen=True)
class Voters:
    """A set of labeling functions, each of which either fires on a text or abstains.

    There is one voter per entry in ``lexicons`` and ``patterns``, one per hash bucket of the words
    matching the induced ``terms``, and several for the overall density of lexicon matches. A term
    matches a word prefix, or a whole word if it ends in a space.
    """

    lexicons: Mapping[str, str] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    terms: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        """Voter names, in the column order of the vote matrix."""
        induced_names = (f"induced_{bucket}" for bucket in range(_LEXICON_PARTS))
        density_names = (
            f"at_least_{hits}_and_{fraction:.1%}" for hits, fraction in _DENSITIES
        )
        return [*self.lexicons, *induced_names, *self.patterns, *density_names]

    def votes(self, texts: pa.Array) -> np.ndarray:
        """Return a binary matrix with one row per text and a 1 for each voter that fires."""
        hits, n_matches, words = self._hits(texts)
        density_votes = (
            (n_matches >= n) & (n_matches >= fraction * words.counts())
            for n, fraction in _DENSITIES
        )
        match_votes = hits > _MIN_SHARE * words.counts()[:, None]
        return np.column_stack([match_votes, *density_votes]).astype(np.uint8)

    def measures(self, texts: pa.Array) -> tuple[np.ndarray, Words]:
        """Return classifier features (hit counts, density and length) and the tokenized words."""
        hits, n_matches, words = self._hits(texts)
        percent = 100 * n_matches / np.maximum(words.counts(), 1)
        log_length = np.log1p(words.counts()) / 5
        log_hits = np.log1p(np.column_stack([hits, n_matches, percent]))
        return (
            np.column_stack(
                [log_hits, np.minimum(n_matches, 2), np.minimum(percent, 1), log_length]
            ),
            words,
        )

    def _hits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Words]:
        """Return each text's hits per lexicon and pattern, total lexicon matches, and words."""
        texts = plain(texts)
        words = Words.of(texts)
        lexicon_masks = [
            np.asarray(
                pc.is_in(words.vocabulary, pa.array(lexicon.split(), pa.string()))
            )
            for lexicon in self.lexicons.values()
        ]
        terms, word_ids = _extract_terms(words.vocabulary)
        induced_ids = word_ids[
            np.asarray(pc.is_in(terms, pa.array(self.terms, pa.string())))
        ]
        buckets = np.full(len(words.vocabulary), -1)
        buckets[induced_ids] = (
            hash_strings(words.vocabulary.take(induced_ids)) % _LEXICON_PARTS
        )
        lexicon_masks += [buckets == bucket for bucket in range(_LEXICON_PARTS)]
        is_match = np.any(lexicon_masks, axis=0)[words.ids]
        ids = words.ids[is_match]
        rows = words.rows[is_match]
        hits = [
            np.bincount(rows[mask[ids]], minlength=len(texts)) for mask in lexicon_masks
        ]
        hits += [
            pc.count_substring_regex(texts, pattern)
            for pattern in self.patterns.values()
        ]
        return np.column_stack(hits), np.bincount(rows, minlength=len(texts)), words


def induce_terms(
    examples: DataFrame, store: Store, max_terms: int = MAX_TERMS
) -> list[str]:
    """Return up to ``max_terms`` stems and words that predict a ``target`` of 1.

    This extends the voters to abuse in other languages and to community-specific slurs.
    ``examples`` must be a bounded :func:`~cabstand.llm.classifier.sample`.
    """
    texts = _with_dedup_weights(examples.fillna({"text": ""}), store)
    length = sqrt(octet_length("text")) * col("weight")
    base_rate = texts.agg(
        try_divide(F.sum(length * col("target")), F.sum(length))
    ).first()[0]
    if not base_rate or base_rate >= _MIN_PRECISION:
        return []
    counts = map_batches(
        texts, _count_term_occurrences, "term string, toxic double, n double"
    )
    terms = counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
    )
    llr = expr(
        f"toxic * ln(toxic / n / {base_rate})"
        f" + zeroifnull((n - toxic) * ln((n - toxic) / n / {1 - base_rate}))"
    )
    candidates = terms.filter(f"toxic >= {_MIN_PRECISION} * n")
    ranked = candidates.filter(llr >= _MIN_LOG_LIKELIHOOD_RATIO).orderBy(
        llr.desc(), "term"
    )
    return [row.term for row in ranked.limit(max_terms).collect()]


def _with_dedup_weights(examples: DataFrame, store: Store) -> DataFrame:
    """Add a ``weight`` so near-duplicates count as one text and do not inflate term counts.

    A text's duplicate count is estimated as the median document frequency of its MinHash tokens.
    """
    sketch = partial(sketches, _DEDUP_SHINGLE_WORDS, _DEDUP_MINHASH_TOKENS)
    tokens = apply_text_udf(
        examples, lambda texts: sketch(texts).field("tokens"), "binary"
    )
    width = TOKEN_DTYPE.itemsize
    token_array = array(
        *(
            substring("tokens", 1 + n * width, width)
            for n in range(_DEDUP_MINHASH_TOKENS)
        )
    )
    signatures = store(examples.select("doc_id", tokens.alias("tokens")))
    exploded = signatures.select(
        "doc_id", posexplode(token_array).alias("number", "token")
    )
    doc_freqs = exploded.join(
        broadcast(exploded.groupBy("number", "token").count()), ["number", "token"]
    )
    weights = store(
        doc_freqs.groupBy("doc_id").agg((1 / median("count")).alias("weight"))
    )
    return examples.join(broadcast(weights), "doc_id")


def _extract_terms(vocabulary: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all whole-word and prefix terms, with the vocabulary index of each term's word."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    terms = [pc.binary_join_element_wise(vocabulary, " ", "")]
    word_ids = [np.arange(len(lengths))]
    for length in _STEM_LENGTHS:
        word_ids.append(np.flatnonzero(lengths >= length))
        terms.append(pc.utf8_slice_codeunits(vocabulary.take(word_ids[-1]), 0, length))
    return pa.concat_arrays(terms), np.concatenate(word_ids)


def _count_term_occurrences(examples: Batches) -> Batches:
    """Yield each term's weighted toxic and total occurrence counts for each slice of examples."""
    for batch in examples:
        for batch_slice in map(batch.__getitem__, iter_slices(batch["text"])):
            words = Words.of(plain(batch_slice["text"]))
            terms, word_ids = _extract_terms(words.vocabulary)
            encoded = terms.dictionary_encode()
            rows, ids, _ = words.frequencies()
            terms_by_word = pa.table({"word": word_ids, "term": encoded.indices})
            counts = (
                pa.table({"row": rows, "word": ids})
                .join(terms_by_word, "word", use_threads=False)
                .group_by(["row", "term"], use_threads=False)
                .aggregate([([], "count_all")])
            )
            weight, target = (
                batch_slice[name].to_numpy()[counts["row"]]
                for name in ("weight", "target")
            )
            n = weight * np.minimum(counts["count_all"], _MAX_OCCURRENCES_PER_TEXT)
            sums = (
                np.bincount(counts["term"], values).astype(float)
                for values in (n * target, n)
            )
            yield pa.record_batch([encoded.dictionary, *sums], ["term", "toxic", "n"])
