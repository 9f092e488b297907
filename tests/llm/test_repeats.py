"""Tests for suffix-sort repeat detection, compared with brute-force window counting."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabstand.llm.repeats import RepeatConfig, remove_repeated_spans, find_repeats
from cabstand.llm.suffixes import iter_anchored_runs, find_tied_suffixes
from tests.llm import brute_force, corpora
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    prose,
    add_conflicting_columns,
    create_docs_df,
)
from tests.support.results import rows

SMALL_ALPHABET_BYTES = st.text("ab\0", max_size=120).map(str.encode)


def assert_repeats_match_brute_force(docs, texts, config):
    actual = sorted((row[1:] for row in rows(find_repeats(docs, config))))
    assert actual == sorted(brute_force.find_repeated_spans(texts, config.depth))


@settings(deadline=None, database=None)
@given(SMALL_ALPHABET_BYTES, st.integers(1, 20))
def test_tied_suffixes_match_repeated_windows(text, depth):
    data = text * 2 + b"." * depth
    windows = brute_force.ngrams(data, depth)
    suffixes = np.arange(len(windows))
    counts = Counter(windows)
    tied = find_tied_suffixes(data, suffixes, np.zeros_like(suffixes), depth)
    assert sorted(tied) == [
        start for start, window in enumerate(windows) if counts[window] > 1
    ]


@settings(deadline=None, database=None)
@given(st.lists(SMALL_ALPHABET_BYTES, min_size=1), st.integers(1, 9))
def test_equal_windows_share_an_anchor_but_never_a_run(texts, reach):
    data, anchors, seen = b"".join(texts), {}, []
    lengths = np.array([len(text) for text in texts])
    for runs in iter_anchored_runs(np.frombuffer(data, np.uint8), lengths, 9, reach):
        for position, count, anchor in zip(*runs):
            windows = brute_force.ngrams(data[position : position + count + 8], 9)
            assert len(set(windows)) == count
            assert all(
                anchors.setdefault(window, anchor) == anchor for window in windows
            )
            seen += windows
    assert seen == [window for text in texts for window in brute_force.ngrams(text, 9)]


@pytest.mark.parametrize("bucket_runs", [4096, 3])
def test_repeats_match_brute_force(spark, bucket_runs):
    """Small buckets force the runs around the quoted passage to be repartitioned two more times."""
    quoted = prose(1, 60)
    long_text = prose(2, 110_000)
    min_length_span = "".join(random.Random(1).choices("abcdef", k=200))
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{prose(100 + n, n)} {quoted} {prose(200 + n, 40 - n)}" for n in range(40)),
        *(replace_random_words(prose(3, 400), n, n % 3) for n in range(9)),
        *(
            f"<{min_length_span}>",
            f"[{min_length_span}]",
            f"({min_length_span[1:]})",
            min_length_span[:100],
        ),
        *("x" * 199, "y" * 200, "z" * 201, "é" * 100 + "!", "ha " * 5000),
        f"{prose(4, 70)} within one text {prose(4, 70)}",
        long_text,
        long_text[130_900:131_400],
    ]
    assert_repeats_match_brute_force(
        documents(spark, texts), texts, RepeatConfig(200, bucket_runs)
    )


@pytest.mark.parametrize("depth", [1, 13])
def test_short_windows_over_small_alphabet_with_null_and_duplicate_ids(spark, depth):
    rng = random.Random(depth)
    texts = ["".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(100)] + [
        "c"
    ]
    data = [(rng.choice([None, 0, 1]), text) for text in texts]
    assert_repeats_match_brute_force(
        create_docs_df(spark, data + data[:9]),
        texts + texts[:9],
        RepeatConfig(depth, 20),
    )


def test_span_removal_keeps_valid_utf8_and_drops_only_emptied_rows(spark):
    shared = "0123456789"
    unchanged_rows = [(1, None), (2, ""), (3, "  "), (4, "all its own words")]
    data = [
        *unchanged_rows,
        (5, f"aé{shared}éb"),
        (6, f"cĩ{shared}èd"),
        (7, f" {shared}\n"),
    ]
    docs = add_conflicting_columns(create_docs_df(spark, data))
    deduplicated_df = remove_repeated_spans(docs, RepeatConfig(depth=10))
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "text") == [
        *unchanged_rows,
        (5, "ab"),
        (6, "cd"),
    ]
    assert corpora.preserves_conflicting_columns(deduplicated_df)


def test_empty_input_has_no_repeats(spark):
    assert find_repeats(documents(spark, [])).isEmpty()
