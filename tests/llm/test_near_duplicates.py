"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from cabstand.llm import shingles
from cabstand.llm.batches import unpack
from cabstand.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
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


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}_{i}" for i in range(start, stop))


@pytest.mark.parametrize("node_size", [256, 6])
def test_components_match_brute_force(spark, node_size):
    """A small node size forces the large cluster to be split into blocks, branched and tiled."""
    base_text = prose(0, 150)
    boilerplate = prose(1, 100)
    long_text = prose(2, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "TWO words",
        "ÄÖ",
        "äö",
        *(replace_random_words(base_text, seed, seed % 7) for seed in range(150)),
        *(
            f"{boilerplate} {replace_random_words(prose(100 + n // 2, 30), n, 1)}"
            for n in range(160)
        ),
        *(
            make_numbered_words("chain", 7 * step, 7 * step + 102)
            for step in reversed(range(30))
        ),
        *(
            make_numbered_words(f"limit{n}", 0, stop)
            for n in range(20)
            for stop in (102, 87 - n % 2)
        ),
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(3, 85, node_size=node_size)
    )
    assert rows(result_df) == brute_force.find_connected_components(texts, 3, 85)


@pytest.mark.parametrize("percent", [50, 80, 85])
def test_pairs_at_threshold_collide_at_expected_rate(percent):
    config = SimilarityConfig(1, percent)
    texts = [
        make_numbered_words(f"w{n}", 0, stop)
        for n in range(1000)
        for stop in (100, percent)
    ]
    sketches = shingles.sketches(1, config.n_tokens, pa.array(texts))
    tokens = unpack(sketches.field("tokens"), shingles.TOKEN_DTYPE)[0].reshape(
        len(texts), -1
    )
    matches = tokens[::2] == tokens[1::2]
    collisions = (
        matches[:, : config.n_trees * config.step_tokens]
        .reshape(1000, config.n_trees, -1)
        .all(axis=2)
    )

    assert collisions.mean() == pytest.approx(
        (percent / 100) ** config.step_tokens, abs=0.015
    )
    assert collisions.any(axis=1).all()
    match_counts = matches.sum(axis=1)
    jaccard = percent / 100
    assert match_counts.mean() == pytest.approx(config.n_tokens * jaccard, rel=0.01)
    assert match_counts.var() == pytest.approx(
        config.n_tokens * jaccard * (1 - jaccard), rel=0.15
    )
    assert np.sum(match_counts < config.fewest_agreements) <= np.ceil(
        1000 * (1 - config.recall)
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a = prose(1)
    text_b = prose(2)
    text_c = prose(3)
    expected = [
        (None, text_a),
        (None, text_a),
        (-4, text_a),
        (5, text_b),
        (8, None),
        (9, None),
    ]
    duplicates = [
        (-4, text_a),
        (2, replace_random_words(text_a, 0, 1)),
        (5, f"{text_b}s"),
        (2, text_c),
        (7, text_c),
    ]
    docs = add_conflicting_columns(create_docs_df(spark, duplicates + expected))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert rows(deduped_df, "doc_id", "text") == expected
    assert corpora.preserves_conflicting_columns(deduped_df)


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_unsupported_similarity_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(percent=20)
