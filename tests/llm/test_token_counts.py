"""Tests comparing the compiled transducer's token counts with the tokenizers library."""

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabstand.llm import token_counts, transducer
from cabstand.llm.queries import TOKENIZER
from cabstand.llm.token_counts import count_tokens, count_batch_tokens
from cabstand.llm.transducer import Merges
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    add_conflicting_columns,
    create_docs_df,
)
from tests.support.results import get_physical_plan, rows

# Fragments that exercise the pre-tokenizer's split pattern and added-token matching.
FRAGMENTS = (
    *"as1!'-é日😀٣ \n\t\x1c\x85\xa0 ́",
    *("'s", "'S", "'ll", "'re", "'d", "the", "<|endoftext|>", "<|endof"),
)


@pytest.fixture(scope="module")
def file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


@pytest.fixture(scope="module")
def merges(file) -> Merges:
    with open(file, encoding="utf-8") as json_file:
        return Merges.from_json(json_file.read())


@pytest.fixture(scope="module")
def by_library(file):
    encode = Tokenizer.from_file(file).encode
    return lambda texts: [
        len(encode(text or "", add_special_tokens=False)) for text in texts
    ]


def count_tokens_with_transducer(merges: Merges, texts: list[str]) -> list[int]:
    return count_batch_tokens(merges, [text.encode() for text in texts]).tolist()


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_counts_match_library_for_arbitrary_text(merges, by_library, texts):
    assert count_tokens_with_transducer(merges, texts) == by_library(texts)


def test_runs_without_state_reset_are_counted_across_chunks(merges, by_library):
    units = ("a", "-", "=", " ", "\n", "ab", "0", "日本語", "thequick", "ÃÂ")
    texts = ["x" * offset + unit * 1501 for unit in units for offset in (0, 1, 7)]
    assert count_tokens_with_transducer(merges, texts) == by_library(texts)


def test_counts_match_library_when_state_cache_is_evicted_mid_text(
    merges, by_library, monkeypatch
):
    monkeypatch.setattr(transducer, "_MOST_STATES", 50)
    monkeypatch.setattr(transducer, "_SLOT_BITS", 8)
    monkeypatch.setattr(token_counts, "_CHUNKS_AT_ONCE", 20)
    monkeypatch.setattr(token_counts, "_compiled", transducer.Transducer)
    texts = [prose(1, 2000), "".join(random.Random(1).choices("abcdefgh", k=9000))]
    assert count_tokens_with_transducer(merges, texts) == by_library(texts)


def test_counts_every_row_without_truncation_or_shuffle(spark, file, by_library):
    texts = [*EDGE_CASE_TEXTS, prose(1, 150_000), "a<|endoftext|> b"]
    data = [(None, "no id"), *enumerate(texts), (99, "twice"), (99, "twice")]
    counts = count_tokens(add_conflicting_columns(create_docs_df(spark, data)), file)
    assert rows(counts) == [
        (doc_id, len((text or "").encode()), *by_library([text]))
        for doc_id, text in data
    ]
    assert "Exchange" not in get_physical_plan(counts)
    assert count_tokens(documents(spark, []), file).isEmpty()


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, file, by_library):
    docs = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF62') AS text")
    assert rows(count_tokens(docs, file)) == [(0, 3, *by_library(["a�b"]))]


def test_rejects_unsupported_tokenizer_type(spark):
    unsupported_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(documents(spark, []), unsupported_path)
