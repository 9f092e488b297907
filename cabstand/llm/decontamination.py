"""Detect and remove benchmark contamination in training documents using only Spark built-ins.

Texts are tokenized into words: A-Z is lowercased, and every non-alphanumeric ASCII character is a
separator. A *window* is a word n-gram of a benchmark item; an item shorter than the window size
forms a single window. Benchmark window hashes are broadcast to prefilter each document's windows
map-side, so only the few remaining candidates are shuffled for exact comparison.
"""

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_set,
    concat,
    count,
    element_at,
    explode,
    explode_outer,
    expr,
    least,
    lit,
    nullifzero,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    translate,
    when,
    xxhash64,
)

from cabstand.llm.tables import (
    ROW_KEY,
    with_row_key,
    materialize_for_application,
    text_or_empty,
    working_tables,
)
from cabstand.operators.joins import union_all

# List each character: Java regex uses a lookup table for these, but tests ranges sequentially.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

_HIT_WORDS_SQL = "array_sort(array_distinct(flatten(transform(hits, h -> sequence(h.first, h.last)))))"
_SPANS_SQL = """zip_with(
    filter(hit, (word, i) -> NOT get(hit, i - 1) <=> word - 1),
    filter(hit, (word, i) -> NOT get(hit, i + 1) <=> word + 1),
    (first, last) -> named_struct('first_word', first, 'last_word', last))"""
_TEXT_OUTSIDE_SPANS_SQL = """array_join(flatten(zip_with(
    array_prepend(spans.last_word, 0),
    array_append(spans.first_word, size(pieces) + 1),
    (after, before) -> slice(pieces, after + 1, before - after - 1))), '')"""


@dataclass(frozen=True)
class MatchConfig:
    """The window size in words and the maximum number of window hashes per broadcast.

    A benchmark with more windows is sharded and matched in several scans, with the same result.
    """

    window_words: int = 10
    broadcast_windows: int = 2_000_000

    def __post_init__(self) -> None:
        if min(self.window_words, self.broadcast_windows) < 1:
            raise ValueError(f"both settings must be positive: {self}")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and matches against ``benchmark``.

    ``benchmark`` has columns ``item_id`` and ``text``. In the result, ``n_hit`` counts the words
    covered by any matching window, ``spans`` lists their maximal runs as 1-based word positions,
    and ``item_ids`` lists the matched benchmark items, sorted as strings.

    A null or empty text has no words, in either table. Each row of ``docs`` produces one output
    row, regardless of its id. Duplicate items count once, and an item with a null id still matches
    but is omitted from ``item_ids``. Texts are never truncated, and other columns are ignored. An
    empty benchmark matches nothing, and empty ``docs`` produces an empty result.
    """
    n_words = (
        regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long").alias("n_words")
    )
    word_counts = with_row_key(docs).select(*ROW_KEY, "row.doc_id", n_words)
    return word_counts.join(_hits(docs, benchmark, config), ROW_KEY, "left").selectExpr(
        "doc_id",
        "n_words",
        "zeroifnull(n_hit) AS n_hit",
        "coalesce(spans, array()) AS spans",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows where :func:`find_contamination` finds no match, keeping all columns."""
    hits = _hits(docs, benchmark, config)
    return (
        with_row_key(docs).drop("text").join(hits, ROW_KEY, "left_anti").select("row.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``, keeping all rows."""
    joined = (
        with_row_key(docs)
        .drop("text")
        .join(_hits(docs, benchmark, config), ROW_KEY, "left")
    )
    has_hits = col("n_hit").isNotNull()
    text = col("row.text")
    tokens = regexp_extract_all(text, lit(f"{_WORD_PATTERN}[{_SEPARATORS}]*"), 0)
    cleaned = concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0), expr(_TEXT_OUTSIDE_SPANS_SQL)
    )
    row = (
        col("row")
        .withField("text", when(has_hits, cleaned).otherwise(text))
        .alias("row")
    )
    return (
        joined.withColumn("pieces", when(has_hits, tokens)).select(row).select("row.*")
    )


def _hits(docs: DataFrame, benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute ``n_hit``, ``spans`` and ``item_ids`` for each contaminated row key."""
    with working_tables(docs.sparkSession) as store:
        windows = store(_benchmark_windows(benchmark, config.window_words))
        n_windows, lengths = windows.agg(count("*"), collect_set("length")).first()
        n_shards = max(1, math.ceil(n_windows / config.broadcast_windows))
        doc_windows = _document_windows(docs, lengths)
        candidates = union_all(
            store(
                _filter_by_window_hash(
                    doc_windows, windows.filter(pmod("hash", n_shards) == shard)
                )
            )
            for shard in range(n_shards)
        )
        hit_span = expr("struct(first, first + length - 1 AS last)")
        return materialize_for_application(
            candidates.join(windows, "window")
            .groupBy(*ROW_KEY)
            .agg(
                collect_set(hit_span).alias("hits"),
                collect_set("item_id").alias("items"),
            )
            .withColumn("hit", expr(_HIT_WORDS_SQL))
            .selectExpr(
                *ROW_KEY,
                "bigint(size(hit)) AS n_hit",
                f"{_SPANS_SQL} AS spans",
                "array_sort(items) AS item_ids",
            )
        )


def _tokenize() -> Column:
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")


def _benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), _tokenize()
    )
    with_length = items.withColumn(
        "length", nullifzero(least(size("words"), lit(window_size)))
    )
    return _explode_windows(with_length).drop("words", "first").distinct()


def _document_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Generate all document windows for each window length that occurs in the benchmark."""
    valid_lengths = F.filter(
        lit(lengths).cast("array<int>"), lambda n: n <= size("words")
    )
    tokenized = (
        with_row_key(docs)
        .select(*ROW_KEY, _tokenize())
        .withColumn("lengths", valid_lengths)
    )
    # With a plain explode, the optimizer would infer a filter that tokenizes every text again.
    return _explode_windows(tokenized.withColumn("length", explode_outer("lengths")))


def _explode_windows(tokenized: DataFrame) -> DataFrame:
    start_positions = sequence(lit(1), size("words") - col("length") + 1)
    window = F.slice("words", col("first"), col("length"))
    boundary_words = (
        element_at("words", expr(pos)) for pos in ("first", "first + length - 1")
    )
    columns = {
        "ends_hash": xxhash64("length", *boundary_words),
        "hash": xxhash64(window),
        "window": array_join(window, " "),
    }
    return tokenized.withColumn("first", explode(start_positions)).withColumns(columns)


def _filter_by_window_hash(doc_windows: DataFrame, windows: DataFrame) -> DataFrame:
    """Keep the document windows whose hashes appear in the benchmark ``windows``.

    Spark defers evaluating a column until a row reaches the operator that uses it. Most windows
    therefore have only their first and last words hashed, and the window string is built only for
    those that pass both semi joins.
    """
    for key in ("ends_hash", "hash"):
        doc_windows = doc_windows.join(
            broadcast(windows.select(key).distinct()), key, "left_semi"
        )
    return doc_windows.select(*ROW_KEY, "first", "window")
