"""Exact substring deduplication of a corpus by suffix sorting.

Suffixes are sorted only on their first ``depth`` bytes, called their *window*. The suffixes that
remain tied are exactly the repeated windows. One row per suffix would be many times the size of the
corpus, so the work is organized as follows:

1. Windows are bucketed by anchor (see :func:`~cabstand.llm.suffixes.iter_anchored_runs`). Adjacent
   windows share an anchor, so a whole run of suffixes fits in one narrow row. Identical runs are
   deduplicated by a 128-bit digest before the shuffle, however many copies there are.
2. A run that is alone in its bucket needs no sorting. Bytes are fetched only for the other runs,
   and each bucket is radix-sorted in a single task.
3. Oversized buckets, such as all the contexts of a frequently quoted line, are repartitioned by
   anchors of longer n-grams, and finally of whole windows.

Each step outputs the windows that are *not* repeated. A unique window has a single location, so
results never have to fan out to a large number of copies.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    count,
    first,
    inline,
    length,
    lit,
    sort_array,
    struct,
    when,
)

from cabstand.llm import batches
from cabstand.llm.batches import Batches, map_batches, map_groups, apply_text_udf
from cabstand.llm.suffixes import iter_anchored_runs, find_tied_suffixes
from cabstand.llm.tables import (
    ROW_KEY,
    with_row_key,
    materialize_for_application,
    working_tables,
)
from cabstand.operators.joins import join_aggregate, union_all

# A passage is a slice of a row's text at byte offset ``base``; ``start`` is also relative to the text.
_PASSAGE_KEY = [*ROW_KEY, "base"]
_RUN_SCHEMA = (
    "id long, mark long, base long, copies long, start long, n long, anchor long"
)
_FETCHED_RUN_SCHEMA = "id long, mark long, base long, copies long, anchor long, bucket_size long, bytes binary"
_UNIQUE_RANGE_SCHEMA = "id long, mark long, start long, stop long"


@dataclass(frozen=True)
class RepeatConfig:
    """Minimum repeat length in bytes, and the maximum number of suffix runs sorted as one bucket."""

    depth: int = 200
    bucket_runs: int = 4096

    def __post_init__(self) -> None:
        if min(self.depth, self.bucket_runs) < 1:
            raise ValueError(f"both limits must be positive: {self}")

    @property
    def reaches(self) -> tuple[int, ...]:
        """Number of candidate anchor n-grams per window in each partitioning pass."""
        initial_reach = math.ceil(self.depth * 2 / 3)
        return initial_reach, math.isqrt(initial_reach), 1


def find_repeats(docs: DataFrame, config: RepeatConfig = RepeatConfig()) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, repeated ``spans`` and the remaining ``kept`` bytes per row.

    A byte is repeated if it lies in a substring of ``depth`` UTF-8 bytes that also occurs at
    another position in any text, including its own. All occurrences are marked, even the first.
    ``spans`` are the maximal ranges of such bytes, as zero-based ``[start, stop)`` offsets.

    Null text is treated as empty. Ids do not affect matching and may be null or duplicated;
    duplicate rows count as repeats of each other. Texts are never truncated, other columns are
    ignored, and empty input returns no rows.
    """
    rows = _with_unique_windows(docs, config)
    schema = "n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    summary = apply_text_udf(
        rows, partial(_summarize_repeats, config.depth), schema, "starts", "stops"
    )
    return rows.select("row.doc_id", summary.alias("found")).select("doc_id", "found.*")


def remove_repeated_spans(
    docs: DataFrame, config: RepeatConfig = RepeatConfig()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each row's ``text``.

    Characters split by a span boundary are also removed. A row is dropped if only whitespace
    remains after removal. Rows without repeats are unchanged, even if their text is null or empty.
    """
    rows = _with_unique_windows(docs, config)
    remaining = apply_text_udf(
        rows, partial(_remaining_text, config.depth), "string", "starts", "stops"
    )
    updated_row = col("row").withField("text", coalesce("rest", "row.text"))
    # A filter would be pushed below the projection and evaluate the UDF twice.
    retained_rows = when(~col("rest").eqNullSafe(""), array(updated_row))
    return rows.select("row", remaining.alias("rest")).select(inline(retained_rows))


def _with_unique_windows(docs: DataFrame, config: RepeatConfig) -> DataFrame:
    """Return each ``row`` and its ``text`` with the ``starts`` and ``stops`` of its unique windows."""
    rows = with_row_key(docs)
    passages = rows.selectExpr(
        *ROW_KEY, "0L AS base", "1L AS copies", "binary(text) AS bytes"
    )
    passages = passages.filter(length("bytes") >= config.depth)
    sort_fn = partial(_find_unique_windows, config.depth)
    results, join_key = [], ROW_KEY
    with working_tables(docs.sparkSession) as store:
        for reach in config.reaches:
            runs = store(
                _with_bucket_sizes(store(_distinct_runs(passages, config.depth, reach)))
            )
            singletons = runs.filter("bucket_size = 1 AND copies = 1")
            results.append(
                singletons.selectExpr(*ROW_KEY, "start", "start + n AS stop")
            )
            collisions = store(
                _with_bytes(
                    runs.filter("bucket_size > 1"), passages, join_key, config.depth
                )
            )
            too_large = (col("bucket_size") > config.bucket_runs) & lit(reach > 1)
            results.append(
                store(
                    map_groups(
                        collisions.filter(~too_large),
                        "anchor",
                        sort_fn,
                        _UNIQUE_RANGE_SCHEMA,
                    )
                )
            )
            passages, join_key = (
                collisions.filter(too_large).select(*passages.columns),
                _PASSAGE_KEY,
            )
            if passages.isEmpty():
                break
        unique_ranges = materialize_for_application(
            _merge_unique_ranges(union_all(results))
        )
    return (
        rows.drop("text").join(unique_ranges, ROW_KEY, "left").select("*", "row.text")
    )


def _distinct_runs(passages: DataFrame, depth: int, reach: int) -> DataFrame:
    """Deduplicate runs of windows, keeping the total ``copies`` and one location for each."""
    runs = map_batches(
        passages,
        partial(_extract_runs, depth, reach),
        f"{_RUN_SCHEMA}, high long, low long",
    )
    location_columns = (
        first(name).alias(name) for name in (*_PASSAGE_KEY, "start", "n")
    )
    merged = runs.groupBy("anchor", "high", "low").agg(
        F.sum("copies").alias("copies"), *location_columns
    )
    return merged.drop("high", "low")


def _with_bucket_sizes(runs: DataFrame) -> DataFrame:
    sizes = (
        runs.groupBy("anchor")
        .agg(count("*").alias("bucket_size"))
        .filter("bucket_size > 1")
    )
    return join_aggregate(runs, sizes, "anchor", "left").fillna({"bucket_size": 1})


def _with_bytes(
    runs: DataFrame, passages: DataFrame, join_key: list[str], depth: int
) -> DataFrame:
    """Convert runs to passages, fetching each run's bytes once even if its row is duplicated."""
    run_list = collect_list(struct("start", "n", "copies", "anchor", "bucket_size"))
    requests = runs.groupBy(join_key).agg(run_list.alias("wanted"))
    requested_passages = (
        passages.drop("copies").dropDuplicates(join_key).join(requests, join_key)
    )
    return map_batches(
        requested_passages, partial(_fetch_run_bytes, depth), _FETCHED_RUN_SCHEMA
    )


def _merge_unique_ranges(unique_ranges: DataFrame) -> DataFrame:
    """Merge adjacent ranges of unique windows per row key. List sizes are bounded by text length."""
    starts = collect_list("start")
    stops = collect_list("stop")
    return unique_ranges.groupBy(*ROW_KEY).agg(
        sort_array(array_except(starts, stops)).alias("starts"),
        sort_array(array_except(stops, starts)).alias("stops"),
    )


def _extract_runs(depth: int, reach: int, passages: Batches) -> Batches:
    for batch in passages:
        for chunk in map(batch.__getitem__, batches.iter_slices(batch["bytes"])):
            data, lengths = batches.unpack(chunk["bytes"], np.uint8)
            content, offsets = data.tobytes(), np.cumsum(lengths) - lengths
            for positions, counts, anchors in iter_anchored_runs(
                data, lengths, depth, reach
            ):
                bounds = zip(
                    positions.tolist(), (positions + counts + depth - 1).tolist()
                )
                digests = b"".join(
                    [xxhash.xxh3_128_digest(content[a:b]) for a, b in bounds]
                )
                high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
                rows = np.searchsorted(offsets, positions, side="right") - 1
                passage_columns = {
                    name: chunk[name].to_numpy()[rows]
                    for name in (*_PASSAGE_KEY, "copies")
                }
                starts = passage_columns["base"] + positions - offsets[rows]
                run_columns = {
                    "start": starts,
                    "n": counts,
                    "anchor": anchors,
                    "high": high,
                    "low": low,
                }
                yield pa.record_batch(passage_columns | run_columns)


def _fetch_run_bytes(depth: int, asked: Batches) -> Batches:
    for batch in asked:
        for chunk in map(batch.__getitem__, batches.iter_slices(batch["bytes"])):
            runs, texts = chunk["wanted"].flatten(), chunk["bytes"].to_pylist()
            rows = chunk["wanted"].value_parent_indices().to_numpy()
            starts = runs.field("start").to_numpy() - chunk["base"].to_numpy()[rows]
            stops = starts + runs.field("n").to_numpy() + depth - 1
            locations = zip(rows.tolist(), starts.tolist(), stops.tolist())
            yield pa.record_batch(
                {name: chunk[name].take(rows) for name in ROW_KEY}
                | {
                    name: runs.field(name)
                    for name in ("start", "copies", "anchor", "bucket_size")
                }
                | {"bytes": [texts[row][start:stop] for row, start, stop in locations]}
            )


def _find_unique_windows(depth: int, runs: pa.RecordBatch) -> Batches:
    """Sort complete buckets and yield the ranges of windows that occur exactly once."""
    data, lengths = batches.unpack(runs["bytes"], np.uint8)
    offsets = np.cumsum(lengths) - lengths
    counts = lengths - depth + 1
    anchors = runs["anchor"].to_numpy()
    buckets = np.repeat(np.searchsorted(anchors, anchors), counts)
    suffixes = batches.expand_ranges(offsets, counts)
    is_tied = np.zeros(len(data), bool)
    is_tied[find_tied_suffixes(data.tobytes(), suffixes, buckets, depth)] = True
    is_unique = np.repeat(runs["copies"].to_numpy() == 1, counts) & ~is_tied[suffixes]
    unique_suffixes, rows = (
        suffixes[is_unique],
        np.repeat(np.arange(len(runs)), counts)[is_unique],
    )
    start_indices = batches.find_run_starts(
        rows, unique_suffixes - np.arange(len(unique_suffixes))
    )
    rows = rows[start_indices]
    starts = (
        runs["base"].to_numpy()[rows] + unique_suffixes[start_indices] - offsets[rows]
    )
    ranges = {
        "start": starts,
        "stop": starts + np.diff(start_indices, append=len(unique_suffixes)),
    }
    yield pa.record_batch({name: runs[name].take(rows) for name in ROW_KEY} | ranges)


def _kept_ranges(
    depth: int, texts: pa.Array, starts: pa.Array, stops: pa.Array
) -> Iterator[tuple[bytes, list[tuple[int, int]]]]:
    """Yield each text with the byte ranges covered only by unique windows."""
    for text, row_starts, row_stops in zip(
        batches.as_bytes(texts), starts.to_pylist(), stops.to_pylist()
    ):
        n_windows = len(text) - depth + 1
        kept_ranges = [
            (start + depth - 1 if start else 0, stop if stop < n_windows else len(text))
            for start, stop in zip(row_starts or (), row_stops or ())
        ]
        yield text, (
            [(a, b) for a, b in kept_ranges if a < b]
            if n_windows > 0
            else [(0, len(text))]
        )


def _summarize_repeats(depth: int, *columns: pa.Array) -> pa.Array:
    lengths, spans, kept_bytes = [], [], []
    for text, kept_ranges in _kept_ranges(depth, *columns):
        gaps = zip(
            [0, *(stop for _, stop in kept_ranges)],
            [*(start for start, _ in kept_ranges), len(text)],
        )
        lengths.append(len(text))
        spans.append([(start, stop) for start, stop in gaps if start < stop])
        kept_bytes.append(b"".join(text[start:stop] for start, stop in kept_ranges))
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
    return batches.make_struct_array(
        n_bytes=lengths, spans=pa.array(spans, spans_type), kept=kept_bytes
    )


def _remaining_text(depth: int, *columns: pa.Array) -> pa.Array:
    """Return each text without its repeats: null if unchanged, empty if only whitespace remains."""

    def rebuild_text(text: bytes, kept_ranges: list[tuple[int, int]]) -> str | None:
        if kept_ranges == [(0, len(text))]:
            return None
        joined = "".join(
            text[start:stop].decode(errors="ignore") for start, stop in kept_ranges
        )
        return "" if joined.isspace() else joined

    return pa.array(
        [rebuild_text(*row) for row in _kept_ranges(depth, *columns)], pa.string()
    )
