"""Score documents with a Stupid Backoff n-gram model of the corpus (Brants et al., 2007).

The full model is never loaded into memory. It consists of one count table per order, partitioned by
n-gram hash. Exploded document n-grams are joined to these tables and scores are summed by document.
One row per n-gram would be many times larger than the corpus, so the rows are packed:

1. Documents are encoded as *blocks* of word hashes.
2. Each block's n-grams are pre-aggregated into one packed row, or *cell*, per shard. Even the most
   frequent n-gram therefore shuffles only one entry per block.
3. Each shard aggregates its cells into a count table, joins each cell to it, and returns the
   *external counts* (those from other blocks) in the cell's n-gram order.
4. The external counts are regrouped by block and used to score its documents.

A shard with a frequent n-gram receives a cell from every block. If that is too many for one task,
cells are first merged within *bands* of blocks, in a tree aggregation with as many levels as needed.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from cabstand.llm.batches import (
    Batches,
    byte_lengths,
    map_batches,
    pack,
    find_run_starts,
    iter_slices,
    unpack,
)
from cabstand.llm.tables import (
    Store,
    materialize_for_application,
    text_or_empty,
    working_tables,
)
from cabstand.llm.words import (
    Words,
    factorize,
    hash_strings,
    ngram_hashes,
    word_positions,
    plain,
)
from cabstand.operators.joins import union_all

_BLOCK_SCHEMA = "block long, n_words long, doc_ids array<long>, counts binary, vocabulary binary, ids binary"
_CELL_SCHEMA = "block long, shard long, ngrams binary, counts binary"
_EXTERNAL_COUNTS_SCHEMA = "block long, shard long, width byte, elsewhere binary"
_SCORE_SCHEMA = (
    "doc_id long, n_words long, n_backed_off long, n_unseen long, log10_score double"
)


@dataclass(frozen=True)
class BackoffConfig:
    """The maximum n-gram order, the penalty factor per backoff step, and partition sizing.

    A block holds up to ``block_bytes`` of text, a band about ``band_blocks`` blocks, and a count
    table shard about ``shard_ngrams`` n-grams. These bound task memory and do not affect scores.
    """

    order: int = 3
    factor: float = 0.4
    block_bytes: int = 5 << 20
    shard_ngrams: int = 500_000
    band_blocks: int = 100_000

    def __post_init__(self) -> None:
        if min(self.order, self.factor, self.block_bytes, self.shard_ngrams) <= 0:
            raise ValueError(f"all settings must be positive: {self}")
        if self.band_blocks < 2:
            raise ValueError(f"a band needs two blocks or more: {self}")


def score_fluency(
    docs: DataFrame,
    config: BackoffConfig = BackoffConfig(),
    reference: DataFrame | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the total ``log10_score`` and ``perplexity`` for each row.

    A word's score is the count of the longest matching n-gram ending in it, divided by its context
    count and multiplied by ``factor`` per backoff step. Counts are leave-one-out, since a document
    would otherwise match all of its own n-grams. A word found in no other row backs off once more
    and gets a count of one. ``n_backed_off`` and ``n_unseen`` count backed-off and unseen words.

    If ``reference`` is given (a table of any size with a ``text`` column), all counts come from it
    instead. Scores then measure similarity to that corpus, independently of the other documents.

    Text is lowercased and tokenized on whitespace and ASCII punctuation. Null or empty text gets a
    score of 0 and null perplexity. IDs do not affect scoring and may be null or duplicated.
    Duplicate documents inflate each other's scores; deduplicate first to avoid this. Text is never
    truncated, other columns are ignored, and empty input returns an empty result.
    """
    with working_tables(docs.sparkSession) as store:
        blocks = doc_blocks = store(
            _split_into_blocks(docs, config, is_counted=reference is None)
        )
        if reference is not None:
            reference_docs = reference.select(lit(None).alias("doc_id"), "text")
            reference_blocks = store(
                _split_into_blocks(reference_docs, config, is_counted=True)
            )
            blocks = doc_blocks.union(
                reference_blocks.withColumn("block", -1 - col("block"))
            )
        n_blocks, n_words, n_corpus_words = blocks.selectExpr(
            "count(*)",
            "zeroifnull(sum(n_words))",
            "zeroifnull(sum(IF(is_counted, n_words, 0)))",
        ).first()
        n_shards = max(math.ceil(n_words / config.shard_ngrams), 1)

        def compute_counts_for_order(order: int) -> DataFrame:
            cells = map_batches(
                blocks.drop("doc_ids"),
                partial(_count_ngrams_by_shard, order, n_shards),
                _CELL_SCHEMA,
            )
            order_counts = _compute_external_counts(
                cells, np.uint32, n_blocks, config.band_blocks, store
            )
            return store(order_counts.filter("block >= 0")).withColumn(
                "order", lit(order)
            )

        external_counts = union_all(
            map(compute_counts_for_order, range(1, config.order + 1))
        )
        cogrouped = doc_blocks.groupBy("block").cogroup(
            external_counts.groupBy("block")
        )
        scores = cogrouped.applyInArrow(
            lambda block, counts: _score_block(config, n_corpus_words, block, counts),
            _SCORE_SCHEMA,
        )
        perplexity = expr("pow(10, try_divide(-log10_score, n_words))")
        return materialize_for_application(scores.withColumn("perplexity", perplexity))


def _split_into_blocks(
    docs: DataFrame, config: BackoffConfig, is_counted: bool
) -> DataFrame:
    """Encode documents as blocks with non-negative IDs. Uncounted blocks only look up counts."""
    texts = docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    blocks = map_batches(
        texts, partial(_encode_blocks, config.block_bytes), _BLOCK_SCHEMA
    )
    return blocks.withColumn("is_counted", lit(is_counted))


def _compute_external_counts(
    cells: DataFrame, dtype: DTypeLike, n_blocks: int, band_blocks: int, store: Store
) -> DataFrame:
    """Count each cell's n-grams in all other blocks. ``dtype`` is the type of the input counts."""
    if n_blocks <= band_blocks:
        return cells.groupBy("shard").applyInArrow(
            lambda group: _lookup_external_counts(dtype, group), _EXTERNAL_COUNTS_SCHEMA
        )
    n_bands = math.ceil(n_blocks / band_blocks)
    bands = cells.withColumn("band", pmod(xxhash64("block"), n_bands)).groupBy(
        "shard", "band"
    )
    band_totals = bands.applyInArrow(
        lambda group: _merge_band_cells(dtype, group), _CELL_SCHEMA
    )
    other_band_counts = store(
        _compute_external_counts(
            store(band_totals), np.int64, n_bands, band_blocks, store
        )
    )
    cogrouped = bands.cogroup(other_band_counts.groupBy("shard", "block"))
    return cogrouped.applyInArrow(
        lambda group, counts: _lookup_external_counts(dtype, group, counts),
        _EXTERNAL_COUNTS_SCHEMA,
    )


def _encode_blocks(block_bytes: int, texts: Batches) -> Batches:
    chunks = (
        batch[row_slice]
        for batch in texts
        for row_slice in iter_slices(batch["text"], block_bytes)
    )
    for index, chunk in enumerate(chunks):
        words = Words.of(plain(chunk["text"]))
        block = {
            "block": [TaskContext.get().partitionId() << 32 | index],
            "n_words": [len(words.ids)],
            "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
            "counts": [words.counts().tobytes()],
            "vocabulary": [hash_strings(words.vocabulary).tobytes()],
            "ids": [words.ids.astype(np.uint32).tobytes()],
        }
        yield pa.record_batch(block)


def _decode_block(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into its word hashes and per-document word counts."""
    hashes = np.frombuffer(block["vocabulary"], np.uint64)[
        np.frombuffer(block["ids"], np.uint32)
    ]
    return hashes, np.frombuffer(block["counts"], np.int64)


def _count_ngrams_by_shard(order: int, n_shards: int, blocks: Batches) -> Batches:
    for batch in blocks:
        for row in range(len(batch)):
            (block,) = batch.slice(row, 1).to_pylist()
            words, doc_lengths = _decode_block(block)
            positions = word_positions(doc_lengths)
            exploded = ngram_hashes(words, positions, order)[positions >= order - 1]
            ngrams, counts = np.unique(exploded, return_counts=True)
            # Shards are hash ranges, so each cell is a contiguous slice of the sorted n-grams.
            shards = ((ngrams >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)
            shard_starts = find_run_starts(shards)
            sizes = np.diff(shard_starts, append=len(shards))
            cells = {
                "block": np.full(len(shard_starts), block["block"]),
                "shard": shards[shard_starts],
                "ngrams": pack(ngrams, sizes),
                "counts": pack(counts.astype(np.uint32) * block["is_counted"], sizes),
            }
            yield pa.record_batch(cells)


def _merge_band_cells(dtype: DTypeLike, cells: pa.Table) -> pa.Table:
    """Aggregate a band's cells for one shard into a single cell, sorted by n-gram hash."""
    ngrams, ngram_ids = np.unique(
        unpack(cells["ngrams"], np.uint64)[0], return_inverse=True
    )
    counts = np.bincount(ngram_ids, unpack(cells["counts"], dtype)[0]).astype(np.int64)
    key = {"block": cells["band"][:1], "shard": cells["shard"][:1]}
    return pa.table(key | {"ngrams": [ngrams.tobytes()], "counts": [counts.tobytes()]})


def _lookup_external_counts(
    dtype: DTypeLike, cells: pa.Table, other_band_counts: pa.Table | None = None
) -> pa.Table:
    """Count each cell's n-grams in the other cells, adding ``other_band_counts`` if given."""
    ngrams, sizes = unpack(cells["ngrams"], np.uint64)
    counts = unpack(cells["counts"], dtype)[0]
    ngram_ids = factorize(ngrams)
    count_table = np.bincount(ngram_ids, counts).astype(np.int64)
    external_counts = count_table[ngram_ids] - counts
    if other_band_counts is not None:
        external_counts += _unpack_counts(other_band_counts)[
            np.unique(ngrams, return_inverse=True)[1]
        ]
    min_dtype = np.min_scalar_type(external_counts.max())
    columns = {
        "block": cells["block"],
        "shard": cells["shard"],
        "width": np.full(len(cells), min_dtype.itemsize, np.int8),
        "elsewhere": pack(external_counts.astype(min_dtype), sizes),
    }
    return pa.table(columns)


def _unpack_counts(packed_counts: pa.Table) -> np.ndarray:
    """Unpack external counts into one flat array. Each row uses ``width`` bytes per count."""
    widths = packed_counts["width"].to_numpy()
    buffers = packed_counts["elsewhere"]
    count_widths = np.repeat(widths, byte_lengths(buffers) // widths)
    counts = np.empty(len(count_widths), np.int64)
    for width in np.unique(widths):
        counts[count_widths == width] = unpack(
            buffers.filter(widths == width), f"u{width}"
        )[0]
    return counts


def _score_block(
    config: BackoffConfig,
    n_corpus_words: int,
    block_table: pa.Table,
    packed_counts: pa.Table,
) -> pa.Table:
    (block,) = block_table.to_pylist()
    words, doc_lengths = _decode_block(block)
    positions = word_positions(doc_lengths)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), doc_lengths)
    context_counts = np.maximum(n_corpus_words - doc_lengths * block["is_counted"], 1)[
        doc_indices
    ]
    scores = config.factor / context_counts
    is_unseen = backed_off = np.ones(len(words), bool)
    for order in range(1, config.order + 1):
        has_context = positions >= order - 1
        external_counts = _unpack_counts(
            packed_counts.filter(pc.equal(packed_counts["order"], order)).sort_by(
                "shard"
            )
        )
        ngrams = ngram_hashes(words, positions, order)
        counts = np.zeros(len(words))
        counts[has_context] = _leave_one_out_counts(
            ngrams[has_context],
            doc_indices[has_context],
            external_counts,
            block["is_counted"],
        )
        if order == 1:
            is_unseen = counts == 0
        else:
            scores[has_context] *= config.factor
        np.divide(counts, context_counts, out=scores, where=counts > 0)
        backed_off = np.where(has_context, counts == 0, backed_off)
        context_counts = np.maximum(np.roll(counts, 1), 1)
    sum_by_doc = partial(np.bincount, minlength=len(doc_lengths))
    columns = {
        "doc_id": pa.array(block["doc_ids"], pa.int64()),
        "n_words": doc_lengths,
        "n_backed_off": sum_by_doc(doc_indices[backed_off]),
        "n_unseen": sum_by_doc(doc_indices[is_unseen]),
        "log10_score": sum_by_doc(doc_indices, np.log10(scores)).astype(np.float64),
    }
    return pa.table(columns)


def _leave_one_out_counts(
    ngrams: np.ndarray,
    doc_indices: np.ndarray,
    external_counts: np.ndarray,
    is_counted: bool,
) -> np.ndarray:
    """Return the corpus count of each n-gram in a block, excluding its own document."""
    _, ngram_ids, block_counts = np.unique(
        ngrams, return_inverse=True, return_counts=True
    )
    counts = external_counts[ngram_ids]
    if not is_counted:
        return counts
    repeated = np.flatnonzero(block_counts[ngram_ids] > 1)
    pair_ids = factorize(
        doc_indices[repeated] * len(block_counts) + ngram_ids[repeated]
    )
    counts[repeated] += (
        block_counts[ngram_ids[repeated]] - np.bincount(pair_ids)[pair_ids]
    )
    return counts
