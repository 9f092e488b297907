"""Mixing sources to target weights, with built-in functions alone.

Each source gets a target in words. It first gives as many complete epochs as fit. The rest is a
weighted sample without replacement (Efraimidis and Spirakis, 2006): every document draws an
exponential key, divided by its quality weight, and documents are taken in the order of their keys
until their running size reaches what is left of the target.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    count_if,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cabstand.llm.tables import (
    Store,
    materialize_for_application,
    text_or_empty,
    working_tables,
)
from cabstand.operators.running import with_exclusive_running_total

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MIN_QUALITY = 1e-9
_UNIFORM_BITS = 52


@dataclass(frozen=True)
class MixConfig:
    """How much to take of each source.

    The sources, by code point and with null last, weigh ``weights`` in turn, starting over when
    these run out. They share ``budget`` times the words of the corpus. No source gives more than
    ``most_epochs`` times its words; the others make up for it by weight.

    ``quality`` is SQL over the input's columns for a document's sampling weight; null or less than
    zero puts a document last. By default it is the richness of its vocabulary: the logarithm of
    its distinct words over that of its words, which hardly depends on length.
    """

    weights: Sequence[float] = (1.0,)
    budget: float = 1.0
    most_epochs: int = 2
    quality: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.weights, default=0) <= 0 or self.budget < 0 or self.most_epochs < 1:
            raise ValueError(
                f"weights and epochs must be positive, the budget at least 0: {self}"
            )


def allocate_budget(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """Per row: ``doc_id``, its ``size`` in words, and the ``copies`` and words ``taken`` of it.

    The ``source_size`` and ``target`` are its ``source``'s. Documents are taken whole, so a source
    misses its target by half a document at most. The draw depends only on ids, texts and the seed.

    A null source is a source, a null text has size 0, and a null id is drawn like any other. Rows
    that agree in id, text and source draw one key, and are taken or left like one document. Texts
    of any length count whole, other columns are ignored, and no documents give no rows.
    """
    drawn = materialize_for_application(
        _with_sampling_keys(docs, mix).select("row.doc_id", "source", "size", "key")
    )
    return _with_copies(drawn, _build_sampling_plan(drawn, mix)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def mix_sources(docs: DataFrame, mix: MixConfig = MixConfig()) -> DataFrame:
    """The mix itself: each row once for each copy that :func:`allocate` takes of it.

    The column ``epoch`` numbers a row's copies from 1, and replaces any of that name. A source's
    part of the plan is one row, so the texts are not shuffled unless the sources are very many.
    """
    drawn = _with_sampling_keys(docs, mix)
    with working_tables(docs.sparkSession) as store:
        plan = _build_sampling_plan(store(drawn.drop("row")), mix)
    epochs = expr("explode(IF(copies > 0, sequence(1, copies), NULL)) AS epoch")
    numbered = col("row").withField("epoch", col("epoch")).alias("row")
    return (
        _with_copies(drawn, plan).select("row", epochs).select(numbered).select("row.*")
    )


def _with_sampling_keys(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Each whole ``row`` with its ``source``, ``size`` and sampling ``key``."""
    bits = xxhash64(lit(mix.seed), col("doc_id").cast("long"), text_or_empty())
    uniform = (shiftrightunsigned(bits, 64 - _UNIFORM_BITS) + 0.5) / 2**_UNIFORM_BITS
    split = docs.select(
        struct("*").alias("row"),
        col("source").cast("string").alias("source"),
        regexp_extract_all(text_or_empty(), lit(_WORD_PATTERN), 0).alias("words"),
        uniform.alias("uniform"),
        expr(mix.quality or "NULL").cast("double").alias("quality"),
    )
    richness = log(F.size(array_distinct("words")) + 2) / log(F.size("words") + 2)
    quality = nanvl("quality", lit(0.0)) if mix.quality else richness
    key = -log("uniform") / greatest(quality, lit(_MIN_QUALITY))
    size = F.size("words").cast("long")
    return split.select("row", "source", size.alias("size"), key.alias("key"))


def _build_sampling_plan(drawn: DataFrame, mix: MixConfig) -> DataFrame:
    """Per ``source``: its size, target, whole ``epochs`` and the ``last_key`` taken once more."""
    with working_tables(drawn.sparkSession) as store:
        targets = _compute_source_targets(drawn, mix, store)
        keys = drawn.groupBy("source", "key").agg(F.sum("size").alias("size"))
        summed = with_exclusive_running_total(
            keys, ["source"], [col("key")], "size", store
        )
        last_keys = (
            _join_by_source(summed, targets)
            .filter("total_before + size / 2 < target - epochs * source_size")
            .groupBy("source")
            .agg(F.max("key").alias("last_key"))
        )
        return materialize_for_application(_join_by_source(targets, last_keys))


def _compute_source_targets(
    drawn: DataFrame, mix: MixConfig, store: Store
) -> DataFrame:
    sizes = drawn.groupBy("source").agg(
        F.sum("size").alias("source_size"), lit(1).alias("one")
    )
    ranked = with_exclusive_running_total(
        sizes, [], [asc_nulls_last("source")], "one", store
    )
    weights = lit([float(weight) for weight in mix.weights])
    weight = weights[(col("total_before") % len(mix.weights)).cast("int")]
    sources = store(ranked.select("source", "source_size", weight.alias("weight")))
    most = col("source_size") * mix.most_epochs
    target = least(most, col("weight") * _words_per_weight(sources, most, mix.budget))
    epochs = zeroifnull(floor(try_divide(target, "source_size"))).cast("int")
    return sources.select(
        "source", "source_size", target.alias("target"), epochs.alias("epochs")
    )


def _words_per_weight(sources: DataFrame, most: Column, budget: float) -> float:
    """Reshare what lies above the sources' limits until no further source reaches its own."""
    level, n_full = 0.0, None
    while True:
        is_full = most <= col("weight") * level
        spare = F.sum("source_size") * budget - F.sum(when(is_full, most).otherwise(0))
        open_weight = F.sum(when(~is_full, col("weight")))
        now_full, next_level = sources.agg(
            count_if(is_full), spare / open_weight
        ).first()
        if now_full == n_full or next_level is None:
            return level
        level, n_full = max(level, next_level), now_full


def _with_copies(drawn: DataFrame, plan: DataFrame) -> DataFrame:
    copies = expr("epochs + IF(key <= last_key, 1, 0)")
    return _join_by_source(drawn, plan).withColumn("copies", copies)


def _join_by_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    other = per_source.withColumnRenamed("source", "same_source")
    return rows.join(other, expr("source <=> same_source"), "left").drop("same_source")
