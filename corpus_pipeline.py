"""From raw documents to a training mix: filter, deduplicate, decontaminate and mix.

Each stage consumes the previous stage's output. The cheap quality filter runs first to avoid
deduplicating low-quality text. Near-duplicate documents are dropped before repeated passages are
removed, so that one copy of each document is retained.

Every stage processes texts of any length without truncation, returns empty output for empty input,
and passes all other columns through unchanged, regardless of their names or null values.

Run it with ``python corpus_pipeline.py --source FOLDER --output FOLDER``.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, lit, octet_length, zeroifnull

from cabstand import filesystem
from cabstand.llm.decontamination import drop_contaminated
from cabstand.llm.mixing import mix_sources
from cabstand.llm.near_duplicates import drop_near_duplicates
from cabstand.llm.quality_rules import drop_low_quality
from cabstand.llm.queries import TRAINING_MIX, read_table
from cabstand.llm.repeats import remove_repeated_spans
from cabstand.llm.tables import materialize_for_application, publish, working_tables
from cabstand.operators.joins import union_all
from cabstand.session import get_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or incompressible.

    Null and empty texts count as short. IDs are ignored, and duplicate rows are either all kept
    or all dropped.
    """
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share an ID or at least 80% of their five-word shingles.

    Keep one row per group: the one with the lowest ID, breaking ties by ascending text. Null and
    empty texts never match other texts, and rows with a null ID are always kept.
    """
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all repeated spans of at least 200 bytes, and drop documents that become empty.

    Texts that were already null or empty are unchanged. IDs are ignored, so duplicate rows count
    as repeats. ``n_chars`` is recomputed, and is null for a null text.
    """
    deduped_df = remove_repeated_spans(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. IDs are ignored, and duplicate rows are either all kept or all
    dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet each source's target size.

    ``epoch`` numbers the copies and overwrites any existing column of that name. Null is treated
    as its own source, null and empty texts have zero words, and duplicate rows are sampled together.
    """
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("decontamination", decontamination),
    ("source_mix", source_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    *cleaning_stages, (_, mix_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with working_tables(spark) as materialize:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_for_application(mix_stage(spark, docs, sf_dir))


def build(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Like :func:`run`, but write each stage's result to ``{output}/{stage}.parquet``.

    Stages whose output already exists are skipped, so an interrupted job resumes where it stopped.
    Use a new output directory for different input. Return one row for the input and one per stage,
    in order, with the remaining ``documents`` and ``text_bytes``.
    """
    docs = read_table(spark, source, "documents")
    stage_sizes = [_size(0, "input", docs)]
    for step, (name, stage) in enumerate(STAGES, 1):
        if not filesystem.exists(spark, f"{output}/{name}.parquet"):
            publish(stage(spark, docs, source), output, f"{name}.parquet")
        docs = read_table(spark, output, name)
        stage_sizes.append(_size(step, name, docs))
    return union_all(stage_sizes).orderBy("step")


def main(argv: Sequence[str] | None = None) -> None:
    """Build the training mix and print the corpus size after each stage."""
    parser = argparse.ArgumentParser(
        "corpus_pipeline", description=__doc__.splitlines()[0]
    )
    parser.add_argument(
        "--source", required=True, help="folder with documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the table of each stage"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    build(spark, args.source, args.output).show(truncate=False)


def _size(step: int, stage_name: str, docs: DataFrame) -> DataFrame:
    return docs.select(
        lit(step).alias("step"),
        lit(stage_name).alias("stage"),
        count("*").alias("documents"),
        zeroifnull(F.sum(octet_length("text"))).alias("text_bytes"),
    )


if __name__ == "__main__":
    main()
