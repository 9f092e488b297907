"""Queries that run the corpus operators on a dataset folder with production settings."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from cabstand.llm import warc
from cabstand.llm.backoff import score_fluency
from cabstand.llm.decontamination import find_contamination
from cabstand.llm.mixing import MixConfig, allocate_budget
from cabstand.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from cabstand.llm.quality_rules import measure_quality
from cabstand.llm.repeats import find_repeats
from cabstand.llm.site_quality import fit_quality_classifier, score_quality
from cabstand.llm.tables import materialize_for_application
from cabstand.llm.token_counts import count_tokens
from cabstand.llm.toxicity import ToxicityModel
from cabstand.scratch import working_folder

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, most_epochs=2)
TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
TOXIC_FROM = 0.7
GOOD_FROM = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``pages``, ``benchmark`` or ``labels``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC, read them back, and summarize each record and its resolved payload."""
    with working_folder(spark) as archive_dir:
        warc.write_archives(read_table(spark, folder, "pages"), archive_dir)
        records = materialize_for_application(
            warc.read_archives(spark, archive_dir).selectExpr(
                "record_id",
                "record_type",
                "refers_to",
                "bigint(headers['page-id']) AS page_id",
                "page_id AS holder",
                "bigint(length(payload)) AS payload_bytes",
                "sha1(payload) AS payload_digest",
            )
        )
    return warc.resolve_revisits(
        records, "holder", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "IF(record_type = 'revisit', holder, NULL) AS refers_to",
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word allocation in the training mix and its source's target."""
    return allocate_budget(read_table(spark, folder, "documents"), TRAINING_MIX)


def compression_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document on word counts and on document- and chunk-level compression ratios."""
    return measure_quality(read_table(spark, folder, "documents"))


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length.

    ``tokenizers`` is the directory containing the tokenizer file; defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], TOKENIZER)
    counts = count_tokens(read_table(spark, folder, "documents"), tokenizer_path)
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster at 85% Jaccard similarity of three-word shingles; mark each cluster's first as kept."""
    docs = read_table(spark, folder, "documents")
    components = find_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, percent=85)
    )
    return components.withColumn("kept", expr("doc_id <=> component_id"))


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model of the corpus."""
    return score_fluency(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out a third of the labels as a test set."""
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    scores = ToxicityModel.fit(docs, labels.filter(~held_out)).score(docs)
    predicted = (col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def site_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality from its text and its site's reputation.

    The documents have no URL, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs, labels = (read_table(spark, folder, name) for name in ("documents", "labels"))
    log_odds = fit_quality_classifier(docs, labels).log_odds(docs)
    scores = score_quality(docs, log_odds, host=col("source"), path=col("lang"))
    return scores.withColumn("kept", col("score") >= GOOD_FROM)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics for removing all repeated 200-byte substrings."""
    return find_repeats(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
