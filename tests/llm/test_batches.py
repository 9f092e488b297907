"""Tests for batch slicing, grouped map operations and temporary working tables."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa

from cabstand.llm.batches import map_groups, iter_runs, iter_slices
from cabstand.llm.tables import working_tables
from cabstand.session import setting
from tests.support.results import rows


def test_slices_cover_all_rows_and_only_single_row_slices_exceed_limit():
    texts = pa.array(["", "abc", "abcd", "x" * 50, "", "abcdefgh", "a"])
    assert list(iter_slices(texts, 10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 6),
        slice(6, 7),
    ]


def test_map_groups_preserves_groups_across_batch_boundaries(spark):
    def count_by_key(batch):
        counts = [
            (batch["key"][run.start].as_py(), len(batch[run]))
            for run in iter_runs(batch["key"])
        ]
        yield pa.record_batch(list(map(list, zip(*counts))), ["key", "size"])

    keys_df = spark.range(400).selectExpr("floor(sqrt(id)) AS key")
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        actual = rows(map_groups(keys_df, "key", count_by_key, "key long, size long"))
    assert actual == [(key, 2 * key + 1) for key in range(20)]


def test_working_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with working_tables(spark) as materialize:
        path = Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()
