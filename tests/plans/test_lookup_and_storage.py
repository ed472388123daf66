from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.plans import blocks, lookup
from tablewright.plans.parallel import run_concurrently
from tablewright.plans.storage import materialize, scratch_scope, get_shared_folder
from tests.helpers import explain_plan, rows


@pytest.mark.usefixtures("many_partitions")
def test_lookup_salts_hot_keys_above_broadcast_threshold(spark, monkeypatch):
    fact_df = spark.range(9000, numPartitions=30).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(4000).selectExpr("INT(id) AS key", "id * 2 AS twice")
    expected = sorted(rows(fact_df.join(lookup_df, "key", "left"), "id", "twice"))
    broadcast = lookup.lookup(fact_df, lookup_df, ["key"])
    assert (
        "SortMergeJoin" not in explain_plan(broadcast)
        and sorted(rows(broadcast, "id", "twice")) == expected
    )

    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    salted = lookup.lookup(fact_df, lookup_df, ["key"])
    assert (
        "SortMergeJoin" in explain_plan(salted)
        and sorted(rows(salted, "id", "twice")) == expected
    )
    hot_key_partitions = {
        partition
        for key, partition in rows(
            salted.withColumn("task", F.spark_partition_id()), "key", "task"
        )
        if key == 5
    }
    assert len(hot_key_partitions) > 4 and salted.columns == ["id", "key", "twice"]


@pytest.mark.parametrize("direct_cells", [blocks.MAX_DIRECT_CELLS, 0])
def test_block_sums_with_and_without_shuffle(spark, monkeypatch, direct_cells):
    monkeypatch.setattr(blocks, "MAX_DIRECT_CELLS", direct_cells)
    with blocks.cached_blocks(
        spark.range(5, numPartitions=8), ["id", "nullif(id, 4)"]
    ) as matrix:
        assert list(matrix.total(lambda block: np.nansum(block, axis=0), 2)) == [10, 6]


def test_materialize_writes_to_shared_folder(spark):
    materialized = materialize(spark.range(10))
    assert materialized.count() == 10 and all(
        get_shared_folder(spark).removeprefix("file:") in f
        for f in materialized.inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:/c/"}, sparkContext=context
            )
        )
        == "hdfs:/c"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        files = [Path(urlsplit(uri).path) for uri in scoped_df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert (
        not any(path.exists() for path in files) and materialize(outer_df).count() == 3
    )
