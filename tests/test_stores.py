"""Stored tables: keyed merges, retries, shared keys and the hour-partitioned log."""

from __future__ import annotations

import glob
import re

from compare import bag
from trafficflow.plans import store
from trafficflow.plans.keyed_table import KeyedTable
from trafficflow.schema import TRAJECTORY_SCHEMA
from trafficflow.session import run_dir

POSITIONS = "name string, t double"


def _rows(df):
    return bag(tuple(r) for r in df.collect())


def test_upserts_keep_one_row_per_key_and_skip_retries(spark):
    table = KeyedTable(f"{run_dir(spark, 'keyed')}/t", POSITIONS, ("name",))
    assert table.read(spark).count() == 0
    assert table.merge(spark.createDataFrame([("a", 1.0), ("b", 1.0), (None, 1.0)], POSITIONS), 0)
    assert table.merge(spark.createDataFrame([("a", 2.0), (None, None), ("c", 2.0)], POSITIONS), 1)
    expected = bag([("a", 2.0), ("b", 1.0), (None, None), ("c", 2.0)])
    assert _rows(table.read(spark)) == expected
    assert not table.merge(spark.createDataFrame([("a", 9.0)], POSITIONS), 0)
    assert table.merge(spark.createDataFrame([], POSITIONS), 2)
    assert _rows(table.read(spark)) == expected


def test_unfinished_batch_has_no_effect(spark):
    path = f"{run_dir(spark, 'keyed')}/t"
    table = KeyedTable(path, POSITIONS, ("name",), parts=1)
    table.merge(spark.createDataFrame([("a", 1.0)], POSITIONS), 0)
    # What a batch leaves that stopped before its commit.
    spark.createDataFrame([("a", 5.0)], POSITIONS).write.parquet(f"{path}/rows/version=1/part=0")
    assert _rows(table.read(spark)) == bag([("a", 1.0)])
    table.merge(spark.createDataFrame([("b", 2.0)], POSITIONS), 1)
    assert _rows(table.read(spark)) == bag([("a", 1.0), ("b", 2.0)])


def test_statistics_with_shared_keys_are_weighted(spark):
    table = store.link_stats_table(f"{run_dir(spark, 'stats')}/t")
    schema = table.schema
    table.merge(spark.createDataFrame([(5.0, "L1", 1, 10.0), (-5.0, "L1", 2, 3.0)], schema), 7)
    table.merge(spark.createDataFrame([(5.0, "L1", 3, 30.0), (None, None, 1, 4.0)], schema), 3)
    assert _rows(table.read(spark)) == bag([(5.0, "L1", 4, 25.0), (-5.0, "L1", 2, 3.0), (None, None, 1, 4.0)])


def _log(spark, times):
    rows = [(f"p{i % 7}", 5, "N1", "W1", t, "L1", 1.0, 2.0, 3.0) for i, t in enumerate(times)]
    return spark.createDataFrame(rows, TRAJECTORY_SCHEMA)


def test_slices_add_up_with_negative_and_missing_times(spark):
    traj = _log(spark, [-1.0, -7200.0, None, 5.0] * 14)
    merged = store.merge_in_slices(spark, traj, f"{run_dir(spark, 'slices')}/t")
    assert _rows(merged) == bag([(t, "L1", 14, 3.0) for t in (-1.0, -7200.0, None, 5.0)])


def test_partitioned_store_reruns_splits_large_hours_and_reads_one(spark):
    path = f"{run_dir(spark, 'hours')}/t"
    traj = _log(spark, [float(i % 3600) for i in range(20000)] + [4000.0, None])
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        for _ in range(2):
            store.write_partitioned_store(traj.repartition(8), path)
    finally:
        spark.conf.set(size, before)
    assert len(glob.glob(f"{path}/hour=0/*.parquet")) > 1
    assert _rows(store.read_partitioned_store(spark, path).drop("hour")) == _rows(traj)
    one = store.read_partitioned_store(spark, path, hours=[1])
    assert one.count() == 1
    assert re.search(r"PartitionFilters: \[[^]]*hour#\d+ = 1", one._jdf.queryExecution().executedPlan().toString())
