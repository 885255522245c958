"""Merges that match landed ids against the bucketed index."""

from __future__ import annotations

import re

from shoplake.operators import transactions
from shoplake.plans import jobs
from shoplake.sources import tables as io
from shoplake.sources.ids import StoredIds
from shoplake.sources.lake import Lake, seed_fact
from tests.conftest import assert_same_rows, spark_rows, tables_dir


def test_merges_with_the_index_equal_those_without(spark, tmp_path):
    root, lake = tables_dir("odd"), Lake(f"{tmp_path}/lake")
    seed_fact(spark, root, lake)
    bronze = io.read_bronze_table(spark, root)
    StoredIds(spark, lake).follow(lake.fact_table(spark))
    early = bronze.where("batch_date < '2026-01-28'")
    assert jobs.merge_into_fact(spark, early, lake) > 0 and jobs.merge_into_fact(spark, early, lake) == 0
    jobs.merge_into_fact(spark, bronze, lake)

    plain = Lake(f"{tmp_path}/plain")
    seed_fact(spark, root, plain)
    for rows in (early, bronze):
        jobs.merge_into_fact(spark, rows, plain)
    assert_same_rows(spark_rows(lake.read_fact(spark)), spark_rows(plain.read_fact(spark)))

    # Another application finds the files, but no name in its catalog.
    ids = StoredIds(spark, lake)
    stored = sorted(r[0] for r in ids.follow(lake.fact_table(spark)).distinct().collect())
    spark.sql(f"DROP TABLE {ids.name}")
    again = StoredIds(spark, lake, buckets=3)
    assert sorted(r[0] for r in again.follow(lake.fact_table(spark)).distinct().collect()) == stored and again.buckets == 8


def test_stored_ids_are_not_shuffled(spark, tmp_path):
    root, lake = tables_dir("sf0.001"), Lake(str(tmp_path))
    seed_fact(spark, root, lake)
    stored = StoredIds(spark, lake).follow(lake.fact_table(spark))
    matched = transactions.stored_ids_matching(stored, io.read_bronze_table(spark, root), small=False)
    plan = matched.hint("merge")._jdf.queryExecution().executedPlan().toString()
    scan = plan.index("transaction_ids_")
    above = plan[:scan].splitlines()
    depth = lambda line: len(re.match(r"[\s:|+-]*", line).group())
    # Walk up from the scan to the join: no exchange on the way.
    way, at = [], depth(above[-1])
    for line in reversed(above):
        if depth(line) < at:
            way.append(line)
            at = depth(line)
        if "Join" in line:
            break
    assert "Join" in way[-1] and not any("Exchange" in line for line in way), plan
    assert "fact_transactions" not in plan
