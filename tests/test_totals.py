"""Daily user totals: any number of runs, late rows, and features drawn from them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shoplake.operators import features
from shoplake.plans import totals
from shoplake.plans.reference_sql import USER_DAILY_TOTALS_SQL
from shoplake.sources import tables as io
from shoplake.sources.lake import Lake
from tests.conftest import assert_same_rows, duck, rows_of, spark_rows, tables_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_number_of_runs_does_not_matter(spark, folder, tmp_path):
    root = tables_dir(folder)
    want = duck(root, USER_DAILY_TOTALS_SQL)
    once = totals.update_user_daily_totals(spark, root, runs=(), work_dir=f"{tmp_path}/once")
    assert_same_rows(spark_rows(once), rows_of(want, once.columns))
    often = totals.update_user_daily_totals(spark, root, runs=("2025-12-31", "2026-01-12", "2026-01-13", "2026-01-20"), work_dir=f"{tmp_path}/often")
    assert_same_rows(spark_rows(often), rows_of(want, once.columns))
    loads = totals.totals_table(spark, Lake(f"{tmp_path}/often")).live()
    again = totals.update_user_daily_totals(spark, root, work_dir=f"{tmp_path}/often")
    assert_same_rows(spark_rows(again), rows_of(want, once.columns))
    assert totals.totals_table(spark, Lake(f"{tmp_path}/often")).live() == loads


def test_features_from_totals_equal_the_full_computation(spark, tmp_path):
    root, lake = tables_dir("odd"), Lake(str(tmp_path))
    totals.update_user_daily_totals(spark, root, work_dir=lake.root)
    stored, activity = totals.totals_table(spark, lake).read(), io.read_user_activity(spark, root)
    for fan_out in (True, False):
        want = features.user_features(lake.read_fact(spark), activity, "2026-02-01", fan_out)
        assert_same_rows(spark_rows(totals.features_from_totals(stored, "2026-02-01", fan_out)), spark_rows(want))


def test_new_activity_alone_is_read(spark, tmp_path):
    root, lake = tables_dir("sf0.001"), Lake(str(tmp_path))
    totals.take_in(spark, root, lake, io.as_date("2026-01-10"))
    totals.take_in(spark, root, lake, io.as_date("2026-01-11"))
    table = totals.totals_table(spark, lake)
    days = table.read(with_load=True).where("load = 'active-2026-01-11'").select(F.min("day"), F.max("day")).first()
    assert {str(d) for d in days} == {"2026-01-11"}
