"""Layer relations by name: from other sessions, without copies, and with later merges."""

from __future__ import annotations

import datetime as dt

from shoplake.operators import features
from shoplake.plans import catalog, jobs
from shoplake.sources import schemas as S
from shoplake.sources import tables as io
from tests.conftest import assert_same_rows, spark_rows, tables_dir


def test_names_outlast_the_session_and_copy_nothing(spark, tmp_path):
    root = tables_dir("sf0.001")
    first = {r.table_name: r for r in catalog.register_layer_tables(spark, root).collect()}
    assert first == {r.table_name: r for r in catalog.register_layer_tables(spark, root).collect()}
    assert first["realtime_user_activity"].column_names == ["user_id", "event_count", "processed_at", "window_start", "window_end"]
    assert first["bronze_transactions"].column_names == S.BRONZE_COLUMNS and first["fact_transactions"].column_names == S.FACT_COLUMNS
    assert first["view_ml_features_active_users"].column_names == S.FEATURE_COLUMNS

    got = {r.table_name: (r.rows, r.latest_date) for r in catalog.layer_tables_from_new_session(spark, root).collect()}
    fact, activity = io.read_fact_table(spark, root), io.read_user_activity(spark, root)
    users = features.user_features(fact, activity, "2026-02-01")
    bronze = io.read_bronze_table(spark, root).collect()
    assert got == {
        "bronze_transactions": (len(bronze), max(r.batch_date for r in bronze)),
        "fact_transactions": (fact.count(), max(r.transaction_date for r in fact.collect())),
        "realtime_user_activity": (activity.count(), max(r.processed_at for r in activity.collect()).date()),
        "view_ml_features": (users.count(), None), "view_ml_features_active_users": (users.where("is_churned = 0").count(), None),
        "churn_predictions": (0, None)}

    # Other tables get names of their own and leave these alone.
    odd = {r.table_name: r.rows for r in catalog.layer_tables_from_new_session(spark, tables_dir("odd")).collect()}
    assert odd["bronze_transactions"] == io.read_bronze_table(spark, tables_dir("odd")).count()
    assert spark.newSession().table("bronze_transactions").count() == len(bronze)


def test_named_features_equal_the_job(spark):
    for folder, as_of in (("odd", "2026-02-01"), ("sf0.01", dt.date(2026, 1, 20))):
        root = tables_dir(folder)
        query = catalog.FEATURES_VIEW.format(fact=f"parquet.`{root}/fact_transactions.parquet`", activity=f"parquet.`{root}/user_activity.parquet`",
                                             start=features.lookback_start(as_of), as_of=as_of, seconds=120, idle=15)
        want = features.user_features(io.read_fact_table(spark, root), io.read_user_activity(spark, root), as_of)
        assert spark.sql(query).schema.simpleString() == want.schema.simpleString()
        assert_same_rows(spark_rows(spark.sql(query)), spark_rows(want))


def test_merged_rows_show_under_the_name(spark, tmp_path):
    root, work = tables_dir("sf0.001"), str(tmp_path)
    before = jobs.write_fact_partitioned(spark, root, work_dir=work).count()
    shown = {r.table_name: r.rows for r in catalog.layer_tables_from_new_session(spark, root, work_dir=work).collect()}
    merged = jobs.merge_into_fact(spark, io.read_bronze_table(spark, root), jobs.Lake(work))
    later = {r.table_name: r.rows for r in catalog.layer_tables_from_new_session(spark, root, work_dir=work).collect()}
    assert merged > 0 and shown["fact_transactions"] == before and later["fact_transactions"] == before + merged
