"""Tables made of loads: appends, replays, day rewrites and the SQL that reads them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from shoplake.sources.loads import LoadTable

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("day", T.DateType())])
DAYS = [dt.date(2024, 1, d) for d in range(1, 4)]


@pytest.fixture
def table(spark, tmp_path):
    return LoadTable(spark, f"{tmp_path}/table", SCHEMA, "day")


def rows(spark, *pairs):
    return spark.createDataFrame([(i, DAYS[d]) for i, d in pairs], SCHEMA)


def content(df):
    return sorted((r.id, DAYS.index(r.day)) for r in df.collect())


def test_loads_count_once_and_whole(spark, table, tmp_path, monkeypatch):
    assert content(table.read()) == []
    rows(spark, (1, 0), (2, 1)).coalesce(1).write.parquet(f"{tmp_path}/elsewhere")
    table.adopt("start", f"{tmp_path}/elsewhere")
    assert table.append(rows(spark, (3, 1), (3, 1)), "a") and not table.append(rows(spark, (9, 1)), "a")
    with monkeypatch.context() as patched:
        patched.setattr(table, "_commit", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.append(rows(spark, (4, 2), (5, 2)), "b")
    assert content(table.read()) == [(1, 0), (2, 1), (3, 1), (3, 1)]
    assert table.append(rows(spark, (4, 2)), "b")
    assert content(table.read()) == [(1, 0), (2, 1), (3, 1), (3, 1), (4, 2)]


def test_days_are_replaced_together_and_other_loads_stay(spark, table, tmp_path):
    rows(spark, (1, 0), (2, 1)).write.parquet(f"{tmp_path}/elsewhere")
    table.adopt("start", f"{tmp_path}/elsewhere")
    table.append(rows(spark, (3, 1), (4, 2)), "a")
    view = spark.sql(table.query(["id", "day"]))
    seen = table.live()
    table.append(rows(spark, (5, 1)), "late")
    table.rewrite_days(rows(spark, (20, 1)), [DAYS[1]], "new", seen)
    want = [(1, 0), (4, 2), (5, 1), (20, 1)]
    assert content(table.read()) == want
    assert content(table.read(seen)) == [(1, 0), (2, 1), (3, 1), (4, 2)]
    assert content(spark.sql(table.query(["id", "day"]))) == want and view.columns == ["id", "day"]
    table.empty_replaced()
    assert content(table.read()) == want and content(spark.read.schema("id long, day date, load string").parquet(table.data)) == [(4, 2), (5, 1), (20, 1)]
    table.replace_all(rows(spark, (7, 0)), "all")
    assert content(table.read()) == [(7, 0)] == content(spark.sql(table.query(["id", "day"])))
