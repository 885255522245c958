"""Parquet tables whose loads appear whole or not at all.

Plain Parquet folders show a job's files while it still writes them, and keep
half of them if it stops. Here every load has a folder of its own, and a log
names the loads that count. A load is written first and takes effect with the
one small file that its commit adds to the log:

* a load that stopped halfway is never read, and writing it again replaces it;
* a load that is committed already is not written twice, so a replayed
  micro-batch or a repeated job changes nothing;
* a rewrite of some days commits the new rows and drops the old ones together,
  so readers see each row once, before and after;
* batch jobs and streams may append to one table at the same time.

Files that lie elsewhere are adopted in place, without a copy; columns they lack
are null. Only one job at
a time may rewrite days. Folders of replaced loads stay until the storage's
retention rule clears them; ``empty_replaced`` overwrites their rows at once.

Layout::

    <root>/data/load=<name>/<day column>=.../   rows
    <root>/log/commit=<name>/                   what the load adds and replaces
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.sources import tables as io

LOG = "name string, added boolean, path string, day date"


def stream_load(spark: SparkSession, batch_id: int) -> str:
    """The name of a micro-batch's load, the same when the batch is replayed; call it inside ``foreachBatch``."""
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream-{query}-{batch_id}"


class Live(NamedTuple):
    """What a table consists of at one moment."""

    loads: dict[str, str | None]
    """Names of the loads, with the place of adopted ones."""
    replaced: dict[str, frozenset[date]]
    """Days of a load that later loads have replaced."""


class LoadTable:
    """The table under ``root``, partitioned by the column ``day``; ``arrange`` orders rows before they are written."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, day: str,
                 arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.root, self.schema, self.day, self.arrange = spark, root.rstrip("/"), schema, day, arrange
        self.data, self.log = f"{self.root}/data", f"{self.root}/log"

    def live(self) -> Live:
        """The committed loads; the log has a row per load and per day that a rewrite replaced."""
        rows = self.spark.read.schema(LOG).parquet(self.log).collect() if io.exists(self.spark, self.log) else []
        gone = {r["name"] for r in rows if not r["added"] and r["day"] is None}
        loads = {r["name"]: r["path"] for r in rows if r["added"] and r["name"] not in gone}
        replaced: dict[str, set[date]] = {}
        for r in rows:
            if r["day"] is not None and r["name"] in loads:
                replaced.setdefault(r["name"], set()).add(r["day"])
        return Live(loads, {name: frozenset(days) for name, days in replaced.items()})

    def _commit(self, name: str, rows: Iterable[tuple]) -> None:
        self.spark.createDataFrame(list(rows), LOG).coalesce(1).write.mode("overwrite").parquet(f"{self.log}/commit={name}")

    def adopt(self, name: str, path: str) -> None:
        """Make the Parquet files at ``path``, which stay where they are, part of the table."""
        if name not in self.live().loads:
            self._commit(name, [(name, True, path, None)])

    def _write(self, rows: DataFrame, name: str) -> None:
        (self.arrange(rows.select(*self.schema.names)).write.mode("overwrite")
         .partitionBy(self.day).parquet(f"{self.data}/load={name}"))

    def append(self, rows: DataFrame, name: str) -> bool:
        """Add ``rows`` as the load ``name``, unless it is there already; says whether it was added."""
        if io.exists(self.spark, f"{self.log}/commit={name}/_SUCCESS"):
            return False
        self._write(rows, name)
        self._commit(name, [(name, True, None, None)])
        return True

    def rewrite_days(self, rows: DataFrame, days: Iterable[date], name: str, seen: Live) -> None:
        """Replace what the loads in ``seen`` hold of ``days`` by ``rows``, all at once."""
        self._write(rows, name)
        self._commit(name, [(name, True, None, None), *((load, False, None, day) for load in seen.loads for day in days)])

    def replace_loads(self, rows: DataFrame, name: str, loads: Iterable[str]) -> None:
        """Replace ``loads`` by ``rows``, all at once."""
        self._write(rows, name)
        self._commit(name, [(name, True, None, None), *((load, False, None, None) for load in loads if load != name)])

    def replace_all(self, rows: DataFrame, name: str) -> None:
        """Replace the whole table by ``rows``."""
        self.replace_loads(rows, name, self.live().loads)

    def _counts(self, live: Live, names: Iterable[str]) -> Column:
        """Whether a row of the own folders belongs to the table; it reads folder names only."""
        whole = [n for n in names if n not in live.replaced]
        counts = F.col("load").isin(whole) if whole else F.lit(False)
        for name in names:
            if name in live.replaced:
                counts = counts | ((F.col("load") == name) & ~F.col(self.day).isin(sorted(live.replaced[name])))
        return counts

    def read(self, live: Live | None = None, with_load: bool = False, with_file: bool = False) -> DataFrame:
        """All rows of the table, or as it was at ``live``, on demand with the name of each row's ``load`` and its ``file``."""
        live = live or self.live()
        columns = [*self.schema.names, *(["load"] if with_load else []), *([F.col("_metadata.file_path").alias("file")] if with_file else [])]
        schema = T.StructType([*self.schema.fields, T.StructField("load", T.StringType())])
        own = [name for name, path in live.loads.items() if path is None]
        parts = []
        if own:
            stored = self.spark.read.schema(schema).parquet(self.data)
            parts.append(stored.where(self._counts(live, own)).select(*columns))
        for name, path in live.loads.items():
            if path is not None:
                rows = self.spark.read.schema(self.schema).parquet(path).withColumn("load", F.lit(name))
                if name in live.replaced:
                    rows = rows.where(~F.col(self.day).isin(sorted(live.replaced[name])))
                parts.append(rows.select(*columns))
        if not parts:
            more = [F.lit(None).cast("string").alias("file")] if with_file else []
            return self.spark.createDataFrame([], schema).select(*self.schema.names, *(["load"] if with_load else []), *more)
        table = parts[0]
        for part in parts[1:]:
            table = table.unionByName(part)
        return table

    def empty_replaced(self) -> None:
        """Overwrite the table's own files of replaced rows with nothing, as an erasure demands."""
        live = self.live()
        if not io.exists(self.spark, self.data):
            return
        stored = self.spark.read.schema(f"{self.day} date, load string").parquet(self.data)
        own = [name for name, path in live.loads.items() if path is None]
        folders = stored.where(~self._counts(live, own)).select("load", self.day).distinct().collect()

        def emptied(folder) -> None:
            nothing = self.spark.createDataFrame([], self.schema).drop(self.day)
            nothing.write.mode("overwrite").parquet(f"{self.data}/load={folder['load']}/{self.day}={folder[self.day]}")

        # Each folder is a tiny job that waits for the storage more than it computes.
        with ThreadPoolExecutor(16) as pool:
            list(pool.map(emptied, folders))

    def query(self, columns: Iterable[str]) -> str:
        """SQL that reads the table as it is whenever it runs, for a view in the catalog.

        Loads adopted after the view was made are not part of it.
        """
        if not io.exists(self.spark, self.data):
            # A file without rows tells the view the columns before the first load comes.
            empty = self.spark.createDataFrame([], self.schema).drop(self.day)
            empty.write.parquet(f"{self.data}/load=none/{self.day}=1970-01-01")
        names = ", ".join(columns)
        log = f"parquet.`{self.log}`"
        live = f"SELECT name FROM {log} GROUP BY name HAVING bool_and(added OR day IS NOT NULL)"
        replaced = f"SELECT name, day FROM {log} WHERE day IS NOT NULL"

        def counted(source: str) -> str:
            return (f"SELECT {names} FROM {source} AS t WHERE t.load IN ({live}) AND NOT EXISTS "
                    f"(SELECT 1 FROM ({replaced}) AS r WHERE r.name = t.load AND r.day = t.{self.day})")

        parts = []
        for name, path in self.live().loads.items():
            if path is not None:
                there = self.spark.read.parquet(path).columns
                full = ", ".join(f.name if f.name in there else f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in self.schema.fields)
                parts.append(counted(f"(SELECT {full}, '{name}' AS load FROM parquet.`{path}`)"))
        parts.append(counted(f"parquet.`{self.data}`"))
        return " UNION ALL ".join(parts)
