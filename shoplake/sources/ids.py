"""The ids of all stored transactions, bucketed so that a merge neither shuffles them nor scans the fact table."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources import tables as io
from shoplake.sources.lake import Lake
from shoplake.sources.loads import LoadTable


class StoredIds:
    """An index beside a lake's fact table, with a partition per load and the same buckets in each.

    It follows the fact table: before it is read, loads that it lacks are added,
    and only those are scanned. A partition is overwritten as a whole, so an
    update that stopped is simply done again. ``buckets`` is fixed when the
    index is made and should not be below ``spark.sql.shuffle.partitions``, or
    Spark prefers to shuffle.
    """

    def __init__(self, spark: SparkSession, lake: Lake, buckets: int | None = None):
        self.spark, self.path = spark, f"{lake.root}/silver/transaction_ids"
        self.name = f"default.transaction_ids_{sha256(self.path.encode()).hexdigest()[:12]}"
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def exists(self) -> bool:
        return io.exists(self.spark, self.path)

    def _open(self) -> None:
        if self.spark.catalog.tableExists(self.name):
            return
        # Its number of buckets is kept with it, for applications whose catalog does not know the table yet.
        kept = f"{self.path}_buckets"
        if io.exists(self.spark, kept):
            self.buckets = self.spark.read.schema("buckets int").parquet(kept).first()["buckets"]
        else:
            self.spark.range(1).select(F.lit(self.buckets).alias("buckets")).write.parquet(kept)
        self.spark.sql(f"CREATE TABLE {self.name} (transaction_id STRING, load STRING) USING parquet PARTITIONED BY (load) "
                       f"CLUSTERED BY (transaction_id) SORTED BY (transaction_id) INTO {self.buckets} BUCKETS LOCATION '{self.path}'")
        if self.exists():
            self.spark.sql(f"MSCK REPAIR TABLE {self.name}")

    def follow(self, fact: LoadTable) -> DataFrame:
        """All ids ever stored in ``fact``, as column transaction_id."""
        self._open()
        known = {r["partition"].removeprefix("load=") for r in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()}
        live = fact.live()
        # Compaction moves rows and brings no ids.
        for load in [n for n in live.loads if n not in known and not n.startswith("compact-")]:
            rows = fact.read(live, with_load=True).where(F.col("load") == load).select("transaction_id").distinct()
            view = f"new_ids_{sha256(load.encode()).hexdigest()[:12]}"
            rows.repartition(self.buckets, "transaction_id").createOrReplaceTempView(view)
            self.spark.sql(f"INSERT OVERWRITE {self.name} PARTITION (load = '{load}') SELECT transaction_id FROM {view}")
            self.spark.catalog.dropTempView(view)
        return self.spark.table(self.name).select("transaction_id")
