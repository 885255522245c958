"""Run a function on each group of a DataFrame without collecting a large group in one task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GROUP_BYTES = 48 << 20


def groups(batches: Iterator[pa.RecordBatch], key: int = 0) -> Iterator[pa.Table]:
    """Consecutive rows with the same value in column ``key``, from sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *((values[1:] != values[:-1]).nonzero()[0] + 1).tolist(), len(values)] if len(values) else [0, 0]
        for a, b in zip(cuts, cuts[1:], strict=False):
            if a == b:
                continue
            if held and held[-1].column(key)[0].as_py() != values[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def map_groups(rows: DataFrame, each: Callable[[pa.Table], tuple | None], schema: str,
               group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``each`` on the rows of every ``key``; it returns columns, or nothing.

    ``rows`` has the columns key, id, data. A group whose data exceeds
    ``group_bytes`` is dealt into blocks, and ``each`` gets every pair of blocks
    instead, so any two rows of a group still meet.
    """
    names = [part.split()[0] for part in schema.split(", ")]
    sizes = rows.groupBy("key").agg(F.sum(F.length("data")).alias("bytes")).where(F.col("bytes") > group_bytes)
    sizes = sizes.select(F.col("key").alias("large"), F.ceil(2 * F.col("bytes") / group_bytes).cast("int").alias("blocks")).persist()
    if sizes.isEmpty():
        dealt = rows.select("key", "id", "data").repartition("key").sortWithinPartitions("key", "id")
    else:
        cut = rows.join(F.broadcast(sizes), F.col("key") == F.col("large"), "left").withColumn(
            "block", F.pmod(F.xxhash64("id"), F.coalesce("blocks", F.lit(1))).cast("int"))
        met = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
        pair = F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other"))
        met = met.where((F.col("block") != F.col("other")) | (F.coalesce("blocks", F.lit(1)) == 1))
        dealt = met.select(pair.alias("key"), "id", "data").repartition("key").sortWithinPartitions("key", "id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            found = each(table)
            if found is not None and len(found[0]):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=names)

    return dealt.mapInArrow(run, schema)
