"""Tell documents apart by id, also those that came without one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ids made here lie above this, so that among copies a document with an id of its own comes first.
MADE_IDS = 1 << 62


def _comparable(docs: DataFrame, names: list[str]) -> list[Column]:
    """The columns, as JSON where Spark can neither hash nor order them."""
    plain = {f.name: not any(kind in f.dataType.simpleString() for kind in ("map<", "variant")) for f in docs.schema.fields}
    return [F.col(f"`{c}`") if plain[c] else F.to_json(F.struct(F.col(f"`{c}`"))).alias(c) for c in names]


def with_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a doc_id made from all columns where it is null; equal rows get equal ids."""
    return docs.withColumn("doc_id", id_or_made(*_comparable(docs, docs.columns)))


def id_or_made(*content: Column) -> Column:
    """The doc_id, or where it is null one made from ``content``."""
    made = F.shiftrightunsigned(F.xxhash64(*content), 2) + F.lit(MADE_IDS)
    return F.coalesce(F.col("doc_id").cast("long"), made)


def one_row_each(docs: DataFrame) -> DataFrame:
    """One row for each doc_id: the last in order of the other columns, nulls first, if they differ."""
    names = [c for c in docs.columns if c != "doc_id"]
    row = F.struct(*[F.col(f"`{c}`") for c in names])
    kinds = docs.schema.simpleString()
    # Ordering by a second form of the columns moves their texts twice, so only where it is needed.
    greatest = F.max_by(row, F.struct(*_comparable(docs, names))) if "map<" in kinds or "variant" in kinds else F.max(row)
    last = docs.groupBy("doc_id").agg(greatest.alias("row"))
    return last.select(*[F.col("doc_id") if c == "doc_id" else F.col("row").getField(c).alias(c) for c in docs.columns])
