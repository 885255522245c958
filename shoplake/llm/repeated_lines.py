"""Drop lines that occur in many documents, and take that back when documents go.

A stored index knows in how many documents each line occurs, by the line's
128-bit digest. Adding or removing documents appends the change of these counts
and updates the cuckoo filters, one per shard of the digests, that hold the
lines found in ``least_docs`` documents or more: lines that reach that number
are inserted, lines that fall below it are deleted. Texts are never changed in
place. So after documents were removed, cleaning the rest again brings back
every line that is no longer frequent.

Cleaning reads each text once and moves none: the filters go to all tasks, with
the few infrequent lines that a filter confuses with frequent ones, which the
exact counts tell. Filters beyond ``FILTER_BYTES`` stay in place, and the lines
meet the exact counts in a join instead.

An update is named by a number and may be repeated after a failure: it replaces
what it wrote before. One writer at a time.

Defined results: a line's key is the line without ASCII white space at both
ends, A-Z lower-cased; lines with a shorter key than ``least_chars`` stay; null
and empty texts are one empty line; repeated rows count as documents of their
own; an id may be null; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.cuckoo import FULLEST, CuckooFilter, ShardedFilter, halves, shard_of
from shoplake.llm.grouping import groups
from shoplake.llm.texts import slices
from shoplake.sources.tables import exists

LEAST_DOCS = 10
SHARDS = 64
FILTER_BYTES = 64 << 20
COUNTS = "hi long, lo long, docs long"
FILTERS = "shard int, used long, places long, filter binary, spare binary"
CLEANED = "doc_id long, n_lines long, n_dropped long, text string"


def line_keys(lines: list[bytes], least_chars: int) -> tuple[np.ndarray, np.ndarray]:
    """The digest of each line's key, and whether the key is long enough."""
    keys = [line.strip().lower() for line in lines]
    enough = [len(k) >= least_chars and (least_chars < 2 or len(k.decode(errors="replace")) >= least_chars) for k in keys]
    return halves(b"".join([blake2b(k, digest_size=16).digest() for k in keys])), np.array(enough, bool)


def line_counts(docs: DataFrame, least_chars: int) -> DataFrame:
    """hi, lo and docs: how many documents each line occurs in, added up in the tasks first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                found = Counter()
                for text in part.column(0).to_pylist():
                    keys, enough = line_keys(list(set(text.encode().split(b"\n"))), least_chars)
                    found.update({k.tobytes() for k in keys[enough]})
                keys = halves(b"".join(found))
                yield pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(list(found.values()), pa.int64())],
                                                 names=["hi", "lo", "docs"])

    return (docs.select(F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, COUNTS)
            .groupBy("hi", "lo").agg(F.sum("docs").alias("docs")))


def updated_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's filter after its changes; rows come sorted by shard and filters first."""
    for shard in groups(batches):
        old, step = shard["filter"][0], shard["docs"].to_numpy()
        keys = np.stack([shard["hi"].to_numpy(), shard["lo"].to_numpy()], 1)
        if old.is_valid:
            held, used = CuckooFilter.from_bytes(old.as_py(), shard["spare"][0].as_py()), shard["used"][0].as_py()
            keys, step = keys[1:], step[1:]
        else:
            held, used = CuckooFilter.for_keys(len(keys)), 0
        held.delete(keys[step < 0])
        held.insert(keys[step > 0])
        yield pa.RecordBatch.from_arrays(
            [pa.array([shard["shard"][0].as_py()], pa.int32()), pa.array([used + int(np.sign(step).sum())], pa.int64()),
             pa.array([held.table.size]), pa.array([held.table.tobytes()]), pa.array([held.spare.tobytes()])],
            names=[c.split()[0] for c in FILTERS.split(", ")])


def cleaned(part: pa.RecordBatch, least_chars: int, frequent: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> pa.RecordBatch:
    """Id, line counts and remaining text of each document; ``frequent`` judges keys, given the row each is from."""
    texts = [t.encode().split(b"\n") for t in part.column(1).to_pylist()]
    counts = np.array([len(t) for t in texts])
    keys, enough = line_keys([line for t in texts for line in t], least_chars)
    drop = enough & frequent(keys, np.repeat(np.arange(len(texts)), counts))
    starts = np.cumsum(counts) - counts
    kept = [b"\n".join(compress(t, ~drop[a:a + len(t)])) for t, a in zip(texts, starts, strict=True)]
    return pa.RecordBatch.from_arrays(
        [part.column(0), pa.array(counts), pa.array(np.add.reduceat(drop, starts, dtype=np.int64)), pa.array(kept, pa.binary()).cast(pa.string())],
        names=[c.split()[0] for c in CLEANED.split(", ")])


class LineIndex:
    """Document counts of lines, and filters of the frequent ones, in ``folder`` on shared storage."""

    def __init__(self, spark: SparkSession, folder: str, least_docs: int = LEAST_DOCS, least_chars: int = 1, shards: int = SHARDS):
        self.spark, self.folder, self.shards = spark, folder.rstrip("/"), shards
        self.least_docs, self.least_chars = least_docs, max(1, least_chars)

    def add(self, docs: DataFrame, update: int) -> None:
        """Count the documents in. ``update`` is higher than that of all finished updates, or repeats the last one."""
        self._update(docs, update, 1)

    def remove(self, docs: DataFrame, update: int) -> None:
        """Take back documents that were added with the same texts."""
        self._update(docs, update, -1)

    def _finished(self, before: int = 1 << 62) -> list[int]:
        """The numbers of finished updates, ascending."""
        if not exists(self.spark, f"{self.folder}/updates"):
            return []
        done = self.spark.read.schema("number long").parquet(f"{self.folder}/updates").where(F.col("number") < before)
        return sorted({r["number"] for r in done.select("number").collect()})

    def _counts(self, updates: list[int]) -> DataFrame:
        """In how many documents each line occurs after ``updates``."""
        stored = self.spark.read.schema(f"{COUNTS}, batch long").parquet(f"{self.folder}/counts").where(F.col("batch").isin(updates))
        if len(updates) == 1:
            return stored.drop("batch")
        return stored.groupBy("hi", "lo").agg(F.sum("docs").alias("docs"))

    def _filters(self, update: int) -> DataFrame:
        return self.spark.read.schema(FILTERS).parquet(f"{self.folder}/filters/batch={update}")

    def _shard(self):
        return F.shiftright("lo", 32).bitwiseAND(F.lit(self.shards - 1)).cast("int").alias("shard")

    def _update(self, docs: DataFrame, update: int, sign: int) -> None:
        counts = f"{self.folder}/counts/batch={update}"
        line_counts(docs, self.least_chars).select("hi", "lo", (sign * F.col("docs")).alias("docs")).write.mode("overwrite").parquet(counts)
        now, earlier = self.spark.read.schema(COUNTS).parquet(counts), self._finished(update)
        if not earlier:
            changes = now.where(F.col("docs") >= self.least_docs).select("hi", "lo", F.lit(1).cast("long").alias("docs"))
        else:
            before = self._counts(earlier).withColumnRenamed("docs", "before")
            total = now.join(before, ["hi", "lo"], "left").withColumn("before", F.coalesce("before", F.lit(0)))
            was, is_now = F.col("before") >= self.least_docs, F.col("before") + F.col("docs") >= self.least_docs
            changes = total.where(was != is_now).select("hi", "lo", F.when(is_now, 1).otherwise(-1).cast("long").alias("docs"))
        self._write_filters(changes.select(self._shard(), "*"), update, earlier)
        self.spark.range(update, update + 1).select(F.col("id").alias("number")).write.mode("overwrite").parquet(f"{self.folder}/updates/batch={update}")

    def _write_filters(self, changes: DataFrame, update: int, earlier: list[int]) -> None:
        none = F.lit(None)
        rows = changes.select("*", *[none.cast(kind).alias(name) for name, kind in (("used", "long"), ("filter", "binary"), ("spare", "binary"))])
        if earlier:
            old = self._filters(earlier[-1])
            # A shard whose filter gets too full, or has none yet, is made anew from the exact counts.
            added = changes.groupBy("shard").agg(F.sum("docs").alias("more"))
            sizes = added.join(old.select("shard", "used", "places"), "shard", "left")
            full = sizes.where(F.coalesce(F.col("used") + F.col("more") > FULLEST * F.col("places"), F.lit(True))).select("shard")
            frequent = self._counts([*earlier, update]).where(F.col("docs") >= self.least_docs).select(self._shard(), "hi", "lo", F.lit(1).cast("long").alias("docs"))
            blank = [F.lit(0).cast("long").alias(c) for c in ("hi", "lo", "docs")]
            rows = (rows.join(F.broadcast(full), "shard", "left_anti")
                    .unionByName(frequent.join(F.broadcast(full), "shard", "left_semi"), allowMissingColumns=True)
                    .unionByName(old.join(F.broadcast(full), "shard", "left_anti").select("shard", *blank, "used", "filter", "spare")))
        (rows.repartition("shard").sortWithinPartitions("shard", F.col("filter").isNull())
         .mapInArrow(updated_filters, FILTERS).write.mode("overwrite").parquet(f"{self.folder}/filters/batch={update}"))

    def clean(self, docs: DataFrame, filter_bytes: int = FILTER_BYTES) -> DataFrame:
        """doc_id, n_lines, n_dropped and the text without frequent lines, of documents that are in the index."""
        updates, least_chars = self._finished(), self.least_chars
        if not updates:
            raise ValueError(f"no finished update in {self.folder}")
        docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        filters = self._filters(updates[-1])
        size = filters.agg(F.sum(F.length("filter") + F.length("spare"))).first()[0] or 0
        if size > filter_bytes:
            return self._clean_by_join(docs, updates)
        held = {r["shard"]: CuckooFilter.from_bytes(r["filter"], r["spare"]) for r in filters.collect()}
        sent = self.spark.sparkContext.broadcast(ShardedFilter(held, self.shards))

        def confused(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = np.stack([c.to_numpy() for c in batch.columns], 1)
                yield batch.filter(pa.array(sent.value.contains(keys)))

        # About one line in 500 million is taken for a frequent one.
        rare = self._counts(updates).where(F.col("docs") < self.least_docs).select("hi", "lo").mapInArrow(confused, "hi long, lo long")
        wrong = {(r["hi"], r["lo"]) for r in rare.collect()}

        def frequent(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
            found = sent.value.contains(keys)
            if wrong:
                for k in np.flatnonzero(found):
                    found[k] = tuple(keys[k].tolist()) not in wrong
            return found

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, 1):
                    yield cleaned(part, least_chars, frequent)

        return docs.mapInArrow(run, CLEANED)

    def _clean_by_join(self, docs: DataFrame, updates: list[int]) -> DataFrame:
        """The same without filters in the tasks: each distinct text's lines are joined with the frequent ones."""
        least_chars = self.least_chars

        def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, 1):
                    for digest, text in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                        keys, enough = line_keys(list(set(text.encode().split(b"\n"))), least_chars)
                        keys = np.unique(keys[enough], axis=0)
                        yield pa.RecordBatch.from_arrays([pa.repeat(digest, len(keys)), pa.array(keys[:, 0]), pa.array(keys[:, 1])],
                                                         names=["digest", "hi", "lo"])

        docs = docs.withColumn("digest", F.sha2("text", 256))
        often = self._counts(updates).where(F.col("docs") >= self.least_docs).select("hi", "lo")
        lines = docs.select("digest", "text").mapInArrow(listed, "digest string, hi long, lo long").distinct()
        found = lines.join(often, ["hi", "lo"]).groupBy("digest").agg(F.collect_list(F.array("hi", "lo")).alias("frequent"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, 1):
                    sets = [{tuple(k) for k in keys or ()} for keys in part.column(2).to_pylist()]
                    yield cleaned(part, least_chars, lambda keys, rows, sets=sets: np.array(
                        [tuple(k) in sets[r] for k, r in zip(keys.tolist(), rows.tolist(), strict=True)], bool))

        return docs.join(found, "digest", "left").select("doc_id", "text", "frequent").mapInArrow(run, CLEANED)
