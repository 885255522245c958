"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by three rounds of random signs and a fast Hadamard
transform and falls into the bucket of its nearest signed axis. Several tables
turn differently. A query looks into the buckets of each table whose axes it
comes nearest to, and all vectors found there are ranked by their exact inner
product. A query that finds fewer than it asks for searches again with all axes
of one table, which hold every vector.

How many tables and buckets a search needs depends on the vectors: the denser
they lie, the nearer are neighbours and the fewer buckets hold them. So a sample
of the queries is first compared with all vectors, and the cheapest search that
finds enough of the sample's true neighbours is used for all queries. Large
tables can join the axes of two turns into one key, which squares the number of
buckets.

Vectors are told apart by direction for hashing, as the method asks for unit
vectors; scores use the vectors as given. A bucket is never gathered whole: it
is dealt into blocks of bounded size, and each block answers its queries with
its own best.

Defined results: vectors that are null, zero, of another length than most, or
hold null or non-finite components take no part; equal scores go to the smaller
id; with no vectors or no queries the result is empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.grouping import groups
from shoplake.llm.storage import cut

RECALL = 0.95
SAMPLE = 100
COPY_COST = 200  # a row sent to a bucket costs about as much as so many inner products
BLOCK_ROWS = 8192
FOUND = "query_id long, vec_id long, score double"


class Search(NamedTuple):
    """Tables to look into, buckets to probe in each, and turns whose axes make up a bucket's key."""

    tables: int
    probes: int
    turns: int = 1


# With two turns, few probes only: each one sends a copy of the query.
SEARCHES = [Search(t, p) for t in (2, 4, 8, 16) for p in (1, 2, 4, 8, 16, 32)] + [Search(t, p, 2) for t in (4, 8, 16) for p in (1, 4, 16, 32)]
ALL_VECTORS = Search(1, 1 << 21)


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the width is a power of two."""
    n, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(n, width // (2 * half), 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def turned(x: np.ndarray, table: int, seed: int = 0) -> np.ndarray:
    """Rows of ``x`` under the pseudo-random rotation of ``table``, padded to a power of two."""
    width = 1 << max(0, int(x.shape[1] - 1).bit_length())
    y = np.zeros((len(x), width))
    y[:, :x.shape[1]] = x
    signs = np.random.default_rng([seed, table]).choice([-1.0, 1.0], (3, width))
    for s in signs:
        y = hadamard(y * s)
    return y


def axis_scores(x: np.ndarray, table: int, turns: int = 1) -> np.ndarray:
    """How near each row comes to the axes of every bucket of ``table``; a row's own bucket is the nearest."""
    total = np.zeros((len(x), 1))
    for turn in range(turns):
        y = turned(x, table, turn)
        total = (total[:, :, None] + np.concatenate([y, -y], 1)[:, None, :]).reshape(len(x), -1)
    return total


def buckets(x: np.ndarray, table: int, probes: int, turns: int = 1) -> np.ndarray:
    """The ``probes`` buckets of ``table`` that each row comes nearest to."""
    scores = axis_scores(x, table, turns)
    if probes == 1:
        return scores.argmax(1)[:, None]
    probes = min(probes, scores.shape[1])
    return np.argpartition(-scores, probes - 1, axis=1)[:, :probes]


def usable(vector: Column) -> Column:
    """Whether all components are finite numbers and one is not zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _hashed(vectors: DataFrame, search: Search, role: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = 1024 if search.turns == 1 else 128
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                x = _matrix(part.column(1)).astype(np.float64)
                for table in range(search.tables):
                    found = buckets(x, table, search.probes, search.turns)
                    rows = pa.array(np.repeat(np.arange(len(x)), found.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found.ravel() + (table << 48)), part.column(0).take(rows), part.column(1).take(rows)],
                        names=["bucket", "id", "vector"])

    return vectors.mapInArrow(run, "bucket long, id long, vector array<double>").withColumn("role", F.lit(role))


def _best(query_ids: np.ndarray, ids: np.ndarray, queries: np.ndarray, vectors: np.ndarray, k: int) -> tuple:
    """Each query's ``k`` best of ``vectors``, scored alike for equal vectors: query ids, places in ``vectors`` and scores."""
    scores = queries @ vectors.T
    scores[query_ids[:, None] == ids[None, :]] = -np.inf
    if len(ids) > k:
        least = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
        near = scores >= (least - 1e-9 * (1 + np.abs(least)))[:, None]
    else:
        near = np.ones(scores.shape, bool)
    q, v = np.nonzero(near & (scores > -np.inf))
    exact = (queries[q] * vectors[v]).sum(1)
    order = np.lexsort((ids[v], -exact, q))
    q, v, exact = q[order], v[order], exact[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    return query_ids[q[place < k]], v[place < k], exact[place < k]


def _true_neighbours(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> list:
    """The ``k`` nearest of all vectors for a few queries: rows of query_id and vector."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best_ids, best, found = np.zeros(0, np.int64), np.zeros((0, queries.shape[1])), None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                best_ids = np.concatenate([best_ids, part.column(0).to_numpy()])
                best = np.concatenate([best, _matrix(part.column(1))])
                asked, places, scores = _best(ids, best_ids, queries, best, k)
                kept, places = np.unique(places, return_inverse=True)
                best_ids, best, found = best_ids[kept], best[kept], (asked, places, scores)
        if found:
            asked, places, scores = found
            yield pa.RecordBatch.from_arrays([pa.array(asked), pa.array(best_ids[places]), pa.array(scores), pa.array(list(best[places]), pa.list_(pa.float64()))],
                                             names=["query_id", "vec_id", "score", "vector"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (vectors.mapInArrow(scan, FOUND + ", vector array<double>").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "vector").collect())


def fitting_search(vectors: DataFrame, queries: DataFrame, k: int, n: int, recall: float = RECALL, sample: int = SAMPLE) -> Search:
    """The cheapest search that finds the share ``recall`` of the true neighbours of ``sample`` queries.

    ``n`` is the number of vectors. If no search finds so many, all buckets are searched.
    """
    some = queries.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(sample).collect()
    if not some or not n:
        return ALL_VECTORS
    ids, x = np.array([r["id"] for r in some]), np.array([r["vector"] for r in some])
    near = _true_neighbours(vectors, ids, x, k)
    if not near:
        return ALL_VECTORS
    place = {i: at for at, i in enumerate(ids.tolist())}
    owner, y = np.array([place[r["query_id"]] for r in near]), np.array([r["vector"] for r in near])
    axes = 2 * turned(x[:1], 0).shape[1]
    per_query = n / queries.count()

    def cost(s: Search) -> float:
        return s.tables * (s.probes * (n / axes ** s.turns + COPY_COST) + per_query * COPY_COST)

    ranks: dict[tuple[int, int], np.ndarray] = {}

    def rank(table: int, turns: int) -> np.ndarray:
        """How many buckets the query of each neighbour would probe before the neighbour's."""
        if (table, turns) not in ranks:
            asked = axis_scores(x, table, turns)
            theirs = np.concatenate([buckets(y[at:at + 128], table, 1, turns)[:, 0] for at in range(0, len(y), 128)])
            ordered = np.sort(asked, axis=1)
            ranks[table, turns] = np.array([ordered.shape[1] - np.searchsorted(ordered[o], asked[o, b], "right") for o, b in zip(owner, theirs, strict=True)])
        return ranks[table, turns]

    # Keys of two turns pay once their buckets hold vectors to compare.
    for s in sorted((s for s in SEARCHES if s.probes <= axes and n >= axes ** s.turns), key=cost):
        if (np.min([rank(t, s.turns) for t in range(s.tables)], axis=0) < s.probes).mean() >= recall:
            return s
    return ALL_VECTORS


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, search: Search | None = None,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest vectors found for each query.

    Both inputs have the columns vec_id and embedding. A vector is no neighbour
    of the query with its own id. Without a ``search``, one is fitted to the data.
    """
    def clean(df: DataFrame) -> DataFrame:
        df = df.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"))
        return df.where(usable(F.col("vector")))

    vectors, queries = clean(vectors), clean(queries)
    width = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    wanted = F.size("vector") == (width["n"] if width else 0)
    vectors, queries = vectors.where(wanted), queries.where(wanted)
    search = search or fitting_search(vectors, queries, k, width["count"] if width else 0)
    found = cut(_found(vectors, queries, k, search, block_rows))
    enough = found.groupBy(F.col("query_id").alias("id")).agg(F.count("*").alias("n")).where(F.col("n") >= k)
    short = cut(queries.join(enough, "id", "left_anti"))
    if search != ALL_VECTORS and not short.isEmpty():
        found = found.union(_found(vectors, short, k, ALL_VECTORS, block_rows)).distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def _found(vectors: DataFrame, queries: DataFrame, k: int, search: Search, block_rows: int) -> DataFrame:
    """query_id, vec_id and score of at least the ``k`` best vectors in the buckets that each query probes."""
    stored = _hashed(vectors, search._replace(probes=1), 1)
    asked = _hashed(queries, search, 0)
    # Large buckets are dealt into blocks; the few bucket counts say into how many.
    def dealt(rows: DataFrame, into: str, sizes: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(sizes.select(F.col("bucket").alias("of"), "vector_blocks", "query_blocks")),
                         F.col("bucket") == F.col("of")).withColumn("part", F.pmod(F.xxhash64("id"), F.col(into)))

    stored, asked = cut(stored), cut(asked)
    counts = stored.union(asked).groupBy("bucket").agg(F.sum("role").alias("v"), F.sum(1 - F.col("role")).alias("q"))
    sizes = cut(counts.where("v > 0 and q > 0").select("bucket", F.ceil(F.col("v") / block_rows).alias("vector_blocks"),
                                                       F.ceil(F.col("q") / block_rows).alias("query_blocks")))
    across = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    key = F.xxhash64("bucket", "v_part", "q_part")
    met = (dealt(stored, "vector_blocks", sizes).withColumn("v_part", F.col("part")).withColumn("q_part", across("query_blocks"))
           .unionByName(dealt(asked, "query_blocks", sizes).withColumn("q_part", F.col("part")).withColumn("v_part", across("vector_blocks"))))

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in groups(batches):
            asking = table["role"].to_numpy() == 0
            if asking.all() or not asking.any():
                continue
            ids, x = table["id"].to_numpy(), _matrix(table["vector"])
            for at in range(0, int(asking.sum()), 512):
                some = np.flatnonzero(asking)[at:at + 512]
                query_ids, places, scores = _best(ids[some], ids[~asking], x[some], x[~asking], k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(ids[~asking][places]), pa.array(scores)], names=["query_id", "vec_id", "score"])

    return (met.select(key.alias("key"), "role", "id", "vector").repartition("key").sortWithinPartitions("key")
            .mapInArrow(ranked, FOUND).distinct())
