"""Mix sources to target weights by systematic sampling of whole documents.

A source's target divided by its size is the expected number of copies of
each of its documents. The expected copies are summed up along the documents
of the source, one random offset is added, and a document is taken once for every
integer that its step of the sum crosses. Documents are lined up by size, so
the words taken stay within about one document of the target; of a few offsets
drawn from the seed, each source uses the one that comes nearest.

The sum is never computed in one task: documents are counted per source, size
band and slice of a hash of the id; the sums over those few counts give each
group its start, and only a document's place inside its small group is ranked.

Defined results: a null or empty text has size 0 and adds no words; a null
source is a source of its own and comes last; repeated rows count as
documents of their own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.documents import with_ids
from shoplake.llm.quality_rules import split_words
from shoplake.llm.storage import cut

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
GROUP_ROWS = 10_000
OFFSETS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.size(split_words(text)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source; ``sizes`` has one row per source.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the total size. A target stops at ``most_copies`` times its source, and the
    excess goes to the others by weight. Sources fill up in order of limit per
    weight, so running sums over the sorted sources find the full ones.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    w = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_copies))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    w = (w.withColumn("total", F.sum("source_size").over(everything).cast("double"))
         .withColumn("weights", F.sum("weight").over(everything))
         .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(before), zero))
                     / (F.col("weights") - F.coalesce(F.sum("weight").over(before), zero)))
         .withColumn("full", F.col("most") <= F.col("weight") * F.col("level")))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(everything)
    sharing = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * left / sharing)
    return w.select("source", "source_size", target.alias("target"))


def sample_mix(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source", weights=WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Copies and words that the mix takes of each document.

    Returns doc_id, size, source_size, target, copies, taken. The same input and
    seed give the same mix.
    """
    place = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = cut(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                            word_count(F.col(text_col)).alias("size")).withColumn("place", place))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    slices = 1 << max(0, (sized.count() // GROUP_ROWS).bit_length())
    group = ["source", "band", "slice"]
    placed = sized.select("*", F.floor(8 * F.log2(F.col("size") + 1.0)).cast("int").alias("band"),
                          F.pmod("place", F.lit(slices)).cast("int").alias("slice"))
    counts = placed.groupBy(*group).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("source").orderBy("band", "slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (counts.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(source_targets(sources.drop("n"), weights, most_copies)
                    .withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .select(*[F.col(c).alias(f"g_{c}") for c in group], "start", "source_size", "target"))
    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy("place", "doc_id")))
    joined = cut(ranked.join(starts, (F.col("band") == F.col("g_band")) & (F.col("slice") == F.col("g_slice"))
                             & F.col("source").eqNullSafe(F.col("g_source")))
                 .select("doc_id", "source", "size", "source_size", "target", (F.col("start") + F.col("rank")).alias("upto")))

    def copies(offset: Column) -> Column:
        each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        return (F.floor(offset + each * F.col("upto")) - F.floor(offset + each * (F.col("upto") - 1))).cast("long")

    drawn = [F.lit(((seed * 40503 + k * 4096 + 2531) % 65536 + 0.5) / 65536) for k in range(OFFSETS)]
    misses = [F.abs(F.sum(copies(o) * F.col("size")) - F.first("target")) for o in drawn]
    tries = F.array(*[F.struct(miss.alias("miss"), o.alias("offset")) for miss, o in zip(misses, drawn, strict=True)])
    best = joined.groupBy("source").agg(F.array_min(tries).alias("best")).select(F.col("source").alias("of"), "best.offset")
    taken = joined.join(best, F.col("source").eqNullSafe(F.col("of"))).withColumn("copies", copies(F.col("offset")))
    return taken.select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken.

    Documents without an id get one made from their content.
    """
    docs = with_ids(docs)
    taken = sample_mix(docs, seed).where("copies > 0").select(F.col("doc_id").alias("taken_id"), "copies")
    taken = taken.groupBy("taken_id").agg(F.max("copies").alias("copies"))
    names = [F.col(f"d.`{c}`") for c in docs.columns]
    return (docs.alias("d").join(taken.alias("t"), F.col("d.doc_id") == F.col("t.taken_id"))
            .select(*names, F.explode(F.sequence(F.lit(1), F.col("t.copies").cast("int"))).alias("__copy"))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
