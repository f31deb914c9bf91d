"""Mixing sources to target weights by weighted random sampling without replacement.

Sizes are words. Every source gets a share of the word budget by its weight, at
most ``MAX_EPOCHS`` times its own size; what it can't use is shared again. A
source first gives complete epochs. The rest of its target is filled by
Efraimidis-Spirakis sampling: each document draws an exponential key divided by
its quality weight, and documents are taken in key order until the words reach
the target. The last one gives only the words still missing.

The order within a source is not sorted in one task: keys fall into cells, the
cells' sums are accumulated, and only rows of the same cell are sorted together.

Defined cases: a null text has size 0 and gives 0 words; null sources form one
source, the last; a null doc_id draws its key from its text; equal rows are
taken one after the other; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachlens.llm.texts import WORD_PATTERN, checkpointed, read_corpus

WEIGHTS = (5, 2, 1)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2
CELLS = 4096
SEED = 17


def source_targets(sources: DataFrame) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources are ordered by how soon their limit is reached. Up to the first one
    that stays below its limit, all get their limit; the others share the rest
    of the budget by weight.
    """
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("ratio", "rank")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = by_limit.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * float(MAX_EPOCHS)
    level = ((F.sum("source_size").over(everything) * BUDGET_SHARE - F.coalesce(F.sum(limit).over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    return (sources.withColumn("rank", F.row_number().over(by_name) - 1)
            .withColumn("weight", F.element_at(weights, (F.col("rank") % len(WEIGHTS) + 1).cast("int")))
            .withColumn("ratio", limit / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("ratio"), F.struct("ratio", "rank", "level")))
                        .over(everything)["level"])
            .withColumn("target", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)))
            .select("source", "source_size", "target"))


def letter_quality(text: Column) -> Column:
    """A quality weight of 1 to 3: higher the fewer symbols and digits the text has."""
    odd = F.regexp_count(text, F.lit(r"[#*$%&|<>0-9!]"))
    return F.lit(3.0) - F.least(F.lit(2.0), F.lit(20.0) * F.coalesce(odd / F.greatest(F.length(text), F.lit(1)), F.lit(0.0)))


def mix(docs: DataFrame, quality: Column | None = None) -> DataFrame:
    """doc_id, source, size, source_size, target and taken (words taken, repeats counted) of every document.

    text_key is the hash of its doc_id and text.
    """
    text = docs["text"]
    draw = F.coalesce(F.xxhash64(docs["doc_id"].cast("string"), F.lit(SEED)), F.lit(0))
    draw = F.when(docs["doc_id"].isNull(), F.xxhash64(text, F.lit(SEED))).otherwise(draw)
    uniform = (F.shiftrightunsigned(draw, 11) + 0.5) / float(2**53)
    sized = checkpointed(docs.select(
        docs["doc_id"], docs["source"], F.xxhash64(docs["doc_id"], text).alias("text_key"),
        F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
        (-F.log(uniform) / (letter_quality(text) if quality is None else quality)).alias("key")))
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))

    celled = sized.withColumn("cell", F.floor((1 - F.exp(-F.col("key"))) * CELLS))
    earlier = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (celled.groupBy("source", "cell").agg(F.sum("size").alias("cell_size"))
             .withColumn("offset", F.coalesce(F.sum("cell_size").over(earlier), F.lit(0)))
             .select("source", "cell", "offset"))
    cells = (cells.alias("c").join(targets.alias("t"), F.col("c.source").eqNullSafe(F.col("t.source")))
             .select(F.col("c.source").alias("_source"), F.col("c.cell").alias("_cell"), "offset", "source_size", "target"))
    within = Window.partitionBy("source", "cell").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0))
    left = F.round(F.col("target")).cast("long") - epochs * F.col("source_size") - F.col("before")
    return (celled.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(cells, F.col("source").eqNullSafe(F.col("_source")) & (F.col("cell") == F.col("_cell")))
            .withColumn("before", F.col("offset") + F.col("inner"))
            .withColumn("taken", epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), left)))
            .select("doc_id", "text_key", "source", "size", "source_size", "target", F.col("taken").cast("long").alias("taken")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them. A document of which half or more is taken counts as whole."""
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    wanted = (mix(docs).where("taken > 0").withColumn("copies", copies).groupBy("text_key")
              .agg(F.sum("copies").cast("int").alias("copies")).where("copies > 0"))
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(docs["doc_id"], docs["text"]).alias("text_key"))
    return (rows.join(wanted, "text_key").dropDuplicates(["text_key"])
            .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix over the whole documents table."""
    return mix(read_corpus(spark, data_dir)).drop("text_key")
