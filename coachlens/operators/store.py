"""Loading and merging into the review table.

``load_review_store`` appends clean rows whose review_id the table lacks, so
a repeated load adds nothing. ``upsert_review_store`` merges by review content
so a doubled load ends with one row per review. Every write goes to a folder
of its own, which only counts once it is complete, so it shows whole or not at all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlens.operators.checkpoint import complete_folders, read_folders, replace_table
from coachlens.schema import REVIEW_STORE, STORE_COLUMNS

# Column lengths of the loaded table (characters).
TEXT_LIMITS = {"Route": 255, "Bus_Name": 255, "Bus_Type": 255, "Name_of_passenger": 255, "Sentiment_Label": 50}

MATCH_KEY = ["operator", "Route", "Bus_Name", "Name_of_passenger", "Date_of_Review", "Review_Text"]


def to_store_types(rows: DataFrame, cut: bool = True) -> DataFrame:
    """Project rows to the table's column order, types and, if ``cut``, text lengths."""
    out = []
    for f in REVIEW_STORE.fields:
        c = F.col(f.name)
        if cut and f.name in TEXT_LIMITS:
            c = F.substring(c, 1, TEXT_LIMITS[f.name])
        elif f.name == "Sentiment_Score":
            c = F.round(c.cast("double"), 4)
        out.append(c.cast(f.dataType).alias(f.name))
    return rows.select(*out)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The rows of every complete batch at ``path``; a table that does not exist yet has none."""
    return read_folders(spark, complete_folders(spark, path), REVIEW_STORE)


def load_review_store(spark: SparkSession, clean: DataFrame, path: str, batch_rows: int | None = None) -> DataFrame:
    """Append the clean rows whose review_id is not in the table yet; return the table.

    The table is created by the first append. With ``batch_rows`` the new rows
    are appended in review_id ranges of that size, else all at once. Each batch
    has a folder of its own, which counts once its write is complete: a load
    stopped half-way leaves whole batches, and a rerun skips them.
    """
    fresh = to_store_types(clean).join(read_store(spark, path).select("review_id"), "review_id", "left_anti")
    batches = [fresh]
    if batch_rows is not None:
        low, high = fresh.agg(F.min("review_id"), F.max("review_id")).first()
        starts = range(low, high + 1, batch_rows) if low is not None else []
        batches = [fresh.where((F.col("review_id") >= start) & (F.col("review_id") < start + batch_rows)) for start in starts]
    for batch in batches:
        batch.write.parquet(f"{path}/{uuid.uuid4().hex}")
    return read_store(spark, path)


def merge_by_content(target: DataFrame, source: DataFrame) -> DataFrame:
    """One row per match key found in the table or the source.

    Keys in the source take the source row's columns; keys only in the table
    keep their row with the smallest review_id. The id is the smallest table
    id of the key, or, for keys only in the source, the largest table id plus
    the source row's own id (distinct, since source ids are distinct).
    Nulls in the key compare equal, and texts are compared and kept uncut. Each side is reduced to one row per key
    before the join, with partial aggregation inside each task.
    """
    source = to_store_types(source, cut=False)
    others = [c for c in STORE_COLUMNS if c not in MATCH_KEY]

    def one_per_key(df: DataFrame, prefix: str) -> DataFrame:
        best = F.min_by(F.struct(*others), F.col("review_id"))
        g = df.groupBy(*MATCH_KEY).agg(best.alias("row"))
        return g.select(*[F.col(k).alias(f"{prefix}{k}") for k in MATCH_KEY],
                        *[F.col(f"row.{c}").alias(f"{prefix}{c}") for c in others])

    t, s = one_per_key(target, "t_"), one_per_key(source, "s_")
    cond = None
    for k in MATCH_KEY:
        e = F.col(f"t_{k}").eqNullSafe(F.col(f"s_{k}"))
        cond = e if cond is None else cond & e
    joined = t.join(s, cond, "full_outer")
    in_source = F.col("s_review_id").isNotNull()
    top_id = F.coalesce(target.agg(F.max("review_id")).scalar(), F.lit(0))
    cols = []
    for c in STORE_COLUMNS:
        if c == "review_id":
            cols.append(F.coalesce(F.col("t_review_id"), top_id + F.col("s_review_id")).cast("bigint").alias(c))
        else:
            cols.append(F.when(in_source, F.col(f"s_{c}")).otherwise(F.col(f"t_{c}")).alias(c))
    return joined.select(*cols)


def upsert_review_store(spark: SparkSession, target: DataFrame, source: DataFrame, path: str) -> DataFrame:
    """Merge ``source`` into the table at ``path``, which begins as ``target``, and return it as read back.

    A merge that was cut off has no effect, and merging the same source again
    changes no row.
    """
    versions = complete_folders(spark, path)
    if versions:
        target = read_folders(spark, versions[-1:], REVIEW_STORE)
    return replace_table(spark, merge_by_content(target, source), path)
