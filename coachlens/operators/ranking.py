"""Top-k helpers with deterministic ties.

``top_k`` keeps the first k rows of a total order. Spark plans
``orderBy(...).limit(k)`` as TakeOrderedAndProject: every task keeps its own
k best rows and only those reach the final merge, so no full sort of the
input happens. The rank column is added over the k rows left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: list[Column], k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` (which must end in a unique key), ranked 1..k."""
    head = df.orderBy(*order).limit(k)
    if rank is None:
        return head
    ranked = head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(rank, *[c for c in head.columns])


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` within each group, ranked 1..k.

    A row_number filter over a partitioned window lets Spark insert a
    per-task group limit before the shuffle, so each task ships at most k
    rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).where(F.col(rank) <= k)


def share(counts: DataFrame, count_col: str, out: str = "percentage") -> DataFrame:
    """Each row's count as a percent of the column total, for a small grouped result."""
    total = F.sum(count_col).over(Window.partitionBy())
    return counts.withColumn(out, F.col(count_col).cast("double") / total * F.lit(100.0))
