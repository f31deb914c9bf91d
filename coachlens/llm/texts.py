"""What the corpus operators share: reading tables, words, hashing and per-document tasks."""

from __future__ import annotations

import gc
import re
import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coachlens.session import new_work_path, shared_dir, table_path

#: A word is a run of characters other than ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD = re.compile(WORD_PATTERN)


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows written to the cluster's shared checkpoint folder, so lost executors cost no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def release_finished(spark: SparkSession) -> None:
    """Frees the disks of steps whose results are checkpointed.

    Spark deletes shuffle files once the driver has collected the plans that
    made them as garbage, which may otherwise come late in a long job.
    """
    gc.collect()
    # Python's released references reach Java within a second.
    time.sleep(1.2)
    spark.sparkContext._jvm.System.gc()


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows as a Parquet table in the shared folder: columns can then be read one by one."""
    path = new_work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix64(x: np.ndarray | int) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the splitmix64 finaliser)."""
    x = np.asarray(x, dtype=np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_codes(words: list) -> np.ndarray:
    """Exact integer codes of the words of one text, in order of first appearance."""
    seen: dict = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), dtype=np.int64, count=len(words))


class RollingHash:
    """64-bit polynomial hashes of all windows of a sequence, for any window length, from one prefix sum."""

    BASE = 0xD6E8FEB86659FD93
    INVERSE = pow(BASE, -1, 2**64)

    def __init__(self, values: np.ndarray):
        n = len(values)
        powers = np.full(n + 1, self.INVERSE, dtype=np.uint64)
        powers[0] = 1
        self.down = np.multiply.accumulate(powers)[:n]
        powers[1:] = self.BASE
        self.up = np.multiply.accumulate(powers)[:n]
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(mix64(values) * self.down, out=self.sums[1:])

    def windows(self, length: int) -> np.ndarray:
        """The hash of each window of ``length`` values; empty if the sequence is shorter."""
        count = max(0, len(self.sums) - length)
        return (self.sums[length:] - self.sums[:count]) * self.up[:count]


def covered(starts: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in a window of ``length`` that begins where ``starts`` is true."""
    steps = np.zeros(n + 1, dtype=np.int64)
    at = np.flatnonzero(starts)
    steps[at] += 1
    np.subtract.at(steps, np.minimum(at + length, n), 1)
    return np.cumsum(steps[:n]) > 0


def map_texts(docs: DataFrame, keep: list[str], new: StructType, fn: Callable[[str], tuple]) -> DataFrame:
    """One row per document: the columns ``keep`` unchanged, then what ``fn`` returns for its whole text.

    A null text counts as empty. Rows stay in their tasks; nothing is shuffled.
    """
    schema = StructType([docs.schema[c] for c in keep] + new.fields)
    types = to_arrow_schema(new).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [fn(text.as_py() or "") for text in batch.column(len(keep))]
            columns = zip(*rows) if rows else [[] for _ in types]
            made = [pa.array(list(values), type=kind) for values, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(len(keep))] + made, names=schema.names)

    return docs.select(*[docs[c] for c in keep], docs["text"].alias("_text")).mapInArrow(run, schema)
