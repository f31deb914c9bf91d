"""Fill-in-the-middle training texts: a text is cut twice and its middle goes to the end.

Cuts fall between units: whole runs of ASCII letters, or single other
characters. The text stays as UTF-8 bytes, in fixed blocks. A Fenwick tree over
the blocks holds how many units begin and how many code points lie in each, so
a cut is found by walking down the tree to its block and looking only there.

Where a text is cut and in which form it is written follows from a hash of
doc_id alone, so reruns agree.

Defined cases: a null or empty text and one that holds a marker stay as they
are (form plain); a null doc_id draws like an empty one; equal rows give equal
results, one each; an empty table gives an empty result; columns other than
doc_id and text are not read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachlens.llm.texts import read_corpus

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Percentages of the texts that are rearranged, and of those whose suffix comes first.
REARRANGED, SUFFIX_FIRST = 90, 20
BLOCK = 4096


class UnitTree:
    """Where each unit of a text begins, by counts in blocks of its bytes."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        letter = ((data | np.uint8(32)) - np.uint8(97)) < 26
        self.points = (data & np.uint8(0xC0)) != 0x80
        self.begins = self.points.copy()
        self.begins[1:] &= ~(letter[1:] & letter[:-1])
        blocks = np.arange(0, self.size, BLOCK)
        ends = np.arange(1, len(blocks) + 1)
        self.units, (self.unit_tree, self.point_tree) = 0, (np.zeros((2, 1), np.int64))
        if self.size:
            sums = np.cumsum([[0, *np.add.reduceat(flags, blocks, dtype=np.int64)] for flags in (self.begins, self.points)], axis=1)
            self.units = int(sums[0, -1])
            # Node i covers as many blocks up to block i as the lowest set bit of i says.
            self.unit_tree, self.point_tree = np.insert(sums[:, ends] - sums[:, ends - (ends & -ends)], 0, 0, axis=1)

    def cut(self, units: int) -> tuple[int, int]:
        """How many bytes and code points the first ``units`` units take."""
        block, points, step = 0, 0, 1 << len(self.unit_tree).bit_length()
        while step := step >> 1:
            node = block + step
            if node < len(self.unit_tree) and self.unit_tree[node] <= units:
                block, units, points = node, units - self.unit_tree[node], points + self.point_tree[node]
        start = block * BLOCK
        if start >= self.size:
            return self.size, int(points)
        at = int(np.flatnonzero(self.begins[start : start + BLOCK])[units])
        return start + at, int(points + np.count_nonzero(self.points[start : start + at]))


def rearrange(data: bytes, draws: list[int]) -> tuple[int, str, int | None, int | None, bytes]:
    """n_units, form, prefix_chars, middle_chars and output of one text, given four random numbers."""
    tree = UnitTree(np.frombuffer(data, np.uint8))
    if not data or any(marker in data for marker in (PREFIX, SUFFIX, MIDDLE)) or draws[2] % 100 >= REARRANGED:
        return tree.units, "plain", None, None, data
    (first, before), (second, within) = map(tree.cut, sorted(draw % (tree.units + 1) for draw in draws[:2]))
    prefix, middle, suffix = data[:first], data[first:second], data[second:]
    if draws[3] % 100 < SUFFIX_FIRST:
        form, output = "spm", [SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle]
    else:
        form, output = "psm", [PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle]
    return tree.units, form, before, within - before, b"".join(output)


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """doc_id, n (units), form (plain, psm or spm), prefix_chars, middle_chars and output of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for digest, text in zip(batch.column(1).to_pylist(), batch.column(2)):
                draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
                rows.append(rearrange((text.as_py() or "").encode(), draws))
            columns = zip(*rows) if rows else [[]] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                                             names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    doc_id = docs["doc_id"]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    return docs.select(doc_id, digest.alias("digest"), docs["text"]).mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(output, "<[PSM]>")
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's cuts, and the SHA-256 of its rearranged and of its restored text."""
    made = fill_in_middle(read_corpus(spark, data_dir))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
