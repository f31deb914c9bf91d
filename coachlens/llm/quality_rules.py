"""Repetition rules: how much of a text lies inside repeated word n-grams and repeated lines.

For every whole text, rolling hashes over its words find the n-grams of several
lengths that occur again in the same text. A text fails when the characters in
later occurrences, the characters in repeated lines or the symbols exceed their
share. The shares are the widely published ones for web corpora.

Defined cases: a null or empty text has no words and fails the base rule
(under 20 words); equal rows give equal results, one each; an empty table gives
an empty result; columns other than doc_id and text are not read.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructType

from coachlens.llm.texts import WORD, RollingHash, covered, map_texts, read_corpus, word_codes

#: Largest share of characters inside later occurrences of repeated n-grams, by n.
NGRAM_SHARES = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_SHARE = 0.20
SYMBOLS_PER_WORD = 0.10
REPEAT_WINDOW = 8
SYMBOLS = re.compile(r"[#*$%&|<>]")

RESULT = (StructType().add("n_words", LongType()).add("word_chars", LongType()).add("n_symbols", LongType())
          .add("n_dup_lines", LongType()).add("n_repeat_words", LongType()).add("base_failed", BooleanType())
          .add("kept", BooleanType()).add("ngram_share", DoubleType()).add("line_share", DoubleType()))


def repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which windows occur twice or more, and which of them are not the first of their kind."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    every, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    later[order[1:][same]] = True
    every[order[1:][same]] = True
    every[order[:-1][same]] = True
    return every, later


def measure(text: str) -> tuple:
    """The columns of ``RESULT`` for one text."""
    words = WORD.findall(text)
    n = len(words)
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=n)
    chars = int(sizes.sum())
    symbols = len(SYMBOLS.findall(text))

    seen: set[str] = set()
    dup_lines = dup_line_chars = 0
    for line in text.split("\n"):
        if WORD.search(line):
            if line in seen:
                dup_lines += 1
                dup_line_chars += len(line)
            seen.add(line)
    line_share = dup_line_chars / max(len(text), 1)

    rolling = RollingHash(word_codes(words))
    repeat_words, excess, worst = 0, False, 0.0
    for length, most in NGRAM_SHARES.items():
        every, later = repeats(rolling.windows(length))
        if length == REPEAT_WINDOW:
            repeat_words = int(covered(every, length, n).sum())
        if later.any():
            share = int(sizes[covered(later, length, n)].sum()) / chars
            worst, excess = max(worst, share), excess or share > most
    failed = n < 20 or 100 * repeat_words > 30 * n
    kept = not (failed or excess or line_share > LINE_SHARE or symbols > SYMBOLS_PER_WORD * n)
    return n, chars, symbols, dup_lines, repeat_words, failed, kept, worst, line_share


def repetition_rules(docs: DataFrame) -> DataFrame:
    """doc_id and the measured columns of every document."""
    return map_texts(docs, ["doc_id"], RESULT, measure)


def document_repetition_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repetition rules over the whole documents table."""
    return repetition_rules(read_corpus(spark, data_dir))
