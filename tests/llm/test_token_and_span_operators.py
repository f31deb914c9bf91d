"""Token counts, fill-in-the-middle texts and periodic runs against plain versions, on small texts made up for the tests."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from coachlens.llm import fill_in_middle, periodic_runs, token_counts

SCHEMA = "doc_id long, text string, n long, form string, runs string, output string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD_TEXTS = ["", " ", "  Hello   world \n", "a\x00b​<s></s>", "x" * 5000, "." * 700, "日本語のテキスト and العربية", "▁ ▁▁a", "<unk>\t<0x0A>",
             "if (a == b) {\n        return getValue();\n    }", "😀😀 é é ﬁ �", "1234567 890", "<P>one", "<<S>x"]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    texts = [*ODD_TEXTS, None, "lone", "do it " * 30, "a b c " * 9 + "a b d", "w w w w w w", "w w w w w", " ".join(rng.choice("ab") for _ in range(3_000)),
             " ".join(f"w{rng.randrange(3_000)}" for _ in range(9_000)), "Straße über den Fluß, naïve café. " * 400]
    out = [(i, t, 1, "clash", "clash", "clash") for i, t in enumerate(texts)]
    return [*out, out[2], (None, "one two", None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def counter():
    with open(MODEL, "rb") as file:
        return token_counts.TokenCounter(file.read())


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def multiset(result):
    return collections.Counter(tuple(r) for r in result.collect())


def test_token_counts_are_the_librarys(docs, rows, library):
    expected = ((r[0], len((r[1] or "").encode()), n := len(library.encode(r[1] or "")), n > 4096) for r in rows)
    assert multiset(token_counts.count_tokens(docs, MODEL)) == collections.Counter(expected)


@settings(max_examples=400, deadline=None)
@given(text=st.one_of(st.text(max_size=60), st.text(alphabet="aeilnorst ▁\n<>0x.", max_size=80)))
def test_any_text_has_the_librarys_token_count(counter, library, text):
    assert counter.count(text) == len(library.encode(text))


def test_middles_move_and_texts_are_restored(docs, rows):
    def brute(doc_id, text):
        text = text or ""
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            return doc_id, len(units), "plain", None, None, text, text
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        spm = h[3] % 100 < 20
        output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
        return doc_id, len(units), "spm" if spm else "psm", len(prefix), len(middle), output, text
    made = fill_in_middle.fill_in_middle(docs)
    got = multiset(made.withColumn("text", fill_in_middle.restored(F.col("output"), F.col("form"))))
    assert got == collections.Counter(brute(r[0], r[1]) for r in rows)
    assert {r[2] for r in got} == {"plain", "psm", "spm"}


@settings(max_examples=200, deadline=None)
@given(text=st.text(alphabet="ab é日.", max_size=60), block=st.integers(1, 9))
def test_every_cut_lies_between_units(text, block):
    units, data = re.findall(r"[A-Za-z]+|[^A-Za-z]", text), np.frombuffer(text.encode(), np.uint8)
    whole = fill_in_middle.BLOCK
    try:
        fill_in_middle.BLOCK = block
        tree = fill_in_middle.UnitTree(data)
        cuts = [tree.cut(k) for k in range(tree.units + 1)]
    finally:
        fill_in_middle.BLOCK = whole
    assert cuts == [(len("".join(units[:k]).encode()), len("".join(units[:k]))) for k in range(len(units) + 1)]


def plain_runs(words):
    """Every run by trying each period: the stretches in which words one period apart agree."""
    n, best = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                best.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((s, length, q) for (s, length), q in best.items())


@settings(max_examples=300, deadline=None)
@given(parts=st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=9), st.integers(1, 9)), max_size=6))
def test_runs_are_those_of_all_periods(parts):
    codes = np.array([c for part, times in parts for c in part * times], np.int64)
    assert periodic_runs.periodic_stretches(codes).tolist() == [list(r) for r in plain_runs(codes.tolist())]


@pytest.mark.parametrize("together", [1, periodic_runs.WORDS_TOGETHER])
def test_runs_and_collapsed_texts(docs, rows, together, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_TOGETHER", together)

    def brute(doc_id, text):
        words = WORD.findall(text or "")
        # Random words have no periods; trying them all would only take long.
        runs = [] if len(set(words)) > 1_000 else plain_runs(words)
        gone = {i for s, length, q in runs for i in range(s + q, s + length)}
        s, length, q = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None, None, None))
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        return (doc_id, len(runs), s, length, q, length and 1000 * length // q, digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)),
                digest(" ".join(w for i, w in enumerate(words) if i not in gone)))
    assert multiset(periodic_runs.run_digests(docs)) == collections.Counter(brute(r[0], r[1]) for r in rows)


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (token_counts.count_tokens(none, MODEL), fill_in_middle.fill_in_middle(none), periodic_runs.run_digests(none)):
        assert result.count() == 0
