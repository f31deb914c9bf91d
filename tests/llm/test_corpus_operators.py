"""The corpus operators against plain brute-force versions, on small texts made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from coachlens.llm import (benchmark_leaks, components, language_model, license_scan, line_chunks, mixing, near_duplicates, quality_rules,
                           repeated_spans, sharding, weak_labels)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    rng.shuffle(vocabulary)
    return " ".join(rng.choice(vocabulary) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base, passage = prose(1, 300), prose(2, 70)
    texts = [base, base, base.replace(base.split()[50], "changed", 1), prose(3, 200) + "\n" + passage + "\n" + prose(4, 90),
             passage + " tail", None, "", "one", "é NBSP\x1cword \U0001f600 x", "a b c d e f g h " * 30, "x" * 5000,
             "Released under the MIT License. mit  license", "GNU General Public License\nApache\nLicense",
             "line one\nline two\nline three\nline four\nline five\nline six\nline seven", prose(5, 9000)]
    out = [(i, t, "en", f"s{i % 3}" if i % 4 else None, 0, "clash") for i, t in enumerate(texts)]
    return [*out, out[0], (None, base + " more", None, None, None, None), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def by_text(docs, result, *columns):
    """Result rows as a multiset of (doc_id, columns)."""
    return collections.Counter(tuple(r) for r in result.select("doc_id", *columns).collect())


def test_repetition_counts(docs, rows):
    def brute(text):
        text = text or ""
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        inside = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
                len(words) < 20 or 100 * len(inside) > 30 * len(words))
    got = by_text(docs, quality_rules.repetition_rules(docs), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert got == collections.Counter((r[0], *brute(r[1])) for r in rows)


def test_repetition_verdict_and_shares(docs, rows):
    limits = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

    def brute(text):
        text = text or ""
        words, lines = WORD.findall(text), text.split("\n")
        n, shares = len(words), {}
        for size in limits:
            seen, later = set(), set()
            for i in range(n - size + 1):
                window = tuple(words[i : i + size])
                later |= set(range(i, i + size)) if window in seen else set()
                seen.add(window)
            shares[size] = sum(len(words[i]) for i in later) / max(1, sum(map(len, words)))
        repeated = sum(len(x) for i, x in enumerate(lines) if WORD.search(x) and x in lines[:i]) / max(1, len(text))
        windows = collections.Counter(tuple(words[i : i + 8]) for i in range(n - 7))
        inside = {j for i in range(n - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        kept = (n >= 20 and 100 * len(inside) <= 30 * n and all(shares[s] <= limits[s] for s in limits) and repeated <= 0.2
                and len(re.findall(r"[#*$%&|<>]", text)) <= 0.1 * n)
        return kept, round(max(shares.values()), 9), round(repeated, 9)
    # Made-up texts near the limits: some repeated phrases, repeated lines, and symbols.
    more = [(200 + k, prose(60 + k, 100) + (" " + prose(90, 7 + k)) * 2) for k in range(8)]
    more += [(300 + k, "\n".join([prose(70 + k, 60), *["the same line again"] * k])) for k in range(1, 7)] + [(400, prose(80, 50) + " #" * 6), (401, prose(80, 50) + " #" * 5)]
    every = docs.select("doc_id", "text").unionByName(docs.sparkSession.createDataFrame(more, "doc_id long, text string"))
    result = quality_rules.repetition_rules(every)
    got = by_text(docs, result.select("doc_id", "kept", F.round("ngram_share", 9).alias("a"), F.round("line_share", 9).alias("b")), "kept", "a", "b")
    assert got == collections.Counter((r[0], *brute(r[1])) for r in [*rows, *more]) and {r[1] for r in got if r[0] and r[0] >= 200} == {True, False}


def test_shards_fit_and_hold_every_row(docs, rows):
    got = sharding.assign_shards(docs, limit=8_000).collect()
    assert collections.Counter(r.doc_id for r in got) == collections.Counter(r[0] for r in rows)
    sums = collections.Counter()
    for r in got:
        sums[r.shard] += r.n_bytes
    assert all(r.shard_bytes == sums[r.shard] and (r.shard_bytes <= 8_000 or r.shard_docs == 1) for r in got)
    shards = {r.shard for r in got}
    assert not any(a != b and b.startswith(a) for a in shards for b in shards)


def test_equal_rows_split_into_shards(spark):
    same = spark.range(2_000).select(F.lit(7).cast("long").alias("doc_id"), F.lit("x" * 100).alias("text"))
    got = sharding.assign_shards(same, limit=20_000).groupBy("shard").agg(F.sum("n_bytes").alias("n")).collect()
    assert sum(r.n for r in got) == 200_000 and max(r.n for r in got) <= 20_000


@pytest.mark.parametrize("shard_pieces", [2, repeated_spans.SHARD_PIECES])
def test_repeated_strings_go(docs, rows, shard_pieces, monkeypatch):
    whole = repeated_spans.repeated_spans
    monkeypatch.setattr(repeated_spans, "repeated_spans", lambda d: whole(d, shard_pieces))
    texts = [(r[1] or "").encode() for r in rows]
    seen = collections.Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))

    def brute(data):
        gone = [False] * len(data)
        for i in range(len(data) - 199):
            if seen[data[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        return len(data), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone) if not g)).hexdigest()
    got = by_text(docs, repeated_spans.remove_repeats(docs), "n_bytes", "n_removed", "n_spans", "kept_sha256")
    assert got == collections.Counter((r[0], *brute(t)) for r, t in zip(rows, texts))


def test_long_texts_are_cut_into_pieces_block_by_block():
    data = np.random.default_rng(5).integers(97, 100, 5_000, np.uint8).tobytes()

    def anchors(block):
        anchor, _, first, last = repeated_spans.pieces_of(data, block)
        assert first[0] == 0 and (first[1:] == last[:-1] + 1).all()
        return np.repeat(anchor, last - first + 1).tolist()
    whole = anchors(10_000)
    assert len(whole) == len(data) - 199
    assert all(anchors(block) == whole for block in (1, 299, 4_801))


def test_suffix_array_and_common_prefixes():
    rng = np.random.default_rng(1)
    data = rng.integers(97, 99, 3_000).astype(np.uint8)
    raw = data.tobytes()
    assert repeated_spans.suffix_order(data).tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])


def test_leaks_verbatim_and_reworded(spark, docs):
    item, other = prose(2, 70).split()[:40], prose(77, 40)
    reworded = [w if i % 6 else "instead" for i, w in enumerate(item)]
    more = spark.createDataFrame([(100, prose(8, 300) + " " + " ".join(reworded) + " " + prose(9, 80))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, other), (3, None), (4, "")], "item_id long, text string")
    found = benchmark_leaks.find_leaks(docs.select("doc_id", "text").unionByName(more), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(3, 1), (4, 1), (100, 1)}


def test_latent_space_is_learned_from_every_document(spark):
    # Made-up texts of one word each, more than any one task holds.
    docs = spark.range(25_000).selectExpr("id as doc_id", "concat('word', id) as text")
    counts, sums = benchmark_leaks.passage_sums(docs)
    assert counts.sum() == 25_000
    once = counts == 1
    assert once.sum() > 5_000 and (abs(sums[:, once]).sum(axis=0) == 1).all()
    assert ((abs(sums).sum(axis=0) - counts) % 2 == 0).all()


def test_stretches_without_enough_words_of_an_item_are_told_from_their_words_alone():
    item = benchmark_leaks.Item(1, "which river runs through the old town and the new harbour", "the river runs north")
    terms = benchmark_leaks.terms_of
    assert item.may_match(terms("they say the river runs through the old harbour and the new town north").tolist())
    assert not item.may_match(terms("the old man and the sea, the new edition").tolist())
    assert not item.may_match(terms("which town and new harbour through an old gate").tolist())


def test_short_items_listed_side_by_side_are_leaks(spark):
    rng = random.Random(21)
    items = [" ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(18)) for _ in range(60)]
    listed = spark.createDataFrame([(k, " ".join(items[k : k + 10])) for k in range(0, 60, 10)], "doc_id long, text string")
    found = benchmark_leaks.find_leaks(listed, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k // 10 * 10, k) for k in range(60)}


def test_items_anywhere_in_a_text_of_a_million_words(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "ITEM_BLOCK", 2)
    items = [prose(200 + k, 40) for k in range(5)]
    filler = (prose(7, 9_999) + " end ") * 100
    words = filler.split()
    # One item lies across the border between two parts of the text.
    places = [0, benchmark_leaks.WORD_BLOCK - 20, 765_432, len(words)]
    for k, at in enumerate(places):
        words[at:at] = items[k].split()
    docs = spark.createDataFrame([(1, " ".join(words)), (2, filler)], "doc_id long, text string")
    found = benchmark_leaks.find_leaks(docs, spark.createDataFrame(list(enumerate(items)), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, k) for k in range(4)}
    assert all(abs(r.first_word - places[r.item_id]) <= 16 for r in found)


def test_language_model_base_counts_and_total_probability(docs, rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [[*WORD.findall((r[1] or "").translate(lower)), "\n"] for r in rows]
    held = [r[0] is not None and zlib.crc32(str(r[0]).encode()) % 7 == 2 for r in rows]
    counts = collections.Counter(w for ws, h in zip(words, held) if not h for w in ws)
    total, types = sum(counts.values()), len(counts)
    result = language_model.score_texts(docs, F.crc32(docs["doc_id"].cast("string").cast("binary")) % 7 == 2)
    got = by_text(docs, result.withColumn("base", F.round("base_score", 6)), "held_out", "n_tokens", "n_known", "train_tokens", "base")
    assert got == collections.Counter(
        (r[0], h, len(ws), sum(w in counts for w in ws), total, round(sum(math.log10((counts[w] + 1) / (total + types + 1)) for w in ws), 6))
        for r, ws, h in zip(rows, words, held))


@pytest.mark.parametrize("frequent", [0, 3])
def test_probabilities_after_a_word_add_up_to_one(rows, frequent):
    hashes, classes, _ = language_model.tokens_of([r[1] or "" for r in rows])
    words, word, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    customers = np.bincount(classes, minlength=language_model.CLASSES).astype(float)
    often = np.sort(np.argsort(-counts)[:frequent])
    totals = language_model.Totals(len(words), len(hashes), customers, 0 * customers, 0.0, words[often], counts[often], np.zeros(frequent))
    first = language_model.Seating(words, word, classes, totals, share=1)
    totals.parents = np.bincount(first.word, first.tables, len(words))[often]
    # One more word stands for all unknown ones.
    seating = language_model.Seating(np.append(words, np.uint64(2**64 - 1)), word, classes, totals)
    for context in np.argsort(-customers)[:5]:
        chance = (10 ** seating.score(np.arange(len(words) + 1), np.full(len(words) + 1, context))).sum()
        assert 0.95 < chance < 1.05


def test_near_duplicates_share_a_class(docs, rows):
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert len(got) == len(rows)
    classes = {r.doc_id: r.class_id for r in got if r.doc_id is not None}
    assert classes[0] == classes[1] == classes[2] == 0
    assert classes[5] == classes[6] and len({classes[i] for i in (0, 3, 4, 5, 7, 9, 14)}) == 7
    left = near_duplicates.one_of_each_class(docs)
    assert left.columns == docs.columns and left.count() == len({r["class"] for r in got})


@pytest.mark.parametrize("block", [7, near_duplicates.BLOCK])
def test_drifting_copies_are_classed_like_all_pairs(spark, block, monkeypatch):
    rng = random.Random(11)
    texts = []
    for family in range(3):
        words = prose(50 + family, 200).split()
        for step in range(40):
            words[rng.randrange(len(words))] = f"new{family}x{step}"
            words[rng.randrange(len(words))] = f"more{family}x{step}"
            texts.append(" ".join(words))
        texts += [" ".join(w if rng.random() > 0.03 else "cut" for w in words) for _ in range(20)]
    bags = [near_duplicates.shingle_bag(t) for t in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and near_duplicates.bag_overlap(bags[i], bags[j]) >= 0.8:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    between = near_duplicates.links_between_classes
    monkeypatch.setattr(near_duplicates, "links_between_classes", lambda *tables: between(*tables, block))
    monkeypatch.setattr(near_duplicates, "HUBS", 1)
    got = near_duplicates.near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == dict(enumerate(label))


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(0, 90)] + [(100, 100 + i) for i in range(1, 60)] + [(200 + i, 200 + (i + 1) % 40) for i in range(40)]
    links += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)] + [(7, 7), (600, 600), (3, 2)]
    label = {x: x for link in links for x in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len(label) and {r.node: r["class"] for r in got} == label


def test_signature_agreement_is_the_weighted_similarity():
    rng = np.random.default_rng(3)
    items = np.unique(rng.integers(0, 2**63, 400).astype(np.uint64))
    a, b = rng.integers(1, 9, len(items)), rng.integers(1, 9, len(items))
    agree = (near_duplicates.bag_signature(items, a, 4_000) == near_duplicates.bag_signature(items, b, 4_000)).mean()
    assert abs(agree - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_mix_meets_targets(docs, rows):
    got = mixing.mix(docs).collect()
    assert len(got) == len(rows)
    size, taken = collections.Counter(), collections.Counter()
    for r in got:
        assert r.size == len(WORD.findall(next(x[1] or "" for x in rows if x[0] == r.doc_id and (r.size == 0) == (not x[1]))))
        assert 0 <= r.taken <= 2 * r.size
        size[r.source] += r.size
        taken[r.source] += r.taken
    sources = sorted(size, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sources)}
    low, high = 0.0, 1e9
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * size[s], level * weight[s]) for s in sources) < 1.5 * sum(size.values()) else (low, level)
    for r in got:
        assert r.source_size == size[r.source] and abs(r.target - min(2 * size[r.source], high * weight[r.source])) < 0.01
        assert abs(taken[r.source] - r.target) <= 1


def test_labellers_and_scorer_find_bad_texts(spark):
    rng = random.Random(5)
    vocabulary = "and for is of that the this was with road tree lake hill stone bird cloud river field house".split()
    # Made-up words stand for insults that no list could know.
    insults = ["Blorfer", "snargle!", "zwockel", "krumbat"]

    def text(i):
        words = [rng.choice(vocabulary) + ("." if j % 9 == 8 else "") for j in range(80)]
        if i % 5 == 0:
            words = [w + "***" for w in words]
        if i % 5 == 1:
            words[40:42] = rng.sample(insults, 2)
        return " ".join(words)
    texts = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0), int(i % 5 == 1)) for i in range(0, 300)] + [(None, None, None), (3, None, 0)],
                                   "doc_id long, quality int, toxic int")
    kept = {r.doc_id: r.kept for r in weak_labels.classify(texts, labels).collect()}
    assert sum(kept[i] == (i % 5 > 1) for i in range(300, 600)) >= 290


def test_repeated_doc_ids_train_once(spark, monkeypatch):
    sizes, text_of_each = [], weak_labels.text_of_each
    monkeypatch.setattr(weak_labels, "text_of_each", lambda *tables: sizes.append(text_of_each(*tables).count()) or text_of_each(*tables))
    texts = spark.createDataFrame([(max(i, 100), f"this is the text of row {i}.") for i in range(120)], "doc_id long, text string")
    weak_labels.fit(texts, spark.createDataFrame([(100 + i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int"), frozenset())
    assert sizes == [20]


def test_classifier_sends_python_no_more_than_the_texts(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"A plain text about lake {i}.", "x" * 50_000) for i in range(40)], "doc_id long, text string, page string")
    labels = spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int")

    def sent(plan) -> int:
        """The bytes that a finished plan has sent to Python workers."""
        own = plan.metrics().get("pythonDataSent")
        return (own.get().value() if own.isDefined() else 0) + sum(sent(plan.children().apply(i)) for i in range(plan.children().size()))

    sizes, written = [], weak_labels.written

    def watched(table, *name):
        rows = table.collect()
        sizes.append(sent(table._jdf.queryExecution().executedPlan()))
        return written(table, *name) if name else rows
    monkeypatch.setattr(weak_labels, "written", watched)
    rows = watched(weak_labels.accepted(docs, labels))
    assert sorted(rows) == sorted(docs.collect())
    assert len(sizes) == 2 and all(0 < size < 50_000 for size in sizes)


def test_classifier_learns_from_every_reviewed_document(spark):
    # A made-up word marks the bad documents, which come last in the order of their ids' hashes.
    order = spark.range(13_000).orderBy(F.xxhash64("id")).toPandas()["id"].tolist()
    rows = [(i, f"this is a text of {'krumbat' if at >= 12_500 else 'river'} {i % 50}.", int(at < 12_500), int(at >= 12_500)) for at, i in enumerate(order)]
    table = spark.createDataFrame(rows + [(i + 13_000, "a toxic text about lakes.", 1, 1) for i in order[:10_000]],
                                  "doc_id long, text string, quality int, toxic int").cache()
    assert "krumbat" in weak_labels.abusive_words(table, table)
    reviewed = table.where("doc_id < 13000")
    _, weights = weak_labels.fit(reviewed, reviewed, frozenset())
    assert weights[weak_labels.features([], {"krumbat"})].min() > 0.5


def test_license_places(docs, rows):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}

    def brute(text):
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for p, label in phrases.items() for i in range(len(words)) if tuple(words[i:i + len(p)]) == p]
        starts = [i for i, _ in places]
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))
    got = by_text(docs, license_scan.scan_licenses(docs), "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == collections.Counter((r[0], *brute(r[1])) for r in rows)


def test_notices_with_a_word_more_or_less_keep_their_label(spark):
    notice = dict(license_scan.NOTICES)["bsd"].split()
    middle = len(notice) // 2
    texts = [notice, notice[:middle] + notice[middle + 1 :], notice[:middle] + ["new"] + notice[middle:],
             notice[:middle] + ["new"] + notice[middle + 1 :], notice[:middle]]
    docs = spark.createDataFrame([(i, " ".join(["some", "code", *t, "end"])) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()} == {0: "bsd", 1: "bsd", 2: "bsd", 3: "bsd", 4: ""}


def test_repeated_lines_go_once(spark):
    block = "\n".join(f"shared line {i}" for i in range(40))
    texts = [(i, f"own first {i}\nown second {i}\n{block}\nown last {i}") for i in range(5)]
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert got[0].text == texts[0][1] and got[0].n_removed_lines == 0
    for i in range(1, 5):
        assert got[i].n_removed_lines >= 25 and got[i].text.startswith(f"own first {i}\nown second {i}") and got[i].text.endswith(f"own last {i}")
        assert got[i].n_lines - got[i].n_removed_lines == len(got[i].text.split("\n"))


def test_short_repeated_blocks_go_whole(spark):
    blocks = {n: [f"block {n} line {i}" for i in range(n)] for n in range(2, 7)}
    texts = [(10 * n + k, "\n".join([f"first {n} {k}", *block, f"last {n} {k}"])) for n, block in blocks.items() for k in range(3)]
    texts += [(100, "one line\n\n\nmore"), (101, "one line\n\n\nother"), (102, "see also\nnext page\nabc"), (103, "see also\nnext page\nxyz")]
    got = {r.doc_id: r for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for i, text in texts:
        n, k = divmod(i, 10)
        assert got[i].text == (f"first {n} {k}\nlast {n} {k}" if k and i < 100 else text)
        assert (got[i].n_removed_lines, got[i].n_removed_bytes) == ((n, len("\n".join(blocks[n]))) if k and i < 100 else (0, 0))


def test_line_chunks_match_every_pair_of_lines(spark):
    rng = random.Random(7)
    lines = ["", " ", "short", *(prose(i, rng.randint(2, 9)) for i in range(60))]
    texts = [(i, "\n".join(rng.choice(lines) for _ in range(rng.randint(0, 30)))) for i in range(60)] + [(None, None), (60, lines[5] + "\n" + lines[9])]
    first, gone = {}, collections.defaultdict(set)
    for i, text in sorted(texts, key=lambda t: (t[0] is not None, t[0])):
        here = (text or "").split("\n")
        filled = [k for k, line in enumerate(here) if line.strip()]
        for a, b in zip(filled, filled[1:]):
            if first.setdefault("\n".join(here[a : b + 1]), (i, a)) != (i, a):
                gone[i] |= set(range(a, b + 1))
    got = {r.doc_id: r.text for r in line_chunks.remove_repeated_chunks(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    for i, text in texts:
        runs = [[]]
        for k in sorted(gone[i]):
            runs[-1].append(k) if runs[-1] and runs[-1][-1] == k - 1 else runs.append([k])
        here = (text or "").split("\n")
        out = {k for run in runs for k in run if sum(len(WORD.findall(here[j])) for j in run) >= line_chunks.LEAST_WORDS}
        assert got[i] == (text if text is None else "\n".join(line for k, line in enumerate(here) if k not in out))
    assert sum(map(bool, gone.values())) > 10


def test_chunks_whose_hashes_are_equal_by_chance_stay(spark):
    place = "struct<first_line:int,last_line:int,chunk_hash:long,is_first:boolean>"
    texts = [(1, 10, "a\nb\nc", [(0, 1, 5, True), (1, 2, 6, True)]), (2, 20, "a\nb\nd", [(0, 1, 5, False), (1, 2, 6, False)]), (3, 30, None, None)]
    placed = spark.createDataFrame(texts, f"doc_id long, text_hash long, text string, places array<{place}>")
    hashes = line_chunks.ambiguous_hashes(line_chunks.chunk_bytes(placed))
    assert [tuple(r) for r in hashes.collect()] == [(6,)]
    left = {r.doc_id: r.places and [p.chunk_hash for p in r.places] for r in line_chunks.without_hashes(placed, hashes).collect()}
    assert left == {1: [5], 2: [5], 3: None}


def test_empty_tables(spark, docs):
    none, benchmark = docs.limit(0), spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (quality_rules.repetition_rules(none), sharding.assign_shards(none), repeated_spans.remove_repeats(none),
                   benchmark_leaks.find_leaks(none, benchmark), language_model.score_texts(none, F.lit(False)),
                   near_duplicates.near_duplicate_classes(none), mixing.mix(none), weak_labels.classify(none, labels),
                   license_scan.scan_licenses(none), line_chunks.remove_repeated_chunks(none)):
        assert result.count() == 0
