"""License scan by diagonal voting, in DataFrame functions only.

The rolling word pairs and triples of every text are hashed and joined to the
positions where they stand in known license phrases and notices. A match votes
for the diagonal text position - notice position. Diagonals next to each other
(a word inserted or left out) are merged, and a span counts once enough of the
notice's grams stand in it, in order and close together.

Defined cases: a null or empty text has no words and no labels; a null doc_id
is a value like any other; equal rows give equal results, one each; an empty
table gives an empty result; columns other than doc_id and text are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachlens.llm.texts import checkpointed, read_corpus

#: Short phrases that name a license; each place where their words stand consecutively counts.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening or typical sentences of common licenses and license notices, with their label.
NOTICES = [
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"),
    ("lgpl", "under the terms of the gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-nd", "licensed under cc by nd 4 0"),
    ("cc0", "to the extent possible under law the author has waived all copyright and related or neighboring rights"),
]

#: How far apart two diagonals of one occurrence may lie, and the share of a notice's grams that must match.
NEIGHBOURS = 3
LEAST_SHARE = 0.8

WORDS = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def license_words(text: Column) -> Column:
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.regexp_extract_all(lowered, F.lit(WORDS), F.lit(0))


def joined_hashes(items: Column) -> Column:
    """The hash of each item with the next one; the last item has none and gives null."""
    following = F.slice(items, 2, F.greatest(F.size(items), F.lit(1)))
    return F.zip_with(items, following, lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))


def with_grams(texts: DataFrame) -> DataFrame:
    """Replaces ``words`` by one row per word position: pos (null if there are no words), pair and triple."""
    return (texts.withColumn("n_words", F.size("words").cast("long"))
            .withColumn("pairs", joined_hashes(F.col("words"))).drop("words")
            .withColumn("grams", F.arrays_zip("pairs", joined_hashes(F.col("pairs")).alias("triples"))).drop("pairs")
            .select("*", F.posexplode_outer("grams").alias("pos", "gram")).drop("grams")
            .select("*", F.col("gram.pairs").alias("pair"), F.col("gram.triples").alias("triple")).drop("gram"))


def known_grams(spark: SparkSession) -> DataFrame:
    """One row per gram of a phrase (pairs) or notice (triples): its places as (notice, label, phrase, grams, at)."""
    entries = ([(label, text, True) for text, label in PHRASES.items()]
               + [(label, text, False) for label, text in NOTICES])
    rows = F.array(*[F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(phrase).alias("phrase"),
                              F.split(F.lit(text), " ").alias("words")) for i, (label, text, phrase) in enumerate(entries)])
    grams = with_grams(spark.range(1).select(F.inline(rows)))
    grams = grams.withColumn("gram", F.when(F.col("phrase"), F.col("pair")).otherwise(F.col("triple"))).where("gram is not null")
    count = F.col("n_words") - F.when(F.col("phrase"), 1).otherwise(2)
    return grams.groupBy("gram").agg(F.collect_list(F.struct(
        "notice", "label", "phrase", count.alias("grams"), F.col("pos").alias("at"))).alias("places"))


def voted_spans(votes: DataFrame, key: list[str]) -> DataFrame:
    """The verified spans: key, label, phrase, first (word position) and share of the notice found."""
    along = Window.partitionBy(*key, "notice").orderBy("pos", "at")
    diagonal = F.col("pos") - F.col("at")
    apart = F.abs(diagonal - F.lag(diagonal).over(along))
    goes_on = (apart <= F.when(F.col("phrase"), 0).otherwise(NEIGHBOURS)) & (F.col("at") > F.lag("at").over(along))
    spans = (votes.withColumn("starts", F.when(F.coalesce(goes_on, F.lit(False)), 0).otherwise(1))
             .withColumn("span", F.sum("starts").over(along))
             .groupBy(*key, "notice", "label", "phrase", "grams", "span")
             .agg((F.count("*") / F.col("grams")).alias("share"), F.min("pos").alias("first")))
    return spans.where((F.col("share") >= LEAST_SHARE) & (~F.col("phrase") | (F.col("share") == 1)))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score of every document."""
    key = ["doc_id", "text_hash", "n_words"]
    grams = with_grams(docs.select(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"),
                                   license_words(docs["text"]).alias("words")))
    known = known_grams(docs.sparkSession)
    phrases = F.broadcast(known.where("places[0].phrase").select(F.col("gram").alias("pair"), F.col("places").alias("by_pair")))
    notices = F.broadcast(known.where("not places[0].phrase").select(F.col("gram").alias("triple"), F.col("places").alias("by_triple")))
    # The first position of a text stays even without a match, so every document keeps a row.
    head = F.coalesce(F.col("pos") == 0, F.lit(True))
    found = checkpointed(grams.join(phrases, "pair", "left").join(notices, "triple", "left")
                         .where(head | F.col("by_pair").isNotNull() | F.col("by_triple").isNotNull())
                         .select(*key, "pos", head.alias("head"), F.concat(
                             F.coalesce("by_pair", F.array()), F.coalesce("by_triple", F.array())).alias("places")))
    votes = found.select(*key, "pos", F.inline("places")).distinct()
    base, start = F.col("phrase"), F.col("first").cast("long")
    labels = (voted_spans(votes, key).groupBy(*key).agg(
        F.count_if(base).alias("n_base"), F.min(F.when(base, start)).alias("first_word"), F.max(F.when(base, start)).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score")))
    heads, found_labels = found.where("head").select(*key).alias("d"), labels.alias("l")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"l.{c}")) for c in key]
    return (heads.join(found_labels, same, "left").select(
        "d.doc_id", "d.n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.least(F.coalesce("score", F.lit(0.0)), F.lit(1.0)).alias("score")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license scan over the whole documents table."""
    return scan_licenses(read_corpus(spark, data_dir))
