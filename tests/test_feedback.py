import os
import tempfile

import pytest
from pyspark.sql import functions as F

from coachlens.operators.capture import build_review_rows
from coachlens.operators.clean import CLEAN_ROWS_SQL
from coachlens.operators.store import MATCH_KEY
from coachlens.plans import feedback, ingest
from coachlens.sources.tables import read_table, review_store
from tests.compare import duck


def test_aspects_are_judged_sentence_by_sentence(spark):
    lexicon = spark.createDataFrame([("good", 3.0, "word"), ("bad", -3.0, "word"), ("not", -0.7, "negation")], ["token", "valence", "kind"])
    # Made-up reviews.
    texts = [("Driver good. Seats bad! The driver was not good", 4.0), ("driver", 0.0), ("No Review Provided", 5.0), (None, 1.0), ("...", 2.0)]
    r = spark.createDataFrame([("OP", "Bus", t, s) for t, s in texts], "operator string, Bus_Name string, Review_Text string, Star_Rating double")
    got = {x.aspect: tuple(x)[3:] for x in feedback.aspect_feedback(r, lexicon).collect()}
    assert got == {"Driving": (2, 1, 1, 4.0), "Seat_comfort": (1, 0, 1, 4.0)}


def test_refresh_holds_every_captured_and_stored_review_once(spark, small_dir):
    captures = [read_table(spark, small_dir, t) for t in ("bus_cards", "rating_labels", "review_cards")]
    lexicon, store = read_table(spark, small_dir, "lexicon"), review_store(spark, small_dir)
    path = tempfile.mkdtemp()
    first = ingest.refresh_reviews(spark, *captures, lexicon, store, path)
    got = {tuple(x[k] for k in MATCH_KEY): x for x in first.collect()}
    assert len(got) == first.count() == first.select("review_id").distinct().count()

    # The cleaning statement, run over the built rows in place of the stored checkpoint.
    tables = tempfile.mkdtemp()
    build_review_rows(*captures, per_route=None).toPandas().to_parquet(os.path.join(tables, "review_rows.parquet"))
    lexicon.toPandas().to_parquet(os.path.join(tables, "lexicon.parquet"))
    columns, rows = duck(tables, CLEAN_ROWS_SQL)
    clean = {}
    for row in rows:
        values = dict(zip(columns, row))
        clean.setdefault(tuple(values[k] for k in MATCH_KEY), []).append(values)
    stored = {}
    for x in store.collect():
        key = tuple(x[k] for k in MATCH_KEY)
        stored[key] = min(stored.get(key, x), x, key=lambda y: y.review_id)
    assert set(got) == set(clean) | set(stored)
    top = max(x.review_id for x in stored.values())
    for key, x in got.items():
        assert x.review_id == stored[key].review_id if key in stored else x.review_id > top
        others = [c for c in columns if c != "Sentiment_Score"]
        assert any(all(x[c] == v[c] for c in others) for v in clean[key]) if key in clean else x == stored[key]

    again = ingest.refresh_reviews(spark, *captures, lexicon, store, path)
    assert again.count() == len(got) and again.select(*MATCH_KEY, "review_id").exceptAll(first.select(*MATCH_KEY, "review_id")).isEmpty()


def test_buses_beyond_the_page_limit_can_be_kept(spark, small_dir):
    captures = [read_table(spark, small_dir, t) for t in ("bus_cards", "rating_labels", "review_cards")]
    every = build_review_rows(*captures, per_route=None)
    cards = captures[0].select("bus_id").distinct()
    expected = captures[2].dropDuplicates(["bus_id", "card_pos"]).join(cards, "bus_id").count()
    assert every.count() == expected
    assert build_review_rows(*captures, per_route=1).select("bus_id", "route").distinct().groupBy("route").count().where(F.col("count") > 1).isEmpty()
