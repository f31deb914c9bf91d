import os

import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from coachlens.operators.ids import with_contiguous_ids
from coachlens.operators.repair import read_side_repair
from coachlens.plans import learning
from coachlens.sources.tables import review_store


@pytest.fixture(scope="module")
def reviews(spark, data_root):
    return read_side_repair(review_store(spark, os.path.join(data_root, "sf0.01"))).cache()


def test_classifier_held_out_accuracy_and_equal_texts(reviews):
    pred = learning.sentiment_classifier_from_stars(reviews).cache()
    acc = learning.held_out_accuracy(reviews, pred).first()
    assert acc.rows > 0 and acc.accuracy >= 0.75
    assert pred.count() == reviews.where(F.col("Review_Text").isNotNull()).count()
    per_text = (pred.join(reviews.select("review_id", "Review_Text"), "review_id")
                .groupBy("Review_Text").agg(F.countDistinct("probability_positive").alias("n")))
    assert per_text.where(F.col("n") > 1).count() == 0
    bad = pred.where((F.col("probability_positive") < 0) | (F.col("probability_positive") > 1)
                     | ((F.col("probability_positive") >= 0.5) != (F.col("predicted") == "Positive")))
    assert bad.count() == 0


def test_clusters_cover_every_named_bus(reviews):
    out = learning.bus_clusters_by_metrics(reviews, k=4)
    names = reviews.where(F.col("Bus_Name").isNotNull()).select("Bus_Name").distinct().count()
    assert out.count() == names
    assert {r.cluster for r in out.select("cluster").distinct().collect()} <= {0, 1, 2, 3}


def test_recommendations_rank_per_passenger(reviews):
    recs = learning.bus_recommendations(reviews, k=3)
    per_user = recs.groupBy("Name_of_passenger").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert per_user.where((F.col("n") > 3) | (F.col("m") > 3)).count() == 0
    assert recs.where(F.col("Name_of_passenger") == "Unknown Passenger").count() == 0
    assert recs.count() > 0
    assert recs.join(reviews.where("Star_Rating is not null"), ["Name_of_passenger", "Bus_Name"], "left_semi").count() == 0


def test_recommendations_score_only_the_best_of_each_route(spark, monkeypatch):
    # Made-up reviews: two routes, passengers who rated one or two of 30 buses, and a bus that runs on both routes.
    rows = [(f"p{i}", f"bus {(i * 7 + j * 11) % 30:02}", f"r{(i + j) % 2}", float(1 + (i * 3 + j) % 5)) for i in range(80) for j in range(1 + i % 2)]
    reviews = spark.createDataFrame([*rows, ("p1", "bus 00", "r0", 4.0), ("p1", "bus 00", "r1", 4.0)],
                                    "Name_of_passenger string, Bus_Name string, Route string, Star_Rating double").cache()
    calls, transform = [], ALSModel.transform
    monkeypatch.setattr(ALSModel, "transform", lambda model, rows: calls.append((model, rows.count())) or transform(model, rows))
    monkeypatch.setattr(learning, "PASSENGERS_TOGETHER", 7)
    monkeypatch.setattr(learning, "SCORES_TOGETHER", 100)
    got = sorted(tuple(r) for r in learning.bus_recommendations(reviews, k=3).collect())
    (model, scored), = calls
    travelled = reviews.select("Name_of_passenger", "Route").distinct()
    assert scored <= 3 * travelled.count()

    ids = [{r[name]: r[key] for r in with_contiguous_ids(reviews.select(name).distinct(), key).collect()}
           for name, key in (("Name_of_passenger", "user"), ("Bus_Name", "item"))]
    pairs = (travelled.join(reviews.select("Bus_Name", "Route").distinct(), "Route").select("Name_of_passenger", "Bus_Name").distinct()
             .join(reviews, ["Name_of_passenger", "Bus_Name"], "left_anti").collect())
    every = spark.createDataFrame([(*p, ids[0][p[0]], ids[1][p[1]]) for p in pairs], "name string, bus string, user int, item int")
    of_passenger = {}
    for r in transform(model, every).collect():
        of_passenger.setdefault(r.name, []).append((-r.prediction, r.bus))
    assert got == sorted((name, i + 1, bus, -stars) for name, found in of_passenger.items() for i, (stars, bus) in enumerate(sorted(found)[:3]))


def test_topics_per_group(reviews):
    topics = learning.review_topics(reviews, k=4, per_group=2)
    assert topics.where(F.col("rank") > 2).count() == 0
    assert topics.where(F.length("top_terms") == 0).count() == 0
