"""Learned models over the review table, trained and applied with Spark ML.

* a positive/negative text classifier taught by passengers' stars,
* bus-service profiles by k-means over per-bus averages,
* personal bus recommendations by alternating least squares on stars,
* review topics by LDA, summarised per operator and route.

Training reads the whole table through distributed aggregations
(treeAggregate, ALS blocks, online LDA mini-batches); scoring is a map over
rows, so every output grows with the table while each step stays partitioned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline
from pyspark.ml.clustering import LDA, KMeans
from pyspark.ml.feature import (IDF, CountVectorizer, HashingTF, Imputer, RegexTokenizer, StandardScaler,
                                StopWordsRemover, VectorAssembler)
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.operators.ids import with_contiguous_ids
from coachlens.operators.ranking import top_k_per_group
from coachlens.operators.sentiment import TOKEN_PATTERN
from coachlens.plans.dashboard import repaired_reviews
from coachlens.schema import METRICS
from coachlens.sources.tables import spread

SEED = 7


# ---- text classifier ---------------------------------------------------------------------------

def _text_features():
    return [RegexTokenizer(inputCol="Review_Text", outputCol="words", pattern=TOKEN_PATTERN, gaps=False),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
            IDF(inputCol="tf", outputCol="features", minDocFreq=2)]


def star_target(r: DataFrame) -> DataFrame:
    """Rows with a text and 1, 2, 4 or 5 stars; label 1 for 4-5 stars, 0 for 1-2."""
    return (r.where(F.col("Review_Text").isNotNull() & F.col("Star_Rating").isin(1.0, 2.0, 4.0, 5.0))
            .withColumn("label", F.when(F.col("Star_Rating") >= 4, 1.0).otherwise(0.0)))


def is_held_out(key="review_id"):
    return F.col(key) % 5 == 0


def sentiment_classifier_from_stars(r: DataFrame) -> DataFrame:
    """Probability that a review is positive, learned from text alone with stars as labels.

    Trained on rows whose review_id is not a multiple of 5; every row with a
    text is scored. The model sees only Review_Text, so equal texts get equal
    outputs.
    """
    train = star_target(r).where(~is_held_out()).select("Review_Text", "label")
    model = Pipeline(stages=[*_text_features(),
                             LogisticRegression(maxIter=30, regParam=0.01, elasticNetParam=0.0)]).fit(train)
    scored = model.transform(r.where(F.col("Review_Text").isNotNull()).select("review_id", "Review_Text"))
    p = vector_to_array("probability")[1]
    return scored.select("review_id", p.alias("probability_positive"),
                         F.when(p >= 0.5, "Positive").otherwise("Negative").alias("predicted"))


def held_out_accuracy(r: DataFrame, predictions: DataFrame) -> DataFrame:
    """Accuracy of the predictions against the star target on the held-out rows."""
    held = star_target(r).where(is_held_out()).select("review_id", "label")
    joined = held.join(predictions, "review_id")
    right = F.when((F.col("predicted") == "Positive") == (F.col("label") == 1.0), 1).otherwise(0)
    return joined.agg(F.avg(right).alias("accuracy"), F.count(F.lit(1)).alias("rows"))


# ---- bus profiles --------------------------------------------------------------------------------

PROFILE_FEATURES = ["avg_rating", "avg_price", *[f"avg_{m}" for m in METRICS]]


def bus_clusters_by_metrics(r: DataFrame, k: int = 4) -> DataFrame:
    """Each bus name's profile cluster from its mean stars, fare and ratings (standardised)."""
    per_bus = (r.where(F.col("Bus_Name").isNotNull()).groupBy("Bus_Name")
               .agg(F.count(F.lit(1)).alias("reviews"), F.avg("Star_Rating").alias("avg_rating"),
                    F.avg("Price").alias("avg_price"), *[F.avg(m).alias(f"avg_{m}") for m in METRICS]))
    filled = [f"{c}_filled" for c in PROFILE_FEATURES]
    profile_model = Pipeline(stages=[
        Imputer(inputCols=PROFILE_FEATURES, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster")])
    model = profile_model.fit(per_bus)
    return model.transform(per_bus).select("Bus_Name", F.col("cluster").cast("int").alias("cluster"),
                                           "reviews", *PROFILE_FEATURES)


# ---- recommendations ------------------------------------------------------------------------------

#: Passengers of one route compared with its buses in one group, and scores held at a time.
PASSENGERS_TOGETHER, SCORES_TOGETHER = 10_000, 2_000_000


def best_on_routes(passengers: DataFrame, buses: DataFrame, k: int) -> DataFrame:
    """user and item of the k buses on each of a passenger's routes with the highest predicted stars, then the first names.

    passengers: Route, user, features and the items already rated. buses: Route,
    item, features, Bus_Name. Scores are made and ranked inside a task, so only
    k rows per passenger and route leave it.
    """
    parts = passengers.groupBy("Route").agg(F.ceil(F.count("user") / PASSENGERS_TOGETHER).cast("int").alias("parts"))
    passengers = passengers.join(parts, "Route").select("Route", (F.col("user") % F.col("parts")).alias("part"), "user", "features", "rated")
    buses = (buses.join(parts, "Route").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.col("Route").alias("on_route"), F.col("part").alias("of_part"), "item", "features", "Bus_Name"))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        left, right = left.combine_chunks(), right.sort_by("Bus_Name").combine_chunks()
        users, items = left["user"].to_numpy(), right["item"].to_numpy()
        chosen_users, chosen_items = [users[:0]], [items[:0]]
        if len(users) and len(items):
            of_users, of_items = (np.stack(t["features"].to_numpy()) for t in (left, right))
            step = max(1, SCORES_TOGETHER // len(items))
            for start in range(0, len(users), step):
                some = slice(start, start + step)
                scores = np.zeros((len(users[some]), len(items)), np.float32)
                # Added up factor by factor in single precision, as the model itself does, so that ties stay ties.
                for user_factor, item_factor in zip(of_users[some].T, of_items.T):
                    scores += user_factor[:, None] * item_factor
                rated = left["rated"][start : start + step].combine_chunks()
                owner = np.repeat(np.arange(len(scores)), pc.list_value_length(rated).to_numpy())
                seen = np.isin(rated.flatten().to_numpy(), items)
                order = np.argsort(items)
                place = order[np.searchsorted(items, rated.flatten().to_numpy()[seen], sorter=order)]
                scores[owner[seen], place] = -np.inf
                rows = np.arange(len(scores))
                for _ in range(min(k, len(items))):
                    at = scores.argmax(axis=1)
                    found = scores[rows, at] > -np.inf
                    chosen_users.append(users[some][found])
                    chosen_items.append(items[at[found]])
                    scores[rows, at] = -np.inf
        return pa.table({"user": np.concatenate(chosen_users), "item": np.concatenate(chosen_items)})

    return passengers.groupBy("Route", "part").cogroup(buses.groupBy("on_route", "of_part")).applyInArrow(best, "user int, item int")


def bus_recommendations(r: DataFrame, k: int = 5, anonymous: str = "Unknown Passenger") -> DataFrame:
    """Top k bus names per named passenger by predicted stars (ALS on mean stars given).

    Candidates are the buses on routes that the passenger has reviewed, without
    those already reviewed, so no passenger is scored against every bus.

    Passengers and bus names get dense integer ids from a distributed numbering
    (no list of names is gathered on the driver), ALS factors the passenger x
    bus matrix, and the names are joined back to its recommendations. The best k
    of each route are found first: the best k of all routes are among them.
    """
    ratings = (r.where(F.col("Name_of_passenger").isNotNull() & (F.col("Name_of_passenger") != anonymous)
                       & F.col("Bus_Name").isNotNull() & F.col("Star_Rating").isNotNull())
               .groupBy("Name_of_passenger", "Bus_Name").agg(F.avg("Star_Rating").alias("stars")))
    users = with_contiguous_ids(ratings.select("Name_of_passenger").distinct(), "user")
    items = with_contiguous_ids(ratings.select("Bus_Name").distinct(), "item")
    indexed = (ratings.join(users, "Name_of_passenger").join(items, "Bus_Name")
               .select(F.col("user").cast("int").alias("user"), F.col("item").cast("int").alias("item"), "stars"))
    als = ALS(userCol="user", itemCol="item", ratingCol="stars", rank=8, maxIter=8, regParam=0.1,
              coldStartStrategy="drop", nonnegative=True, seed=SEED)
    model = als.fit(indexed)
    on_routes = r.where(F.col("Route").isNotNull())
    travelled = on_routes.select("Name_of_passenger", "Route").distinct().join(users, "Name_of_passenger")
    served = on_routes.select("Bus_Name", "Route").distinct().join(items, "Bus_Name")
    of_users = (indexed.groupBy("user").agg(F.collect_list("item").alias("rated"))
                .join(model.userFactors.withColumnRenamed("id", "user"), "user"))
    of_items = model.itemFactors.withColumnRenamed("id", "item")
    candidates = best_on_routes(
        travelled.select("Route", F.col("user").cast("int").alias("user")).join(of_users, "user"),
        served.select("Route", "Bus_Name", F.col("item").cast("int").alias("item")).join(of_items, "item"), k).distinct()
    scored = model.transform(candidates).withColumnRenamed("prediction", "predicted_stars").join(items, "item")
    best = top_k_per_group(scored, ["user"], [F.desc("predicted_stars"), F.asc("Bus_Name")], k)
    return best.join(users, "user").select("Name_of_passenger", "rank", "Bus_Name", "predicted_stars")


# ---- topics ----------------------------------------------------------------------------------------

def review_topics(r: DataFrame, k: int = 6, terms: int = 8, per_group: int = 3) -> DataFrame:
    """Topics learned by LDA, with each (operator, route)'s strongest topics and their mean weight."""
    texts = r.where(F.col("Review_Text").isNotNull() & F.col("Route").isNotNull()).select(
        "operator", "Route", "Review_Text")
    prep = Pipeline(stages=[
        RegexTokenizer(inputCol="Review_Text", outputCol="words", pattern=TOKEN_PATTERN, gaps=False),
        StopWordsRemover(inputCol="words", outputCol="kept"),
        CountVectorizer(inputCol="kept", outputCol="features", vocabSize=2**18, minDF=1)]).fit(texts)
    vocab = prep.stages[-1].vocabulary
    docs = prep.transform(texts)
    lda = LDA(k=k, maxIter=25, seed=SEED, optimizer="online", featuresCol="features").fit(docs)
    described = r.sparkSession.createDataFrame(
        [(t.topic, [vocab[i] for i in t.termIndices]) for t in lda.describeTopics(terms).collect()], "topic int, terms array<string>")
    weights = (lda.transform(docs)
               .select("operator", "Route", F.posexplode(vector_to_array("topicDistribution")).alias("topic", "w"))
               .groupBy("operator", "Route", "topic").agg(F.avg("w").alias("weight"), F.count(F.lit(1)).alias("reviews")))
    best = top_k_per_group(weights, ["operator", "Route"], [F.desc("weight"), F.asc("topic")], per_group)
    return (best.join(F.broadcast(described), "topic")
            .select("operator", "Route", "rank", F.col("topic").cast("int").alias("topic"), "weight", "reviews",
                    F.concat_ws(", ", "terms").alias("top_terms")))


def run_sentiment_classifier_from_stars(spark, data_dir):
    return sentiment_classifier_from_stars(spread(repaired_reviews(spark, data_dir)))


def run_bus_clusters_by_metrics(spark, data_dir):
    return bus_clusters_by_metrics(repaired_reviews(spark, data_dir))


def run_bus_recommendations(spark, data_dir):
    return bus_recommendations(repaired_reviews(spark, data_dir))


def run_review_topics(spark, data_dir):
    return review_topics(spread(repaired_reviews(spark, data_dir)))
