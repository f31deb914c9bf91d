"""What passengers say and like, from the words of their reviews and the buses they share.

* ``word_star_profile``: the stars that go with each word, beside its lexicon entry.
* ``aspect_feedback``: praise and criticism of each bus, aspect by aspect.
* ``also_liked_buses``: which other buses the satisfied passengers of a bus like.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coachlens.operators.clean import NO_REVIEW, UNKNOWN_PASSENGER
from coachlens.operators.repair import REPAIRED_REVIEWS_CTE
from coachlens.operators.sentiment import score_reviews, tokens
from coachlens.plans.dashboard import repaired_reviews
from coachlens.plans.sentiment import SCORE_SENTIMENT_RULES_SQL
from coachlens.plans.sqltext import over_repaired
from coachlens.sources.tables import read_table, spread

#: The words that mention each aspect of a journey.
ASPECT_WORDS = {
    "Punctuality": ["punctual", "time", "late", "delay", "delayed"],
    "Cleanliness": ["clean", "neat", "dirty", "smelly"],
    "Staff_Behaviour": ["staff", "conductor", "polite", "rude"],
    "Driving": ["driver", "driving", "rash"],
    "AC": ["ac"],
    "Rest_stop_hygiene": ["toilet", "washroom"],
    "Seat_comfort": ["seat", "seats", "berth"],
    "Live_tracking": ["tracking"],
}
SENTENCE = r"[^.!?\n\r]+"


def written_reviews(r: DataFrame) -> DataFrame:
    """Reviews with a text of the passenger's own."""
    return r.where(F.col("Review_Text").isNotNull() & (F.col("Review_Text") != NO_REVIEW))


def word_star_profile(r: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per word: the rated reviews that hold it, their mean stars, and its lexicon kind and valence (null if it has none)."""
    rated = written_reviews(r).where(F.col("Star_Rating").between(1, 5))
    words = (rated.select("Star_Rating", F.explode(F.array_distinct(tokens("Review_Text"))).alias("token"))
             .groupBy("token").agg(F.count(F.lit(1)).alias("reviews"), F.avg("Star_Rating").alias("avg_stars")))
    return words.join(lexicon.select("token", "kind", "valence"), "token", "left").select("token", "reviews", "avg_stars", "kind", "valence")


WORD_STAR_PROFILE_SQL = over_repaired(
    "SELECT w.token, reviews, avg_stars, kind, valence FROM (SELECT token, count(*) AS reviews, avg(Star_Rating) AS avg_stars FROM ("
    "SELECT Star_Rating, unnest(list_distinct(regexp_extract_all(lower(Review_Text), '[a-z'']+'))) AS token FROM R "
    "WHERE Review_Text <> 'No Review Provided' AND Star_Rating BETWEEN 1 AND 5) GROUP BY token) w LEFT JOIN lexicon l ON l.token = w.token")


def aspect_feedback(r: DataFrame, lexicon: DataFrame, aspect_words: dict[str, list[str]] = ASPECT_WORDS) -> DataFrame:
    """Per operator, bus and aspect: reviews that mention it, their positive and negative sentences about it, and their mean stars.

    A sentence is scored by itself, with boosters, negations and contrasts. The
    review is counted at its first sentence about the aspect, so each review is
    split up inside its own row and only totals are shuffled.
    """
    names = F.array(*[F.lit(a) for a in aspect_words])

    def mentioned(sentence):
        found = tokens(sentence)
        hits = [F.when(F.arrays_overlap(found, F.array(*[F.lit(w) for w in words])), F.lit(a)) for a, words in aspect_words.items()]
        return F.array_compact(F.array(*hits))

    texts = written_reviews(r).where(F.col("Bus_Name").isNotNull()).select(
        "operator", "Bus_Name", F.when(F.col("Star_Rating").between(1, 5), F.col("Star_Rating")).alias("stars"),
        F.regexp_extract_all("Review_Text", F.lit(SENTENCE), 0).alias("sentences"))
    texts = texts.withColumn("aspects", F.transform("sentences", mentioned))
    first = F.transform(names, lambda a: F.array_position(F.transform("aspects", lambda found: F.array_contains(found, a)), True))
    sentences = (texts.withColumn("first", F.map_from_arrays(names, first))
                 .select("operator", "Bus_Name", "stars", "first", F.posexplode(F.arrays_zip("sentences", "aspects")).alias("at", "part"))
                 .where(F.size("part.aspects") > 0)
                 .select("operator", "Bus_Name", "stars", "first", "at", F.col("part.sentences").alias("sentence"), F.col("part.aspects").alias("aspects")))
    labelled = score_reviews(sentences, lexicon, text="sentence", rules=True, label_col="label")
    mentions = labelled.select("operator", "Bus_Name", "stars", "first", "at", "label", F.explode("aspects").alias("aspect"))
    is_first = F.element_at("first", F.col("aspect")) == F.col("at") + 1
    return mentions.groupBy("operator", "Bus_Name", "aspect").agg(
        F.count_if(is_first).alias("reviews"), F.count_if(F.col("label") == "Positive").alias("positive"),
        F.count_if(F.col("label") == "Negative").alias("negative"), F.avg(F.when(is_first, F.col("stars"))).alias("avg_stars"))


_ASPECT_ROWS = ", ".join(f"('{a}', '{w}')" for a, words in ASPECT_WORDS.items() for w in words)

# Sentences take the place of the stored reviews in the rule scorer's statement.
ASPECT_FEEDBACK_SQL = (
    f"WITH {REPAIRED_REVIEWS_CTE}, "
    "numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM R WHERE Bus_Name IS NOT NULL AND Review_Text <> 'No Review Provided'), "
    "sentence AS MATERIALIZED (SELECT row_number() OVER () AS sentence_no, * FROM (SELECT row_no, operator, Bus_Name, "
    "CASE WHEN Star_Rating BETWEEN 1 AND 5 THEN Star_Rating END AS stars, "
    "unnest(regexp_extract_all(Review_Text, '[^.!?\\n\\r]+')) AS sentence FROM numbered)) "
    "SELECT operator, Bus_Name, aspect, count(DISTINCT row_no) AS reviews, count_if(label = 'Positive') AS positive, "
    "count_if(label = 'Negative') AS negative, sum(stars / of_row) / nullif(sum(CASE WHEN stars IS NOT NULL THEN 1.0 / of_row END), 0) AS avg_stars FROM ("
    "SELECT m.*, count(*) OVER (PARTITION BY row_no, aspect) AS of_row FROM ("
    "SELECT DISTINCT s.sentence_no, s.row_no, s.operator, s.Bus_Name, s.stars, a.aspect, l.Sentiment_Label AS label FROM sentence s "
    f"JOIN (VALUES {_ASPECT_ROWS}) a(aspect, word) ON list_contains(regexp_extract_all(lower(s.sentence), '[a-z'']+'), a.word) "
    "JOIN (WITH review_store AS (SELECT sentence_no AS review_id, sentence AS Review_Text FROM sentence) "
    f"SELECT * FROM ({SCORE_SENTIMENT_RULES_SQL})) l ON l.review_id = s.sentence_no) m) GROUP BY operator, Bus_Name, aspect")


def also_liked_buses(r: DataFrame, least_stars: int = 4) -> DataFrame:
    """Per bus, the other buses that its satisfied passengers like too, with the share who do and how far that exceeds chance (lift).

    Passengers who like the same buses are counted together first, so that
    pairs are formed once for each set of buses, not for each passenger.
    """
    named = F.col("Name_of_passenger").isNotNull() & (F.col("Name_of_passenger") != UNKNOWN_PASSENGER)
    liked = r.where(named & F.col("Bus_Name").isNotNull() & (F.col("Star_Rating") >= least_stars))
    sets = (liked.groupBy("Name_of_passenger").agg(F.sort_array(F.collect_set("Bus_Name")).alias("buses"))
            .groupBy("buses").agg(F.count(F.lit(1)).alias("n")))
    fans = sets.select("n", F.explode("buses").alias("bus")).groupBy("bus").agg(F.sum("n").alias("passengers"))
    pairs = (sets.select("n", "buses", F.posexplode("buses").alias("at", "one"))
             .select("n", "one", F.explode(F.slice("buses", F.col("at") + 2, F.size("buses"))).alias("two"))
             .groupBy("one", "two").agg(F.sum("n").alias("shared")))
    both = (pairs.join(fans.select(F.col("bus").alias("one"), F.col("passengers").alias("n_one")), "one")
            .join(fans.select(F.col("bus").alias("two"), F.col("passengers").alias("n_two")), "two"))
    lift = F.col("shared") * sets.agg(F.sum("n")).scalar() / (F.col("n_one").cast("double") * F.col("n_two"))
    ways = [F.struct(F.col(a).alias("Bus_Name"), F.col(b).alias("other_bus"), F.col(f"n_{a}").alias("passengers")) for a, b in (("one", "two"), ("two", "one"))]
    return (both.select("shared", lift.alias("lift"), F.inline(F.array(*ways)))
            .select("Bus_Name", "other_bus", "passengers", "shared", (F.col("shared") / F.col("passengers")).alias("share"), "lift"))


ALSO_LIKED_BUSES_SQL = (
    f"WITH {REPAIRED_REVIEWS_CTE}, "
    "likes AS (SELECT DISTINCT Name_of_passenger, Bus_Name FROM R WHERE Name_of_passenger <> 'Unknown Passenger' "
    "AND Bus_Name IS NOT NULL AND Star_Rating >= 4), fans AS (SELECT Bus_Name, count(*) AS n FROM likes GROUP BY 1) "
    "SELECT a.Bus_Name, b.Bus_Name AS other_bus, any_value(f.n) AS passengers, count(*) AS shared, count(*) / any_value(f.n) AS share, "
    "count(*) / any_value(f.n) / (any_value(g.n) / (SELECT count(DISTINCT Name_of_passenger) FROM likes)) AS lift "
    "FROM likes a JOIN likes b ON a.Name_of_passenger = b.Name_of_passenger AND a.Bus_Name <> b.Bus_Name "
    "JOIN fans f ON f.Bus_Name = a.Bus_Name JOIN fans g ON g.Bus_Name = b.Bus_Name GROUP BY 1, 2")


def run_word_star_profile(spark, data_dir):
    return word_star_profile(spread(repaired_reviews(spark, data_dir)), read_table(spark, data_dir, "lexicon"))


def run_aspect_feedback(spark, data_dir):
    return aspect_feedback(spread(repaired_reviews(spark, data_dir)), read_table(spark, data_dir, "lexicon"))


def run_also_liked_buses(spark, data_dir):
    return also_liked_buses(repaired_reviews(spark, data_dir))
