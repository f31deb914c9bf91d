"""Full-text search over the reviews, ranked by BM25.

The review table is read twice: once for the number of reviews, their mean
length and how many hold each search word, then to score every review. Both
times each task handles its own rows. Only sums and the best k rows leave it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlens.operators.clean import NO_REVIEW
from coachlens.operators.ranking import top_k
from coachlens.operators.repair import REPAIRED_REVIEWS_CTE
from coachlens.plans.dashboard import repaired_reviews
from coachlens.plans.sqltext import ranked

#: Words are runs of letters, combining marks and decimal digits of any script.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
DEFAULT_SEARCH = "AC not working"
#: How soon further occurrences of a word stop counting, and how much long reviews are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75
RESULT = ["review_id", "Bus_Name", "Route", "Star_Rating", "Date_of_Review", "Review_Text", "score"]


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def review_text_search(r: DataFrame, search: str = DEFAULT_SEARCH, k: int = 20) -> DataFrame:
    """The k reviews that match the words of ``search`` best. A search text without words matches nothing."""
    terms = r.sparkSession.range(1).select(F.array_distinct(words_of(F.lit(search)))).first()[0]
    reviews = r.where(F.col("Review_Text").isNotNull() & (F.col("Review_Text") != NO_REVIEW)).withColumn("words", words_of(F.col("Review_Text")))
    length = F.size("words")
    times = [length - F.size(F.array_remove("words", term)) for term in terms]
    counted = reviews.select("*", length.alias("length"), *[c.alias(f"times_{i}") for i, c in enumerate(times)]).drop("words")

    totals = counted.agg(F.struct(F.count(F.lit(1)).alias("reviews"), F.avg("length").alias("mean_length"),
                                  *[F.count_if(F.col(f"times_{i}") > 0).alias(f"holding_{i}") for i in range(len(terms))])).scalar()
    held_back = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / totals["mean_length"])
    score = F.lit(0.0)
    for i in range(len(terms)):
        holding, n = totals[f"holding_{i}"], F.col(f"times_{i}")
        rarity = F.log(1 + (totals["reviews"] - holding + 0.5) / (holding + 0.5))
        score = score + rarity * (SATURATION + 1) * n / (n + held_back)
    found = F.lit(False)
    for i in range(len(terms)):
        found = found | (F.col(f"times_{i}") > 0)
    matches = counted.where(found).withColumn("score", F.round(score, 6)).select(*RESULT)
    return top_k(matches, [F.desc("score"), F.asc("review_id")], k)


# The search words are 'ac', 'not' and 'working'.
REVIEW_TEXT_SEARCH_SQL = (
    f"WITH {REPAIRED_REVIEWS_CTE}, "
    "D AS (SELECT *, regexp_extract_all(lower(Review_Text), '[\\p{L}\\p{M}\\p{Nd}]+') AS words FROM R "
    "WHERE Review_Text IS NOT NULL AND Review_Text <> 'No Review Provided'), "
    "Q AS (SELECT unnest(['ac', 'not', 'working']) AS q), "
    "T AS (SELECT count(*) AS reviews, avg(len(words)) AS mean_length FROM D), "
    "H AS (SELECT q, count(*) AS holding FROM Q JOIN D ON list_contains(words, q) GROUP BY q), "
    "S AS (SELECT review_id, sum(ln(1 + (reviews - holding + 0.5) / (holding + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * n / mean_length)) AS score "
    "FROM (SELECT review_id, q, len(words) AS n, len(list_filter(words, lambda w: w = q)) AS f FROM D JOIN Q ON list_contains(words, q)) "
    "JOIN H USING (q) CROSS JOIN T GROUP BY review_id) "
    + ranked("SELECT review_id, Bus_Name, Route, Star_Rating, Date_of_Review, Review_Text, round(score, 6) AS score FROM S JOIN D USING (review_id)",
             "score DESC, review_id", 20))


def run_review_text_search(spark, data_dir):
    return review_text_search(repaired_reviews(spark, data_dir))
