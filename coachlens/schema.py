"""Schemas and fixed value lists of the review tables.

Every read uses one of these explicit schemas; nothing is inferred.
"""

from pyspark.sql import types as T

S, I, L, D, DT, TS = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.DateType(), T.TimestampType()


def _struct(*fields):
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


# The eight per-bus rating columns of the review table, in table order.
METRICS = ["Punctuality", "Cleanliness", "Staff_Behaviour", "Driving", "AC",
           "Rest_stop_hygiene", "Seat_comfort", "Live_tracking"]

# The same columns as the scraper's checkpoint rows name them.
RAW_METRICS = [m.lower() for m in METRICS]

# The sixteen text columns of a scraper checkpoint row, in file order.
RAW_COLUMNS = ["route", "bus_name", "bus_type", "price", *RAW_METRICS,
               "name_of_passenger", "date_of_review", "star_rating", "review_text"]

# Cells that a pandas CSV read turns into missing values (besides the empty cell).
NA_TOKENS = ["#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
             "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"]

# The six bus categories of the search filter.
BUS_CATEGORIES = ["AC Seater", "AC Sleeper", "AC Semi-Sleeper",
                  "Non-AC Seater", "Non-AC Sleeper", "Non-AC Semi-Sleeper"]

LISTING_PAGES = _struct(("page_id", L), ("url", S), ("html", S), ("fetched_at", TS))

BUS_CARDS = _struct(("bus_id", L), ("operator", S), ("route_idx", I), ("route", S), ("card_pos", I),
                    ("bus_name", S), ("bus_type", S), ("price_a", S), ("price_b", S), ("price_c", S),
                    ("review_header", S), ("captured_at", TS))

RATING_LABELS = _struct(("bus_id", L), ("container_rank", I), ("pos", I), ("label_text", S))

REVIEW_CARDS = _struct(("bus_id", L), ("card_pos", I), ("passenger", S), ("date_text", S),
                       ("aria_label", S), ("review_text", S), ("captured_at", TS))

REVIEW_ROWS = _struct(("operator", S), *[(c, S) for c in RAW_COLUMNS], ("captured_at", TS))

# The sixteen scraper columns alone, as a CSV checkpoint file holds them.
RAW_CSV = _struct(*[(c, S) for c in RAW_COLUMNS])

REVIEW_STORE = _struct(("review_id", L), ("operator", S), ("Route", S), ("Bus_Name", S), ("Bus_Type", S),
                       ("Price", I), *[(m, I) for m in METRICS], ("Name_of_passenger", S),
                       ("Date_of_Review", DT), ("Star_Rating", I), ("Review_Text", S),
                       ("Sentiment_Score", D), ("Sentiment_Label", S))

LEXICON = _struct(("token", S), ("valence", D), ("kind", S))

TABLES = {
    "listing_pages": LISTING_PAGES,
    "bus_cards": BUS_CARDS,
    "rating_labels": RATING_LABELS,
    "review_cards": REVIEW_CARDS,
    "review_rows": REVIEW_ROWS,
    "review_store": REVIEW_STORE,
    "lexicon": LEXICON,
}

STORE_COLUMNS = [f.name for f in REVIEW_STORE.fields]
