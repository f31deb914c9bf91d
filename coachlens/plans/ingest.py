"""Jobs from captures to the loaded table: checkpoint, resume, clean, load, merge, export.

Each ``run_*`` job reads the tables of ``data_dir`` and writes only under the
shared folder of the session (``spark.checkpoint.dir``), in a new subfolder
per run, then returns what it wrote as read back.
"""

from __future__ import annotations

from coachlens.operators import capture
from coachlens.operators.checkpoint import append_new_routes, read_checkpoint, replace_table, resume_capture_by_route
from coachlens.operators.clean import clean_reviews, cleaning_fill_report
from coachlens.operators.store import load_review_store, upsert_review_store
from coachlens.session import new_work_path
from coachlens.sources.csv import export_reviews_csv
from coachlens.sources.tables import read_table, review_store, spread


def _captures(spark, data_dir):
    return (read_table(spark, data_dir, "bus_cards"), read_table(spark, data_dir, "rating_labels"),
            read_table(spark, data_dir, "review_cards"))


def run_extract_route_links(spark, data_dir):
    return capture.extract_route_links(read_table(spark, data_dir, "listing_pages"))


def run_bus_rating_categories(spark, data_dir):
    cards, labels, _ = _captures(spark, data_dir)
    return capture.bus_rating_categories(cards, labels)


def run_capture_completeness(spark, data_dir):
    cards, _, reviews = _captures(spark, data_dir)
    return capture.capture_completeness(cards, reviews)


def run_routes_without_buses(spark, data_dir):
    return capture.routes_without_buses(read_table(spark, data_dir, "listing_pages"),
                                        read_table(spark, data_dir, "bus_cards"))


def run_capture_to_review_rows(spark, data_dir):
    """Build review rows from the captures and append them to a new checkpoint, route by route."""
    rows = capture.build_review_rows(*_captures(spark, data_dir))
    path = new_work_path(spark, "review_rows_checkpoint")
    append_new_routes(spark, rows, path)
    return read_checkpoint(spark, path, rows.schema).select(*capture.REVIEW_ROW_COLUMNS)


def run_resume_capture_by_route(spark, data_dir):
    """The checkpoint table after adding the captures' routes it does not hold yet."""
    existing = read_table(spark, data_dir, "review_rows")
    return resume_capture_by_route(existing, capture.build_review_rows(*_captures(spark, data_dir)))


def run_cleaning_fill_report(spark, data_dir):
    return cleaning_fill_report(read_table(spark, data_dir, "review_rows"))


def clean_to_table(spark, data_dir):
    """Clean the checkpoint rows and write the clean table and its fill report; return the table."""
    rows = spread(read_table(spark, data_dir, "review_rows"))
    path = new_work_path(spark, "clean_reviews")
    cleaning_fill_report(rows).write.parquet(f"{path}/fill_report")
    clean_reviews(rows, read_table(spark, data_dir, "lexicon")).write.parquet(f"{path}/reviews")
    return spark.read.parquet(f"{path}/reviews")


def run_clean_reviews(spark, data_dir):
    return clean_to_table(spark, data_dir)


# Committed appends when loading the review table, however many rows it has.
LOAD_BATCHES = 8


def run_load_review_store(spark, data_dir):
    """Load the clean rows into a new review table in batches; a second load adds nothing."""
    clean = clean_to_table(spark, data_dir)
    return load_review_store(spark, clean, new_work_path(spark, "review_store"), batch_rows=clean.count() // LOAD_BATCHES + 1)


def run_upsert_review_store(spark, data_dir):
    """Merge freshly cleaned reviews into the stored table by review content."""
    clean = clean_to_table(spark, data_dir)
    return upsert_review_store(spark, review_store(spark, data_dir), clean, new_work_path(spark, "review_store_merged"))


def run_write_reviews_csv(spark, data_dir):
    return export_reviews_csv(spark, review_store(spark, data_dir), new_work_path(spark, "review_store_csv"))


def refresh_reviews(spark, bus_cards, rating_labels, review_cards, lexicon, store, path):
    """Bring all captured reviews into the review table at ``path``, which begins as ``store``, and return the table.

    Every bus and route counts, also routes captured before. The built rows,
    the fill report, the clean rows and the merged table are each written
    whole before they count. A run that was stopped can be started again with
    the same ``path``; reviews are neither lost nor doubled.
    """
    rows = replace_table(spark, capture.build_review_rows(bus_cards, rating_labels, review_cards, per_route=None), f"{path}/review_rows")
    replace_table(spark, cleaning_fill_report(rows), f"{path}/fill_report")
    clean = replace_table(spark, clean_reviews(rows, lexicon), f"{path}/clean_reviews")
    return upsert_review_store(spark, store, clean, f"{path}/review_store")


def run_refresh_reviews_from_captures(spark, data_dir):
    return refresh_reviews(spark, *_captures(spark, data_dir), read_table(spark, data_dir, "lexicon"), review_store(spark, data_dir),
                           new_work_path(spark, "refreshed_reviews"))
