import os
import tempfile

import pytest
from pyspark.sql import functions as F

from coachlens.operators import capture
from coachlens.operators.checkpoint import append_new_routes, read_checkpoint, resume_capture_by_route
from coachlens.operators.clean import CLEAN_ROWS_SQL, CLEANING_FILL_REPORT_SQL, clean_reviews, cleaning_fill_report
from coachlens.operators.store import MATCH_KEY, load_review_store, merge_by_content, read_store
from coachlens.plans import ingest
from coachlens.schema import REVIEW_STORE, STORE_COLUMNS
from coachlens.sources.csv import export_reviews_csv, read_reviews_csv
from coachlens.sources.tables import read_table, review_store
from tests.compare import assert_same_rows


def _tmp():
    return tempfile.mkdtemp(prefix="coachlens-test-")


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_clean_rows_match_sql_and_ids_are_contiguous(spark, request, which):
    d = request.getfixturevalue(which)
    out = clean_reviews(read_table(spark, d, "review_rows"), read_table(spark, d, "lexicon")).cache()
    assert_same_rows(out.drop("review_id"), d, CLEAN_ROWS_SQL)
    n = out.count()
    ids = out.agg(F.min("review_id"), F.max("review_id"), F.countDistinct("review_id")).first()
    assert tuple(ids) == (1, n, n)
    assert out.columns == STORE_COLUMNS


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_fill_report_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(cleaning_fill_report(read_table(spark, d, "review_rows")), d, CLEANING_FILL_REPORT_SQL)


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_completeness_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert_same_rows(ingest.run_capture_completeness(spark, d), d, capture.CAPTURE_COMPLETENESS_SQL)


def test_checkpoint_append_is_idempotent(spark, odd_dir):
    rows = capture.build_review_rows(read_table(spark, odd_dir, "bus_cards"), read_table(spark, odd_dir, "rating_labels"),
                                     read_table(spark, odd_dir, "review_cards"))
    path = os.path.join(_tmp(), "checkpoint")
    first_routes = rows.select("route").distinct().orderBy("route").limit(3)
    append_new_routes(spark, rows.join(first_routes, "route", "left_semi"), path)
    assert read_checkpoint(spark, path, rows.schema).select("route").distinct().count() == 3
    append_new_routes(spark, rows, path)
    once = read_checkpoint(spark, path, rows.schema)
    assert once.count() == rows.count()
    append_new_routes(spark, rows, path)
    assert read_checkpoint(spark, path, rows.schema).count() == rows.count()


def test_resume_law_rerun_adds_nothing(spark, odd_dir):
    existing = read_table(spark, odd_dir, "review_rows")
    new = capture.build_review_rows(read_table(spark, odd_dir, "bus_cards"), read_table(spark, odd_dir, "rating_labels"),
                                    read_table(spark, odd_dir, "review_cards"))
    once = resume_capture_by_route(existing, new).cache()
    twice = resume_capture_by_route(once, new)
    assert twice.count() == once.count()
    assert once.exceptAll(twice).count() == 0
    held = {r.route for r in existing.select("route").distinct().collect()}
    added = once.count() - existing.count()
    assert added == new.where(~F.col("route").isin(list(held))).count()


def test_resume_from_absent_checkpoint_keeps_all_new_rows(spark, odd_dir):
    empty = read_checkpoint(spark, os.path.join(_tmp(), "nothing-here"))
    new = capture.build_review_rows(read_table(spark, odd_dir, "bus_cards"), read_table(spark, odd_dir, "rating_labels"),
                                    read_table(spark, odd_dir, "review_cards"))
    assert resume_capture_by_route(empty, new).count() == new.count()


def test_load_twice_adds_nothing_and_cuts_lengths(spark):
    long_name = "x" * 300
    rows = [(1, "OP", " r ", long_name, None, 100, 1, 2, 3, 4, 5, 6, 7, 8, "p", None, 4, "t", 0.123456, "Positive" * 10),
            (2, "OP", None, "b", "AC", None, 0, 0, 0, 0, 0, 0, 0, 0, "q", None, 0, None, None, None)]
    clean = spark.createDataFrame(rows, REVIEW_STORE)
    path = os.path.join(_tmp(), "store")
    first = load_review_store(spark, clean, path)
    assert first.count() == 2
    again = load_review_store(spark, clean, path)
    assert again.count() == 2
    got = {r.review_id: r for r in again.collect()}
    assert len(got[1].Bus_Name) == 255 and len(got[1].Sentiment_Label) == 50
    assert got[1].Sentiment_Score == 0.1235 and got[1].Route == " r "


def test_upsert_laws(spark, odd_dir):
    target = review_store(spark, odd_dir)
    source = clean_reviews(read_table(spark, odd_dir, "review_rows"), read_table(spark, odd_dir, "lexicon")).cache()
    merged = merge_by_content(target, source).cache()
    assert merged.columns == STORE_COLUMNS
    assert merged.count() == merged.select(*MATCH_KEY).distinct().count()
    assert merged.select("review_id").distinct().count() == merged.count()
    again = merge_by_content(merged, source)
    assert again.exceptAll(merged).count() == 0 and merged.exceptAll(again).count() == 0
    # keys only in the table keep the row with the smallest id
    key_cols = [F.col(k) for k in MATCH_KEY]
    only_t = target.join(source.select(*MATCH_KEY), [target[k].eqNullSafe(source[k]) for k in MATCH_KEY], "left_anti")
    smallest = only_t.groupBy(*key_cols).agg(F.min("review_id").alias("review_id"))
    kept = only_t.join(smallest, ["review_id"], "left_semi").select(*STORE_COLUMNS)
    assert kept.exceptAll(merged).count() == 0


def test_csv_round_trip_with_odd_rows(spark, odd_dir):
    # Made-up rows with quotes, newlines, blanks, empty texts and nulls.
    rows = [(1, "OP", 'a "quoted" route', "line\nbreak", "  padded  ", 10, 1, 2, 3, 4, 5, 6, 7, 8, "", None, 5,
             "comma, and \"quote\"\nnext", 0.1, "Positive"),
            (2, "OP", None, "", " ", None, None, None, None, None, None, None, None, None, None, None, None, None,
             -0.30000000000000004, None)]
    df = spark.createDataFrame(rows, REVIEW_STORE)
    back = export_reviews_csv(spark, df, os.path.join(_tmp(), "csv"))
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    store = review_store(spark, odd_dir)
    back = export_reviews_csv(spark, store, os.path.join(_tmp(), "csv2"))
    assert back.exceptAll(store).count() == 0 and store.exceptAll(back).count() == 0


def test_read_reviews_csv_edge_file(spark):
    folder = _tmp()
    header = "route,bus_name,bus_type,price,punctuality,cleanliness,staff_behaviour,driving,ac,rest_stop_hygiene," \
             "seat_comfort,live_tracking,name_of_passenger,date_of_review,star_rating,review_text"
    # A made-up checkpoint file: byte-order mark, doubled quotes, a newline inside a field, N/A cells.
    body = ('A to B,"Bus ""one""",AC,"₹1,299",N/A,1,2,3,4,5,6,7,None,01-02-2025,5,"he said ""hi""\nnew line"\n'
            ' C ,,,,,,,,,,,,NA,x,0,nan\n')
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write("﻿" + header + "\n" + body)
    got = read_reviews_csv(spark, folder).collect()
    assert len(got) == 2
    first, second = got if got[0].route == "A to B" else got[::-1]
    assert first.bus_name == 'Bus "one"' and first.price == "₹1,299" and first.punctuality is None
    assert first.name_of_passenger is None and first.review_text == 'he said "hi"\nnew line'
    assert second.route == " C " and second.bus_name is None and second.review_text is None


def test_batched_load_survives_a_stop(spark, odd_dir):
    clean = clean_reviews(read_table(spark, odd_dir, "review_rows"), read_table(spark, odd_dir, "lexicon")).cache()
    n = clean.count()
    path = os.path.join(_tmp(), "store")
    # a load that stopped after the first batches: only ids below 1500 arrived
    load_review_store(spark, clean.where(F.col("review_id") < 1500), path, batch_rows=500)
    assert read_store(spark, path).count() == 1499
    full = load_review_store(spark, clean, path, batch_rows=500)
    assert full.count() == n and full.select("review_id").distinct().count() == n
    again = load_review_store(spark, clean, path, batch_rows=500)
    assert again.count() == n


def test_a_batch_cut_off_while_committing_shows_no_row(spark, odd_dir):
    clean = clean_reviews(read_table(spark, odd_dir, "review_rows"), read_table(spark, odd_dir, "lexicon")).cache()
    path = os.path.join(_tmp(), "store")
    load_review_store(spark, clean.where("review_id <= 100"), path)
    # Spark marks a write as complete after its last file; this one has files but no mark.
    clean.where("review_id > 100").repartition(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/cut-off")
    assert os.listdir(f"{path}/cut-off") and read_store(spark, path).count() == 100
    full = load_review_store(spark, clean, path)
    assert full.count() == clean.count() == full.select("review_id").distinct().count()
