"""Inputs that are longer, larger or laid out otherwise than the small test tables."""

import pytest
from pyspark.sql import functions as F

from coachlens.operators.capture import extract_route_links
from coachlens.operators.clean import clean_reviews
from coachlens.operators.repair import read_side_repair
from coachlens.operators.store import load_review_store, merge_by_content, to_store_types
from coachlens.plans import catalog, streams
from coachlens.plans.search import FilterSpec, filtered_search
from coachlens.session import new_work_path
from coachlens.sources.tables import bounded_scan, read_table, review_store


@pytest.mark.parametrize("run", [streams.run_stream_monthly_reviews, streams.run_stream_capture_daily_counts,
                                 streams.run_stream_route_sentiment_counts, streams.run_stream_review_rows_to_store])
def test_streams_read_folder_tables_like_single_files(spark, small_dir, run):
    folder = new_work_path(spark, "folder-tables")
    read_table(spark, small_dir, "review_rows").repartition(3).write.parquet(f"{folder}/review_rows.parquet")
    read_table(spark, small_dir, "lexicon").write.parquet(f"{folder}/lexicon.parquet")
    expected, got = run(spark, small_dir), run(spark, folder)
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_long_and_unclosed_tags_are_read(spark):
    # Made-up markup: one very long unquoted address and one tag that never ends.
    long = f"<a class=route_link href={'x' * 100_000}>Far Town</a>"
    pages = spark.createDataFrame([(1, long), (2, "<a class=route_link href=" + "y" * 100_000)], "page_id long, html string")
    rows = extract_route_links(pages).collect()
    assert [(r.page_id, r.route, len(r.href)) for r in rows] == [(1, "Far Town", 100_000)]


def test_load_stopped_half_way_ends_with_the_clean_rows(spark, small_dir):
    rows, lexicon = read_table(spark, small_dir, "review_rows"), read_table(spark, small_dir, "lexicon")
    path = new_work_path(spark, "half-load")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    load_review_store(spark, clean_reviews(rows, lexicon).where("review_id <= 200"), path)
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        clean = clean_reviews(rows.repartition(5), lexicon)
        loaded = load_review_store(spark, clean, path)
        expected = to_store_types(clean)
        assert loaded.count() == expected.count()
        assert loaded.exceptAll(expected).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_merge_compares_long_names_uncut(spark, small_dir):
    one = review_store(spark, small_dir).limit(1).withColumn("Bus_Name", F.repeat(F.lit("n"), 300))
    merged = merge_by_content(one, one)
    assert merged.select(F.length("Bus_Name")).collect() == [(300,)]


def test_search_tests_reach_the_scan(spark, small_dir):
    found = filtered_search(read_side_repair(review_store(spark, small_dir)), FilterSpec(metric_min={"AC": 2}))
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = found._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(Star_Rating" in plan and "GreaterThanOrEqual(AC" in plan


def test_named_runner_gives_the_rows_of_the_named_query(spark, small_dir):
    named = catalog.run_named_query_runner(spark, small_dir, "Top 10 buses by punctuality")
    assert named.collect() == catalog.run_top_buses_punctuality(spark, small_dir).collect() != []


def test_bounded_scan_takes_unchanged_rows(spark, small_dir):
    reviews = review_store(spark, small_dir)
    taken = bounded_scan(reviews, 50)
    assert taken.count() == taken.select("review_id").distinct().count() == 50
    assert taken.exceptAll(reviews).count() == 0
    assert bounded_scan(reviews, 10**6).count() == reviews.count()
