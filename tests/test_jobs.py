"""Scheduled jobs: what they write equals the queries over the same tables."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

import brute
from compare import assert_same
from thematica import jobs
from thematica.plans import api_queries, score_queries
from thematica.session import shared_dir
from thematica.sources import tables
from thematica.sources.export import write_quoted_csv


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def read_csv(folder):
    rows = []
    for path in glob.glob(os.path.join(folder, "*.csv")):
        with open(path, newline="", encoding="utf-8") as lines:
            rows += csv.DictReader(lines)
    return rows


def test_score_job_writes_scores_and_matrix(spark, small_dir, out):
    jobs.score(spark, small_dir, out)
    cols = ["main_company", "article_date", "topic", "score"]
    assert_same(spark.read.parquet(out + "/aggregate"), score_queries.aggregate_signed_by_date(spark, small_dir), cols)
    want = score_queries.score_signed_profile(spark, small_dir)
    assert_same(spark.read.parquet(out + "/aggregate_with_evidence"), want, [*cols, "evidence"])
    matrix = {(r["main_company"], r["article_date"], t): float(s) for r in read_csv(out + "/matrix_csv")
              for t, s in r.items() if t not in cols and not t.endswith("_text")}
    assert matrix == {(r.main_company, r.article_date, r.topic): r.score for r in want.collect()}


def test_api_scores(spark, small_dir, out):
    jobs.score_api(spark, small_dir, out, "event")
    want = score_queries.score_event_profile_api(spark, small_dir)
    assert_same(spark.read.parquet(out + "/aggregate"), want, want.columns)
    sums = (spark.read.parquet(out + "/detail").where("ticker is not null and event_date is not null")
            .groupBy("ticker", "event_date", "topic").agg(F.sum("row_score").alias("raw_score")))
    assert_same(sums, want.where("raw_score != 0"), ["ticker", "event_date", "topic", "raw_score"])
    bad = {r.event_id for r in brute.load(small_dir, "api_extractions").itertuples()
           if not brute.api_topics(r.properties)[0]}
    assert {r.event_id for r in spark.read.parquet(out + "/quarantine").collect()} == bad


def test_jobs_leave_no_intermediate_tables(spark, small_dir, out):
    before = set(os.listdir(shared_dir(spark)))
    with pytest.raises(SystemExit):
        jobs.main(["unknown"])
    jobs.main(["reports", small_dir, out])
    assert set(os.listdir(shared_dir(spark))) == before
    assert spark.read.parquet(out + "/signed/aggregate_with_evidence").count() > 0


def test_fund_themes(spark, small_dir, out):
    jobs.funds(spark, small_dir, out)
    want = score_queries.fund_theme_report(spark, small_dir)
    assert_same(spark.read.parquet(out + "/fund_themes"), want, want.columns)
    assert len(read_csv(out + "/fund_themes_csv")) == want.count()


def test_matrix_columns_follow_the_catalog_keys(spark):
    catalog = spark.createDataFrame([("event", "topic_b", "alpha ", True), ("event", "topic_A", "zeta", True),
                                     ("event", "topic_c", "left out", False)],
                                    "profile string, topic string, display_name string, exported boolean")
    scores = spark.createDataFrame([("x", "alpha", 1.0), ("x", "zeta", 2.0)], "main_company string, topic string, score double")
    assert jobs.score_matrix(scores, catalog, "event", ["main_company"], False).columns == ["main_company", "zeta", "alpha"]


@pytest.mark.parametrize("table", ["extractions", "annotator_results"])
def test_csv_deliveries_become_tables(spark, odd_dir, out, table):
    rows = tables.read_table(spark, odd_dir, table)
    # Made-up text with everything that quoting has to protect.
    text, number = (("annotated_sentence", "record_no") if table == "extractions" else ("annotated_text", "row_no"))
    long_in_one = F.expr(f"repeat('x', if({number} = 1, 100000, 1))")
    rows = rows.withColumn(text, F.concat(F.lit(' a, "b"\n""c\\" '), text, long_in_one, F.lit('"')))
    write_quoted_csv(rows, out + "/csv", header=table == "extractions")
    jobs.import_csv(spark, out + "/csv", out, table)
    want = rows.select(*[F.when(F.col(c).cast("string") != "", F.col(c)).alias(c) for c in rows.columns])
    got = tables.read_table(spark, out, table)
    assert got.count() == want.count()
    assert_same(got, want, want.columns)


def test_api_deliveries_merge_by_event(spark, small_dir, out):
    events = api_queries.ingest_api_extractions(spark, small_dir)
    half = F.pmod(F.xxhash64("event_id"), F.lit(2)) == 0
    stale = events.withColumn("event_name", F.lit("old")).withColumn(
        "received_at", F.col("received_at") - F.expr("interval 1 day"))
    stored = api_queries.merge_events(None, stale.where(half))
    merged = api_queries.merge_events(stored, events)
    assert_same(merged, events, events.columns)
    assert_same(api_queries.merge_events(events, stale.where(half)), events, events.columns)
    jobs.api(spark, small_dir, out)
    jobs.api(spark, small_dir, out)
    assert_same(spark.read.parquet(out + "/clean"), events.where("parsed"), events.columns)
