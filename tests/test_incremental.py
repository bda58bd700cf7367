"""Incremental jobs: batches in any order, applied again or stopped half-way."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from thematica.operators import scoring
from thematica.plans import incremental_jobs as inc
from thematica.sources import tables
from thematica.sources.batchlog import BatchLog, read_latest, replace_table


def two_batches(df):
    first = df.agg(F.min("report_file")).first()[0]
    return df.where(F.col("report_file") == first), df.where(F.col("report_file") != first)


@pytest.fixture
def stopped_commit(monkeypatch):
    """Makes the next commit fail, as if the job were stopped after writing its data."""
    commit = BatchLog.commit

    def stop_once(log, batch, covers=None):
        monkeypatch.setattr(BatchLog, "commit", commit)
        raise KeyboardInterrupt

    return lambda: monkeypatch.setattr(BatchLog, "commit", stop_once)


def test_event_scores_survive_a_stop(spark, small_dir, tmp_path, stopped_commit):
    store, catalog = str(tmp_path), tables.theme_catalog(spark, small_dir)
    rows = tables.extractions(spark, small_dir)
    rows = rows.withColumn("report_file", F.concat("report_file", F.col("record_no") % 5))
    first, second = two_batches(rows)
    assert inc.apply_event_batch(spark, first, catalog, store)
    before = inc.event_scores(spark, store).collect()
    stopped_commit()
    with pytest.raises(KeyboardInterrupt):
        inc.apply_event_batch(spark, second, catalog, store)
    cols = ["main_company", "article_date", "topic", "raw_score", "score"]
    assert_same(inc.event_scores(spark, store), [r.asDict() for r in before], cols)
    assert inc.apply_event_batch(spark, second, catalog, store)
    assert not inc.apply_event_batch(spark, first, catalog, store)
    assert_same(inc.event_scores(spark, store), scoring.score_extractions(rows, catalog, "event"), cols)


def test_batches_write_in_proportion_and_compact(spark, small_dir, tmp_path):
    store, catalog = str(tmp_path), tables.theme_catalog(spark, small_dir)
    rows = tables.extractions(spark, small_dir).withColumn(
        "report_file", F.when(F.col("record_no") < 5, "small.csv").otherwise("large.csv"))
    small, large = rows.where("report_file = 'small.csv'"), rows.where("report_file = 'large.csv'")
    want = scoring.score_extractions(rows, catalog, "signed")
    inc.apply_signed_batch(spark, large, catalog, store)
    inc.apply_signed_batch(spark, small, catalog, store)
    sizes = [r["count"] for r in spark.read.parquet(store + "/data").groupBy("batch").count().collect()]
    topics = scoring.exported_topics(catalog, "signed").count()
    assert min(sizes) <= small.select("main_company", "article_date").distinct().count() * topics < max(sizes)
    assert_same(inc.signed_scores(spark, store), want, want.columns)
    inc.compact_signed_scores(spark, store)
    assert BatchLog(spark, store).live().count() == 1
    assert not inc.apply_signed_batch(spark, small, catalog, store)
    assert_same(inc.signed_scores(spark, store), want, want.columns)


def test_readers_keep_the_old_table_until_the_new_one_is_complete(spark, tmp_path, stopped_commit):
    table = str(tmp_path)
    replace_table(spark.range(3), table)
    open_reader = read_latest(spark, table)
    stopped_commit()
    with pytest.raises(KeyboardInterrupt):
        replace_table(spark.range(5), table)
    assert read_latest(spark, table).count() == 3
    replace_table(spark.range(7), table)
    assert read_latest(spark, table).count() == 7
    assert open_reader.count() == 3
