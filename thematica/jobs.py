"""End-to-end batch jobs that write their tables, for scheduled runs.

Each job reads the input tables from ``data_dir`` and writes its outputs
under ``out_dir``:

* ``score``        - one profile: quarantine, per-row detail, aggregate (with
                     evidence where the profile has it) and, for the signed
                     profile, the wide score matrix as fully quoted CSV.
* ``score-api``    - one profile over API events: quarantine, per-event detail,
                     aggregate and the wide score matrix as quoted CSV.
* ``funds``        - theme table of the funds, as table and quoted CSV.
* ``reports``      - flatten converter reports (table + one quoted CSV file per
                     report with a column per slot), list the files without an empty record, which
                     have no readable sections, then score the rows with the
                     section and signed profiles.  Reads the ``report_lines`` table
                     or, if a path is given in place of a profile, CSV files there.
* ``catalog``      - event-type catalog text file in first-seen order, the
                     annotator quarantine, and the catalogs extended with each
                     entity vocabulary.
* ``extract``      - the extractions table made from annotator output, without a
                     report converter, and the documents that cannot be read.
* ``annotate``     - the filings that wait for an annotation, as quoted CSV for the
                     annotator.
* ``companies``    - the company table that unites all sources' spellings, and the
                     trace of every filing day through the processing stages,
                     and the themes that the API feed showed first.
* ``enrich``       - extractions with ticker and section name (table + CSV),
                     and the fund-metadata-prefixed corpus as quoted CSV.
* ``api``          - merge an API delivery into the stored events by event_id
                     (``events``, see ``BatchLog``), then write the clean table
                     and the quarantine of unparseable events.
* ``validate``     - clean extraction table and quarantine with reasons.

``import-csv CSV_PATH DATA_DIR [TABLE]`` turns CSV result files (``extractions``,
the default) or annotator output (``annotator_results``) into the Parquet table
that the other jobs read.  It fails if DATA_DIR has that table already.

Run as ``python -m thematica.jobs <job> <data_dir> <out_dir> [profile]``.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thematica.operators import markup_rows as mr
from thematica.operators import reports as rp
from thematica.operators import scoring as sc
from thematica.plans import (api_queries, catalog_queries, company_queries, corpus_queries, markup_queries,
                             promise_queries, score_queries)
from thematica.session import build_session, materialize, temporary_tables
from thematica.sources import tables
from thematica.sources.batchlog import BatchLog, read_latest, replace_table
from thematica.sources.csvfiles import scan_report_files
from thematica.sources.export import write_lines, write_quoted_csv, write_table
from thematica.sources.reports import scan_reports


def score_matrix(scores: DataFrame, catalog: DataFrame, profile: str,
                 keys: list[str], with_text: bool) -> DataFrame:
    """Scores pivoted wide: one column per exported topic (in the order of the
    catalog's topic keys, without regard to case), then one ``<topic>_text``
    evidence column per topic."""
    topics = sorted(map(tuple, sc.exported_topics(catalog, profile).collect()), key=lambda t: t[0].lower())
    names = list(dict.fromkeys(name for _, name in topics))
    grouped = scores.groupBy(*keys).pivot("topic", names)
    if not with_text:
        return grouped.agg(F.first("score")).orderBy(*keys)
    # One pivot with two aggregates names its columns <topic>_s and <topic>_t.
    wide = grouped.agg(F.first("score").alias("s"), F.first("evidence").alias("t"))
    return wide.select(*keys, *[F.col(f"`{n}_s`").alias(n) for n in names],
                       *[F.col(f"`{n}_t`").alias(f"{n}_text") for n in names]).orderBy(*keys)


def _score_outputs(ext: DataFrame, cat: DataFrame, profile: str, out: str) -> None:
    write_table(mr.quarantine_bad_markup(ext), os.path.join(out, "quarantine"))
    rows = materialize(sc.extraction_topic_rows(ext), "topic-rows")
    detail = sc.row_scores(rows, cat, sc.PROFILES[profile]).select(
        *mr.ROW_KEY, "main_company", "article_date", "topic", "row_score")
    write_table(detail, os.path.join(out, "detail"))
    if profile == "signed":
        write_table(sc.score_extractions(ext, cat, "signed", topic_rows=rows), os.path.join(out, "aggregate"))
        first = sc.first_date_signed_scores(ext, cat, topic_rows=rows)
        write_table(first, os.path.join(out, "aggregate_with_evidence"))
        write_quoted_csv(score_matrix(first, cat, "signed", sc.BATCH_GROUP, True), os.path.join(out, "matrix_csv"))
    else:
        write_table(sc.score_extractions(ext, cat, profile, topic_rows=rows), os.path.join(out, "aggregate"))


def score(spark: SparkSession, data_dir: str, out_dir: str, profile: str = "signed") -> None:
    _score_outputs(tables.extractions(spark, data_dir), tables.theme_catalog(spark, data_dir), profile, out_dir)


def score_api(spark: SparkSession, data_dir: str, out_dir: str, profile: str = "signed") -> None:
    events, cat = tables.api_extractions(spark, data_dir), tables.theme_catalog(spark, data_dir)
    unparsed = api_queries.clean_api_events(events).where(~F.col("parsed"))
    write_table(unparsed, os.path.join(out_dir, "quarantine"))
    rows = materialize(sc.api_topic_rows(events), "api-topic-rows")
    detail = sc.row_scores(rows, cat, sc.PROFILES[profile]).select(
        "event_id", "company_name", *sc.API_GROUP, "topic", "row_score")
    write_table(detail, os.path.join(out_dir, "detail"))
    aggregate = materialize(sc.score_api(events, cat, profile, topic_rows=rows), "api-scores")
    write_table(aggregate, os.path.join(out_dir, "aggregate"))
    write_quoted_csv(score_matrix(aggregate, cat, profile, [*sc.API_GROUP, "company_name"], False),
                     os.path.join(out_dir, "matrix_csv"))


def funds(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    report = materialize(score_queries.fund_theme_report(spark, data_dir), "fund-themes")
    write_table(report, os.path.join(out_dir, "fund_themes"))
    write_quoted_csv(report, os.path.join(out_dir, "fund_themes_csv"))


def reports(spark: SparkSession, data_dir: str, out_dir: str, csv_path: str | None = None) -> None:
    scanned = scan_report_files(spark, csv_path) if csv_path else scan_reports(tables.report_lines(spark, data_dir))
    records = materialize(scanned, "report-records")
    write_table(rp.files_without_body(records), os.path.join(out_dir, "files_without_empty_record"))
    flat = materialize(rp.flatten_records(records), "flat-reports")
    write_table(flat, os.path.join(out_dir, "flattened"))
    rp.write_report_tables(rp.report_tables(records), os.path.join(out_dir, "report_tables"))
    cat = tables.theme_catalog(spark, data_dir)
    for profile in ("section", "signed"):
        _score_outputs(rp.as_extractions(flat), cat, profile, os.path.join(out_dir, profile))


def catalog(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    built = catalog_queries.build_event_catalog(spark, data_dir)
    write_lines(built, "line", os.path.join(out_dir, "event_types"), order_by=["rank"])
    write_table(catalog_queries.annotator_quarantine(spark, data_dir), os.path.join(out_dir, "quarantine"))
    extended = catalog_queries.extend_event_catalog(spark, data_dir)
    # One text file per vocabulary and input catalog, lines in input order.
    (extended.repartition("vocab", "catalog_file")
     .sortWithinPartitions("vocab", "catalog_file", "line_no")
     .select("vocab", "catalog_file", F.col("extended_line").alias("value"))
     .write.mode("overwrite").partitionBy("vocab", "catalog_file").text(os.path.join(out_dir, "extended")))


def extract(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    rows = catalog_queries.annotations_to_extractions(spark, data_dir)
    missing = [F.lit(None).cast("string").alias(c) for c in tables.EXTRACTION_COLUMNS
               if c not in (*rows.columns, *mr.ROW_KEY)]
    # A document stands for a result file, an element for a record.
    keyed = rows.select("*", F.concat(F.lit("annotator/"), F.col("row_no")).alias("report_file"),
                        F.col("element_no").cast("long").alias("record_no"), *missing)
    write_table(keyed.select(*tables.EXTRACTION_COLUMNS), tables.table_path(out_dir, "extractions"))
    write_table(catalog_queries.annotator_quarantine(spark, data_dir), os.path.join(out_dir, "quarantine"))


def annotate(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_quoted_csv(promise_queries.prepare_annotator_batch(spark, data_dir), os.path.join(out_dir, "annotator_batch_csv"))


def companies(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    write_table(company_queries.build_company_master(spark, data_dir), os.path.join(out_dir, "companies"))
    write_table(company_queries.trace_filings(spark, data_dir), os.path.join(out_dir, "filing_trace"))
    write_table(company_queries.early_theme_signals(spark, data_dir), os.path.join(out_dir, "early_signals"))


def enrich(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    enriched = corpus_queries.enriched_extractions(spark, data_dir)
    write_table(enriched, os.path.join(out_dir, "enriched"))
    write_quoted_csv(enriched, os.path.join(out_dir, "enriched_csv"))
    write_quoted_csv(corpus_queries.prepend_fund_metadata(spark, data_dir), os.path.join(out_dir, "prefixed_corpus_csv"))


def api(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    stored = os.path.join(out_dir, "events")
    delivered = api_queries.ingest_api_extractions(spark, data_dir)
    replace_table(api_queries.merge_events(BatchLog(spark, stored).latest(), delivered), stored)
    clean = read_latest(spark, stored)
    write_table(clean.where(F.col("parsed")), os.path.join(out_dir, "clean"))
    write_table(clean.where(~F.col("parsed")), os.path.join(out_dir, "quarantine"))


def validate(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    checked = markup_queries.validate_extractions(spark, data_dir).select(*mr.ROW_KEY, "valid", "reasons")
    # Copies of a row are identical, so one row per key is the row; the
    # verdict is joined once and the result written once for both splits.
    ext = tables.extractions(spark, data_dir).dropDuplicates(mr.ROW_KEY)
    rows = materialize(ext.join(checked, mr.ROW_KEY), "validated")
    write_table(rows.where(F.col("valid")).drop("valid", "reasons"), os.path.join(out_dir, "clean"))
    write_table(rows.where(~F.col("valid")).drop("valid"), os.path.join(out_dir, "quarantine"))


def import_csv(spark: SparkSession, csv_path: str, data_dir: str, table: str = "extractions") -> None:
    tables.csv_table(spark, csv_path, table).write.parquet(tables.table_path(data_dir, table))


JOBS = {"score": score, "score-api": score_api, "funds": funds, "reports": reports, "catalog": catalog,
        "extract": extract, "annotate": annotate, "companies": companies, "enrich": enrich, "api": api,
        "validate": validate, "import-csv": import_csv}


def main(argv: list[str]) -> None:
    if len(argv) < 3 or argv[0] not in JOBS:
        raise SystemExit(f"usage: python -m thematica.jobs {{{','.join(JOBS)}}} DATA_DIR OUT_DIR [PROFILE]")
    spark = build_session()
    with temporary_tables(spark):
        JOBS[argv[0]](spark, *argv[1:])


if __name__ == "__main__":
    main(sys.argv[1:])
