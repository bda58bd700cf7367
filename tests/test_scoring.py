import math
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

import brute
from compare import assert_same

from thematica.plans import markup_queries as mq
from thematica.plans import score_queries as sq

DIRS = ["odd_dir", "small_dir"]


@pytest.fixture(params=DIRS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_topic_hits_match_brute_force(spark, data_dir):
    ext = brute.load(data_dir, "extractions")
    want = []
    for r in brute.distinct_rows(ext).itertuples():
        for (topic, scope), n in brute.row_hits(r.extraction, r.annotated_sentence).items():
            want.append(dict(report_file=r.report_file, record_no=r.record_no, topic=topic,
                             scope=scope, n_elements=n))
    got = mq.topic_hits(spark, data_dir)
    assert_same(got, want, ["report_file", "record_no", "topic", "scope", "n_elements"])


@pytest.mark.parametrize("profile,query", [
    ("event", sq.score_event_profile),
    ("section", sq.score_section_profile),
    ("peak", sq.score_peak_profile),
    ("signed", sq.aggregate_signed_by_date),
])
def test_profiles_match_brute_force(spark, data_dir, profile, query):
    ext, cat = brute.load(data_dir, "extractions"), brute.load(data_dir, "theme_catalog")
    want = brute.by_date(ext, cat, profile)
    cols = ["main_company", "article_date", "topic", "score"]
    if profile in ("event", "section"):
        cols.append("raw_score")
    if profile in ("section", "peak"):
        want = brute.with_sentence_evidence(want, ext, cat, profile)
        cols.append("evidence")
    assert_same(query(spark, data_dir), want, cols)


def test_signed_profile_first_date_and_snippets(spark, data_dir):
    ext, cat = brute.load(data_dir, "extractions"), brute.load(data_dir, "theme_catalog")
    want = brute.signed_first_date(ext, cat)
    got = sq.score_signed_profile(spark, data_dir)
    assert_same(got, want, ["main_company", "article_date", "topic", "score", "evidence"])


def test_normalised_scores_lie_in_unit_interval(spark, small_dir):
    df = sq.score_event_profile(spark, small_dir)
    bad = df.where(F.col("score").isNotNull() & ((F.col("score") < 0) | (F.col("score") > 1)))
    assert bad.count() == 0


def test_results_survive_repartitioning(spark, small_dir, tmp_path):
    """The same input split differently gives the same scores."""
    src = spark.read.parquet(f"{small_dir}/extractions.parquet").repartition(7, "main_company")
    for name in ["theme_catalog", "extractions"]:
        frame = src if name == "extractions" else spark.read.parquet(f"{small_dir}/{name}.parquet")
        frame.write.parquet(str(tmp_path / f"{name}.parquet"))
    cols = ["main_company", "article_date", "topic", "score"]
    assert_same(sq.aggregate_signed_by_date(spark, str(tmp_path)),
                sq.aggregate_signed_by_date(spark, small_dir), cols)


def test_api_profiles_match_brute_force(spark, data_dir):
    api, cat = brute.load(data_dir, "api_extractions"), brute.load(data_dir, "theme_catalog")
    api = api.drop_duplicates(["event_id"])
    names = brute.catalog_names(cat, "signed")
    groups = {}
    for r in api.itertuples():
        if r.ticker is None or r.event_date is None:
            continue
        g = groups.setdefault((r.ticker, r.event_date), {"names": [], "scores": {}})
        if r.company_name is not None:
            g["names"].append(r.company_name)
        ok, keys = brute.api_topics(r.properties)
        w = {"OS IS Investment Objective": 1.0, "OS IS short name": 1.0,
             "OS IS Principle Strategy": 0.6}.get(r.event_name, 0.03)
        w *= -1 if "prop_negation_event" in r.event_name.lower() else 1
        for k in set(keys or []):
            if k in names:
                g["scores"].setdefault(names[k], []).append(w)
    want = []
    for (ticker, date), g in groups.items():
        for topic in names.values():
            vals = g["scores"].get(topic, []) + [0.0]
            hi, lo = max(vals), min(vals)
            want.append(dict(ticker=ticker, event_date=date, company_name=max(g["names"], default=None),
                             topic=topic, score=lo if abs(lo) > hi else hi))
    got = sq.score_signed_profile_api(spark, data_dir)
    assert_same(got, want, ["ticker", "event_date", "company_name", "topic", "score"])


def test_evidence_by_date_uses_rows_of_the_same_date(spark, data_dir):
    ext, cat = brute.load(data_dir, "extractions"), brute.load(data_dir, "theme_catalog")
    want = brute.by_date(ext, cat, "signed")
    per = {}
    for s in brute.scored_rows(ext, cat, "signed"):
        per.setdefault((s["main_company"], s["article_date"], s["topic"]), []).append(s)
    evidence = []
    for c, d, t, score in zip(want.main_company, want.article_date, want.topic, want.score):
        if score == 0:
            evidence.append("")
        else:
            b = brute.best_row(per[(c, d, t)], score > 0)
            evidence.append(brute.snippet(b["sentence"], b["extraction"]))
    want["evidence"] = evidence
    got = sq.evidence_by_date(spark, data_dir)
    assert_same(got, want, ["main_company", "article_date", "topic", "score", "evidence"])


def _calendar_day(text):
    for pattern, layout in [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y")]:
        if re.fullmatch(pattern, text):
            try:
                return datetime.strptime(text, layout).date()
            except ValueError:
                return None
    return None


def test_exposure_drift_matches_brute_force(spark, data_dir):
    ext, cat = brute.load(data_dir, "extractions"), brute.load(data_dir, "theme_catalog")
    agg = brute.by_date(ext, cat, "signed")
    vectors = {}
    for c, d, t, score in zip(agg.main_company, agg.article_date, agg.topic, agg.score):
        if _calendar_day(d) is not None:
            vectors.setdefault(c, {}).setdefault(d, {})[t] = score
    want = []
    for c, by_date in vectors.items():
        dates = sorted(by_date, key=lambda d: (_calendar_day(d), d))
        for prev, cur in zip(dates, dates[1:]):
            a, b = by_date[cur], by_date[prev]
            dot = sum(a[t] * b.get(t, 0.0) for t in a)
            na, nb = math.sqrt(sum(v * v for v in a.values())), math.sqrt(sum(v * v for v in b.values()))
            want.append(dict(main_company=c, article_date=cur, prev_article_date=prev,
                             n_themes=sum(v != 0 for v in a.values()),
                             n_prev_themes=sum(v != 0 for v in b.values()),
                             cosine_distance=1.0 - dot / (na * nb) if na > 0 and nb > 0 else None))
    got = sq.exposure_drift(spark, data_dir)
    assert_same(got, want, ["main_company", "article_date", "prev_article_date", "n_themes",
                            "n_prev_themes", "cosine_distance"])


def _signed_extreme(values):
    hi, lo = max(values + [0.0]), min(values + [0.0])
    return lo if abs(lo) > hi else hi


def test_api_vs_batch_agreement_matches_brute_force(spark, data_dir):
    ext, cat = brute.load(data_dir, "extractions"), brute.load(data_dir, "theme_catalog")
    corpus, api = brute.load(data_dir, "fund_corpus"), brute.load(data_dir, "api_extractions")
    names = brute.catalog_names(cat, "signed")
    per_org = {}
    for org, ticker in zip(corpus.organization_name, corpus.ticker):
        if ticker is not None:
            per_org.setdefault(org, set()).add(ticker)
    ticker_of = {org: next(iter(ts)) for org, ts in per_org.items() if len(ts) == 1}

    batch = {}
    for c, d in zip(ext.main_company, ext.article_date):
        if c in ticker_of and d is not None and _calendar_day(d) is not None:
            batch.setdefault((ticker_of[c], _calendar_day(d)), {})
    for s in brute.scored_rows(ext, cat, "signed"):
        c, d = s["main_company"], s["article_date"]
        if c in ticker_of and d is not None and _calendar_day(d) is not None:
            batch[(ticker_of[c], _calendar_day(d))].setdefault(s["topic"], []).append(s["row_score"])

    feed = {}
    for r in api.drop_duplicates(["event_id"]).itertuples():
        head = (r.event_date or "")[:10]
        day = _calendar_day(head) if re.fullmatch(r"\d{4}-\d{2}-\d{2}", head) else None
        if r.ticker is None or day is None:
            continue
        g = feed.setdefault((r.ticker, day), {})
        ok, keys = brute.api_topics(r.properties)
        w = {"OS IS Investment Objective": 1.0, "OS IS short name": 1.0,
             "OS IS Principle Strategy": 0.6}.get(r.event_name, 0.03)
        w *= -1 if "prop_negation_event" in r.event_name.lower() else 1
        for k in set(keys or []):
            if k in names:
                g.setdefault(names[k], []).append(w)

    want = []
    for t, day in set(batch) | set(feed):
        for topic in names.values():
            b = _signed_extreme(batch[(t, day)].get(topic, [])) if (t, day) in batch else None
            a = _signed_extreme(feed[(t, day)].get(topic, [])) if (t, day) in feed else None
            status = ("api_only" if b is None else "batch_only" if a is None
                      else "agree" if abs(a - b) <= 1e-9 else "differ")
            want.append(dict(ticker=t, day=day, topic=topic, batch_score=b, api_score=a,
                             difference=None if a is None or b is None else a - b, status=status))
    got = sq.api_vs_batch_agreement(spark, data_dir)
    assert_same(got, want, ["ticker", "day", "topic", "batch_score", "api_score", "difference", "status"])
