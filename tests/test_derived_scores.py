"""Queries built on the profile scores, checked against row-loop oracles."""

import math
import re
from collections import Counter
from datetime import datetime

import pytest

import brute
from compare import assert_same
from thematica.plans import markup_queries as mq
from thematica.plans import score_queries as sq

DIRS = ["odd_dir", "small_dir"]
PROFILES = ["event", "section", "peak", "signed"]


@pytest.fixture(params=DIRS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def _inputs(data_dir):
    return brute.load(data_dir, "extractions"), brute.load(data_dir, "theme_catalog")


def _day(text):
    if text is None:
        return None
    for pattern, layout in [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y")]:
        if re.fullmatch(pattern, text):
            try:
                return datetime.strptime(text, layout).date()
            except ValueError:
                return None
    return None


def _api_weight(profile, name):
    def has(needle):
        return needle in name.lower()
    if profile == "event":
        return 5.0 * (0.2 if has("catch") else 1) * (2 if has("forecast") else 1)
    catch = 0.002 if profile == "section" else 0.1
    return (catch if has("_catch") else 1) * (3 if has("prop_investmentobj") else 1) * (
        2 if has("prop_principlestrat") else 1)


@pytest.mark.parametrize("profile,query", [
    ("event", sq.score_event_profile_api),
    ("section", sq.score_section_profile_api),
    ("peak", sq.score_peak_profile_api),
])
def test_api_count_profiles_match_brute_force(spark, data_dir, profile, query):
    api, cat = brute.load(data_dir, "api_extractions"), brute.load(data_dir, "theme_catalog")
    names = brute.catalog_names(cat, profile)
    groups = {}
    for r in api.drop_duplicates(["event_id"]).itertuples():
        if r.ticker is None or r.event_date is None:
            continue
        g = groups.setdefault((r.ticker, r.event_date), {"names": [], "scores": {}})
        if r.company_name is not None:
            g["names"].append(r.company_name)
        _, keys = brute.api_topics(r.properties)
        for k, n in Counter(keys or []).items():
            if k in names:
                g["scores"].setdefault(names[k], []).append(n * _api_weight(profile, r.event_name))
    rows = []
    for (ticker, date), g in groups.items():
        for topic in names.values():
            vals = g["scores"].get(topic, [])
            rows.append(dict(ticker=ticker, event_date=date, company_name=max(g["names"], default=None),
                             topic=topic, raw_score=float(sum(vals)), score=max(vals + [0.0])))
    cols = ["ticker", "event_date", "company_name", "topic", "score"]
    if profile != "peak":
        stats = {}
        for r in rows:
            lo, hi = stats.get(r["topic"], (math.inf, -math.inf))
            stats[r["topic"]] = (min(lo, r["raw_score"]), max(hi, r["raw_score"]))
        for r in rows:
            lo, hi = stats[r["topic"]]
            r["score"] = (r["raw_score"] - lo) / (hi - lo) if hi != lo else None
        cols.append("raw_score")
    assert_same(query(spark, data_dir), rows, cols)


def test_detail_scores_match_brute_force(spark, data_dir):
    ext, cat = _inputs(data_dir)
    want = [dict(profile=p, **{k: s[k] for k in ["report_file", "record_no", "main_company", "article_date",
                                                  "topic", "row_score"]})
            for p in PROFILES for s in brute.scored_rows(ext, cat, p)]
    cols = ["profile", "report_file", "record_no", "main_company", "article_date", "topic", "row_score"]
    assert_same(sq.detail_scores(spark, data_dir), want, cols)


def test_compare_profiles_match_brute_force(spark, data_dir):
    ext, cat = _inputs(data_dir)
    merged = {}
    for p in PROFILES:
        df = brute.by_date(ext, cat, p)
        if df.empty:
            continue
        for c, d, t, s in zip(df.main_company, df.article_date, df.topic, df.score):
            merged.setdefault((c, d, t), {})[f"{p}_score"] = s
    want = [dict(main_company=c, article_date=d, topic=t, **{f"{p}_score": v.get(f"{p}_score") for p in PROFILES})
            for (c, d, t), v in merged.items()]
    cols = ["main_company", "article_date", "topic", "event_score", "section_score", "peak_score", "signed_score"]
    assert_same(sq.compare_profiles(spark, data_dir), want, cols)


def test_normalize_tiers_recodes_once(spark, data_dir):
    ext, cat = _inputs(data_dir)
    agg = brute.by_date(ext, cat, "signed")
    tiers = {3.0: 1.0, 2.0: 0.66, 1.0: 0.33, 0.1: 0.03}
    want = [dict(main_company=c, article_date=d, topic=t, score=s, tier_score=tiers.get(s, s))
            for c, d, t, s in zip(agg.main_company, agg.article_date, agg.topic, agg.score)]
    cols = ["main_company", "article_date", "topic", "score", "tier_score"]
    assert_same(sq.normalize_tiers(spark, data_dir), want, cols)


def test_score_changes_between_dates(spark, data_dir):
    ext, cat = _inputs(data_dir)
    agg = brute.by_date(ext, cat, "signed")
    series = {}
    for c, d, t, s in zip(agg.main_company, agg.article_date, agg.topic, agg.score):
        if _day(d) is not None:
            series.setdefault((c, t), []).append((_day(d), d, s))
    want = []
    for (c, t), points in series.items():
        points.sort(key=lambda p: (p[0], p[1]))
        for (_, pd_, ps), (_, d, s) in zip(points, points[1:]):
            if s != ps:
                want.append(dict(main_company=c, topic=t, article_date=d, prev_article_date=pd_,
                                 score=s, prev_score=ps, change=s - ps))
    cols = ["main_company", "topic", "article_date", "prev_article_date", "score", "prev_score", "change"]
    assert_same(sq.score_changes_between_dates(spark, data_dir), want, cols)


def _flag_rows(ext, cat):
    """Signed-profile rows with flag 1, with the row's polarity."""
    polarity = {(r.report_file, r.record_no): r.polarity for r in brute.distinct_rows(ext).itertuples()}
    rows = brute.scored_rows(ext, cat, "signed")
    for s in rows:
        s["polarity"] = polarity[(s["report_file"], s["record_no"])]
    return rows


def test_theme_trend_monthly(spark, data_dir):
    ext, cat = _inputs(data_dir)
    per = {}
    for s in _flag_rows(ext, cat):
        day = _day(s["article_date"])
        if day is None:
            continue
        g = per.setdefault((s["topic"], f"{day.year:04d}-{day.month:02d}"), {"n": 0, "c": set(), "neg": 0})
        g["n"] += 1
        g["neg"] += s["row_score"] < 0
        if s["main_company"] is not None:
            g["c"].add(s["main_company"])
    want = [dict(topic=t, month=m, n_rows=g["n"], n_companies=len(g["c"]), n_negative=g["neg"])
            for (t, m), g in per.items()]
    assert_same(sq.theme_trend_monthly(spark, data_dir), want,
                ["topic", "month", "n_rows", "n_companies", "n_negative"])


def test_polarity_by_theme(spark, data_dir):
    ext, cat = _inputs(data_dir)
    per = {}
    for s in _flag_rows(ext, cat):
        p = s["polarity"]
        kind = ("n_positive" if p == "POSITIVE" else "n_negative" if p == "NEGATIVE"
                else "n_blank" if p is None or p.strip() == "" else "n_other")
        g = per.setdefault(s["topic"], Counter())
        g[kind] += 1
    want = [dict(topic=t, **{k: g[k] for k in ["n_positive", "n_negative", "n_blank", "n_other"]})
            for t, g in per.items()]
    assert_same(sq.polarity_by_theme(spark, data_dir), want,
                ["topic", "n_positive", "n_negative", "n_blank", "n_other"])


def test_theme_cooccurrence(spark, data_dir):
    ext = brute.load(data_dir, "extractions")
    pairs = Counter()
    for r in brute.distinct_rows(ext).itertuples():
        topics = sorted({t for t, _ in brute.row_hits(r.extraction, r.annotated_sentence)})
        for i, a in enumerate(topics):
            for b in topics[i + 1:]:
                pairs[(a, b)] += 1
    want = [dict(topic_a=a, topic_b=b, n_rows=n) for (a, b), n in pairs.items()]
    assert_same(mq.theme_cooccurrence(spark, data_dir), want, ["topic_a", "topic_b", "n_rows"])
