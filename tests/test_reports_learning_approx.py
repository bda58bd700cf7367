"""End-to-end report flows, fund tables, approximate answers and learned models."""

import math
import re
from datetime import datetime, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from compare import assert_same, rows_of
from thematica.operators import similarity
from thematica.plans import api_queries as aq
from thematica.plans import catalog_queries as cq
from thematica.plans import corpus_queries as co
from thematica.plans import learning_queries as lq
from thematica.plans import score_queries as sq

DIRS = ["odd_dir", "small_dir"]


@pytest.fixture(params=DIRS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_fund_theme_report(spark, data_dir):
    ext, cat = brute.load(data_dir, "extractions"), brute.load(data_dir, "theme_catalog")
    master = brute.load(data_dir, "security_master")
    first = brute.signed_first_date(ext, cat)
    want = []
    for ticker, short_name in zip(master.ticker, master.short_name):
        rows = first[(first.main_company == "[TICKER]" + ticker) & (first.score != 0)]
        for r in rows.itertuples():
            want.append(dict(ticker=ticker, short_name=short_name, article_date=r.article_date,
                             topic=r.topic, score=r.score, evidence=r.evidence))
    assert_same(sq.fund_theme_report(spark, data_dir), want,
                ["ticker", "short_name", "article_date", "topic", "score", "evidence"])


def test_prepend_fund_metadata_keeps_every_row(spark, data_dir):
    corpus, master = brute.load(data_dir, "fund_corpus"), brute.load(data_dir, "security_master")
    meta = {t: (n, d) for t, n, d in zip(master.ticker, master.short_name, master.short_desc)}
    want = []
    for r in corpus.itertuples():
        text = r.article_text
        if r.organization_name.startswith("[TICKER]") and r.organization_name[8:] in meta:
            name, desc = meta[r.organization_name[8:]]
            text = f"short_name {name or ''}\nshort_desc {desc or ''} {text or ''}"
        want.append(dict(organization_name=r.organization_name, ticker=r.ticker, article_date=r.article_date,
                         url=r.url, article_text=text))
    assert_same(co.prepend_fund_metadata(spark, data_dir), want,
                ["organization_name", "ticker", "article_date", "url", "article_text"])


def test_api_feed_latency(spark, data_dir):
    api = brute.load(data_dir, "api_extractions").drop_duplicates(["event_id"])
    per = {}
    for r in api.itertuples():
        head = (r.event_date or "")[:10]
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", head):
            continue
        try:
            start = datetime.strptime(head, "%Y-%m-%d").replace(tzinfo=timezone.utc)
        except ValueError:
            continue
        received = r.received_at.to_pydatetime()
        if received.tzinfo is None:
            received = received.replace(tzinfo=timezone.utc)
        late = math.floor((received - start).total_seconds() / 86400)
        g = per.setdefault(r.event_name, dict(event_name=r.event_name, n_events=0, n_late=0,
                                              max_lateness_days=None, last_received_at=None))
        g["n_events"] += 1
        g["n_late"] += late > 30
        g["max_lateness_days"] = late if g["max_lateness_days"] is None else max(g["max_lateness_days"], late)
        g["last_received_at"] = received if g["last_received_at"] is None else max(g["last_received_at"], received)
    got = aq.api_feed_latency(spark, data_dir).withColumn(
        "last_received_at", F.date_format("last_received_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    want = list(per.values())
    for g in want:
        g["last_received_at"] = g["last_received_at"].astimezone(timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    assert_same(got, want, ["event_name", "n_events", "n_late", "max_lateness_days", "last_received_at"])


def test_annotator_quarantine(spark, data_dir):
    want = []
    for r in brute.load(data_dir, "annotator_results").itertuples():
        if r.annotated_text is None:
            want.append(dict(row_no=r.row_no, organization_name=r.organization_name, reason="null_markup"))
            continue
        text = r.annotated_text.replace("&lt;", "<").replace("&gt;", ">").replace("&quot;", '"')
        text = re.sub(r"=([a-z0-9_]+)", r"='\1'", text).replace("&", "&amp;")
        try:
            brute.ET.fromstring(text)
        except brute.ET.ParseError:
            want.append(dict(row_no=r.row_no, organization_name=r.organization_name, reason="not_well_formed"))
    assert_same(cq.annotator_quarantine(spark, data_dir), want, ["row_no", "organization_name", "reason"])


@pytest.fixture(params=DIRS + ["large_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_companies_per_theme_within_five_percent(spark, any_dir):
    ext, cat = brute.load(any_dir, "extractions"), brute.load(any_dir, "theme_catalog")
    companies = {}
    for s in brute.scored_rows(ext, cat, "signed"):
        companies.setdefault(s["topic"], set())
        if s["main_company"] is not None:
            companies[s["topic"]].add(s["main_company"])
    got = {t: v for t, v in rows_of(sq.approx_companies_per_theme(spark, any_dir), ["topic", "approx_companies"])}
    assert set(got) == set(companies)
    for t, exact in companies.items():
        assert abs(got[t] - len(exact)) <= 0.05 * len(exact)


def test_approx_score_quantiles_are_close_ranks(spark, any_dir):
    ext, cat = brute.load(any_dir, "extractions"), brute.load(any_dir, "theme_catalog")
    agg = brute.by_date(ext, cat, "event")
    values = {}
    for t, raw in zip(agg.topic, agg.raw_score):
        if raw > 0:
            values.setdefault(t, []).append(raw)
    got = rows_of(sq.approx_score_quantiles(spark, any_dir), ["topic", "n_values", "p50", "p90"])
    assert {t for t, _, _, _ in got} == set(values)
    for t, n, p50, p90 in got:
        vals = sorted(values[t])
        assert n == len(vals)
        for q, v in [(0.5, p50), (0.9, p90)]:
            exact = vals[max(0, math.ceil(q * len(vals)) - 1)]
            frac = sum(x <= v + 1e-12 for x in vals) / len(vals)
            assert any(abs(v - x) < 1e-9 for x in vals)
            assert abs(frac - q) <= 0.01 or abs(v - exact) < 1e-9


def _recall(got_pairs, ranked):
    per_company = []
    for c, sims in ranked.items():
        if not sims:
            continue
        top = sims[:5]
        fifth = top[-1][0]
        # Neighbors tied with the fifth are interchangeable with it.
        allowed = {b for s, b in sims if s >= fifth - 1e-9}
        found = len({b for b in got_pairs.get(c, set()) if b in allowed})
        per_company.append(min(found, len(top)) / len(top))
    return sum(per_company) / len(per_company)


def test_approximate_neighbours_of_many_companies(spark):
    companies, topics, per_company = 20_000, 40, 8
    rng = np.random.default_rng(3)
    topic = np.argsort(rng.random((companies, topics)), axis=1)[:, :per_company]
    weight = rng.random((companies, per_company)) + 0.1
    rows = pd.DataFrame({"main_company": np.repeat(np.arange(companies), per_company).astype(str),
                         "topic": topic.ravel().astype(str), "weight": weight.ravel()})
    vectors = np.zeros((companies, topics))
    np.put_along_axis(vectors, topic, weight, axis=1)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    got = similarity.approx_top_k(spark.createDataFrame(rows).repartition(8)).where("cast(main_company as int) < 500")
    found = {(int(r["main_company"]), int(r["neighbor"])) for r in got.collect()}
    products = vectors[:500] @ vectors.T
    np.fill_diagonal(products, 0)
    nearest = np.argsort(-products, axis=1)[:, :5]
    assert np.mean([(i, int(j)) in found for i in range(500) for j in nearest[i]]) >= 0.9


def test_polarity_classifier_held_out_accuracy(spark, large_dir):
    ext = brute.distinct_rows(brute.load(large_dir, "extractions"))
    labelled = spark.createDataFrame(
        [(r.record_no, r.sentence, r.annotated_sentence, 1.0 if r.polarity == "POSITIVE" else 0.0)
         for r in ext.itertuples() if r.polarity in ("POSITIVE", "NEGATIVE")],
        "record_no long, sentence string, annotated_sentence string, label double")
    held = F.col("record_no") % 5 == 0
    model = lq.polarity_pipeline().fit(labelled.where(~held))
    test = model.transform(labelled.where(held))
    accuracy = test.select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert accuracy >= 0.8


def test_polarity_classifier_output(spark, data_dir):
    ext = brute.distinct_rows(brute.load(data_dir, "extractions"))
    unlabelled = {(r.report_file, r.record_no) for r in ext.itertuples()
                  if r.polarity not in ("POSITIVE", "NEGATIVE")}
    got = rows_of(lq.polarity_classifier(spark, data_dir),
                  ["report_file", "record_no", "predicted_polarity", "probability"])
    assert {(f, n) for f, n, _, _ in got} == unlabelled
    assert len(got) == len(unlabelled)
    assert all(p in ("POSITIVE", "NEGATIVE") and 0.5 <= prob <= 1 for _, _, p, prob in got)


def test_theme_tagger_held_out_f1(spark, large_dir):
    rows = lq.tagger_training_rows(spark, large_dir)
    held = F.col("record_no") % 5 == 0
    rules = lq.learn_theme_rules(rows.where(~held))
    test = rows.where(held)
    predicted = lq.apply_theme_rules(test, ["report_file", "record_no"], rules).join(
        test.select("report_file", "record_no", "labels"), ["report_file", "record_no"])
    tp = fp = fn = 0
    for r in predicted.collect():
        p, t = set(r["topics"]), set(r["labels"])
        tp, fp, fn = tp + len(p & t), fp + len(p - t), fn + len(t - p)
    assert 2 * tp / (2 * tp + fp + fn) >= 0.5


def test_theme_tagger_paragraphs(spark, data_dir):
    corpus = brute.load(data_dir, "fund_corpus").drop_duplicates(["url"])
    want = {(u, i + 1) for u, text in zip(corpus.url, corpus.article_text)
            for i, p in enumerate((text or "").split("\n")) if p.strip()}
    got = rows_of(lq.theme_tagger(spark, data_dir), ["url", "paragraph_no", "topics"])
    assert {(u, n) for u, n, _ in got} == want and len(got) == len(want)
    assert all(list(t) == sorted(set(t)) for _, _, t in got)
