"""Promised themes, scores as known at month ends and annotator batches, row by row."""

import calendar
import re
import xml.etree.ElementTree as ET
from collections import defaultdict
from datetime import date

import brute
import test_companies as rows_of_companies
from compare import assert_same
from test_annotation_extractions import document
from test_companies import day, extractions, folder, key, load
from thematica.plans import corpus_queries, score_queries
from thematica.plans import promise_queries as pq


def words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def holds(text, theme):
    own = words(text)
    return any(own[i:i + len(theme)] == theme for i in range(len(own) - len(theme) + 1))


def test_fund_name_promises(spark, folder):
    themes = set(brute.catalog_names(brute.load(folder, "theme_catalog"), "signed").values())
    exposure = {(r["main_company"], r["topic"]): r["exposure"]
                for r in score_queries.company_theme_exposure(spark, folder).collect()}
    filed = [r["main_company"] for r in extractions(folder)]
    want = []
    for fund in load(folder, "security_master"):
        for theme in themes:
            name, desc = (holds(fund[c], words(theme)) for c in ("short_name", "short_desc"))
            if name or desc:
                company = "[TICKER]" + fund["ticker"]
                n, shown = filed.count(company), exposure.get((company, theme), 0.0)
                want.append({"ticker": fund["ticker"], "topic": theme, "short_name": fund["short_name"], "in_name": name,
                             "in_desc": desc, "n_extractions": n, "exposure": shown, "kept": shown > 0 if n else None})
    got = pq.fund_name_promises(spark, folder)
    assert_same(got, want, got.columns)


def month_end(d):
    return date(d.year, d.month, calendar.monthrange(d.year, d.month)[1])


def test_scores_at_month_ends(spark, folder):
    names = brute.catalog_names(brute.load(folder, "theme_catalog"), "signed")
    filings = defaultdict(lambda: defaultdict(lambda: [0.0]))
    for r, themes in rows_of_companies.shown(folder):
        if r["main_company"] is not None and day(r["article_date"]):
            weight = {"OS IS Investment Objective": 1, "OS IS short name": 1, "OS IS Principle Strategy": 0.6}.get(
                r["event_type"], 0.03) * (-1 if "prop_negation_event" in (r["annotated_sentence"] or "").lower() else 1)
            filing = filings[r["main_company"], day(r["article_date"])]
            for theme in set(names.values()) & themes:
                filing[theme].append(weight)
    months = {month_end(d) for _, d in filings}
    want = []
    for company in {c for c, _ in filings}:
        for end in months:
            known = [d for c, d in filings if c == company and d <= end]
            for theme, weights in filings[company, max(known)].items() if known else ():
                low, high = min(weights), max(weights)
                score = low if abs(low) > high else high
                if score:
                    want.append({"main_company": company, "month_end": end, "topic": theme, "filing_day": max(known),
                                 "score": score})
    got = pq.point_in_time_scores(spark, folder)
    assert_same(got, want, got.columns)


def test_annotator_batch(spark, folder):
    annotations = defaultdict(list)
    for r in load(folder, "annotator_results"):
        try:
            ET.fromstring(document(r["annotated_text"] or ""))
            usable = True
        except ET.ParseError:
            usable = False
        annotations[key(r["organization_name"]), day(r["article_date"])].append(usable)
    prefixed = {r["url"]: r["article_text"] for r in corpus_queries.prepend_fund_metadata(spark, folder).collect()}
    want = []
    for r in load(folder, "fund_corpus", ["url"]):
        company, written = key(r["organization_name"]), day(r["article_date"])
        own = annotations.get((company, written), []) if company and written else []
        if (r["article_text"] or "").strip() and not any(own):
            want.append({c: r[c] for c in ("organization_name", "ticker", "article_date", "url")}
                        | {"article_text": prefixed[r["url"]], "n_failed": len(own)})
    got = pq.prepare_annotator_batch(spark, folder)
    assert want
    assert_same(got, want, got.columns)
