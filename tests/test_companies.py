"""Company identities, filing traces, early signals, regions and text changes, row by row."""

import itertools
import re
from collections import Counter, defaultdict
from datetime import date, datetime

import pytest

import brute
from compare import assert_same
from thematica.operators.companies import company_key
from thematica.operators.textgroups import text_changes
from thematica.plans import company_queries as cq
from thematica.plans import corpus_queries
from thematica.plans.extraction_queries import themes_by_region_and_asset

SLOT = {"slot_region": "Region", "slot_asset": "Asset"}


def key(name):
    return " ".join((name or "").split()).lower()


def day(text):
    for pattern, layout in ((r"\d{4}-\d\d-\d\d", "%Y-%m-%d"), (r"\d\d/\d\d/\d{4}", "%m/%d/%Y")):
        if text and re.fullmatch(pattern, text):
            try:
                return datetime.strptime(text, layout).date()
            except ValueError:
                return None
    return None


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def load(folder, name, keys=None):
    rows = brute.load(folder, name)
    return (rows.drop_duplicates(keys) if keys else rows).to_dict("records")


def extractions(folder):
    return load(folder, "extractions", ["report_file", "record_no"])


def companies(folder):
    out = defaultdict(lambda: {"names": set(), "tickers": set(), "n_filings": 0, "n_extractions": 0})
    for rows, column, count in ((load(folder, "fund_corpus", ["url"]), "organization_name", "n_filings"),
                                (load(folder, "annotator_results"), "organization_name", None),
                                (extractions(folder), "main_company", "n_extractions")):
        for r in rows:
            if key(r[column]):
                company = out[key(r[column])]
                company["names"].add(r[column])
                symbol = r[column][8:].strip() if r[column].startswith("[TICKER]") else None
                company["tickers"] |= {t for t in (r.get("ticker"), symbol or None) if t is not None}
                if count:
                    company[count] += 1
    short = {r["ticker"]: r["short_name"] for r in load(folder, "security_master")}
    rows = []
    for name, c in out.items():
        ticker = next(iter(c["tickers"])) if len(c["tickers"]) == 1 else None
        rows.append(c | {"company_key": name, "names": sorted(c["names"]), "tickers": sorted(c["tickers"]),
                         "ticker": ticker, "short_name": short.get(ticker)})
    return rows


def shown(folder):
    """(extraction row, themes that it shows)"""
    names = brute.catalog_names(brute.load(folder, "theme_catalog"), "signed")
    for r in extractions(folder):
        hits = brute.row_hits(r["extraction"], r["annotated_sentence"])
        yield r, {names[t] for t, scope in hits if scope in ("sentence", "paragraph") and t in names}


def test_company_table(spark, folder):
    got = cq.build_company_master(spark, folder)
    assert_same(got, companies(folder), got.columns)


def test_case_and_spacing_never_split_a_company(spark):
    names = [" Made  Up Inc\n", "made up inc", "MADE\tUP INC", "  ", None]
    rows = spark.createDataFrame([(n,) for n in names], "name string")
    assert [r[0] for r in rows.select(company_key(rows["name"])).collect()] == ["made up inc"] * 3 + [None] * 2


def test_early_signals(spark, folder):
    tickers = {c["company_key"]: c["ticker"] for c in companies(folder) if c["ticker"] is not None}
    filed = {}
    for r, themes in shown(folder):
        ticker, filing_day = tickers.get(key(r["main_company"])), day(r["article_date"])
        for theme in themes if ticker is not None and filing_day else ():
            filed[ticker, theme] = min(filing_day, filed.get((ticker, theme), date.max))
    names = brute.catalog_names(brute.load(folder, "theme_catalog"), "signed")
    events = defaultdict(set)
    for r in load(folder, "api_extractions", ["event_id"]):
        event_day = day((r["event_date"] or "")[:10]) if "/" not in (r["event_date"] or "/") else None
        for topic in (brute.api_topics(r["properties"])[1] or []) if r["ticker"] is not None and event_day else []:
            if topic in names:
                events[r["ticker"], names[topic]].add((event_day, r["event_id"]))
    want = []
    for (ticker, theme), found in events.items():
        first = filed.get((ticker, theme))
        early = sorted(e for e in found if first is None or e[0] < first)
        if early:
            want.append({"ticker": ticker, "topic": theme, "first_event_day": early[0][0], "first_event_id": early[0][1],
                         "n_early_events": len(early), "first_filing_day": first})
    got = cq.early_theme_signals(spark, folder)
    assert want
    assert_same(got, want, got.columns)


def test_early_signals_stop_at_the_first_filing(spark):
    events = spark.createDataFrame(
        [(i, "T", date(2020, 1, d), topics) for i, (d, topics) in enumerate(
            [(1, ["x", "x"]), (1, ["x"]), (5, ["x", "y"]), (6, ["x", "unknown"])])],
        "event_id long, ticker string, event_day date, topics array<string>")
    catalog = spark.createDataFrame([("signed", t, t.upper() + " ", True) for t in "xy"],
                                    "profile string, topic string, display_name string, exported boolean")
    filings = spark.createDataFrame([("T", "X", date(2020, 1, 5))], "ticker string, topic string, first_filing_day date")
    got = sorted(map(tuple, cq.early_signals(events, filings, catalog).collect()))
    assert got == [("T", "X", date(2020, 1, 1), 0, 2, date(2020, 1, 5)), ("T", "Y", date(2020, 1, 5), 2, 1, None)]


def test_themes_by_region_and_asset(spark, folder):
    rows, named = Counter(), defaultdict(set)
    for r, themes in shown(folder):
        place = []
        for column, name in SLOT.items():
            value = r[column]
            if not value:
                found = re.search(rf'(?<![^\W\d_]){name}:"([^"]*)"', r["other"] or "")
                value = found[1] if found else value
            place.append((value or "").strip() or None)
        for theme, pooled in itertools.product(themes, itertools.product([False, True], repeat=2)):
            group = (theme, *pooled, *(None if p else v for p, v in zip(pooled, place)))
            rows[group] += 1
            named[group] |= {r["main_company"]} - {None}
    columns = ["topic", "all_regions", "all_assets", "region", "asset", "n_rows", "n_companies"]
    want = [dict(zip(columns, (*g, n, len(named[g])))) for g, n in rows.items()]
    assert want
    assert_same(themes_by_region_and_asset(spark, folder), want, columns)


def changes(filings):
    out, by_name = [], defaultdict(list)
    for r in filings:
        if r["article_date"] is not None and r["article_text"] is not None:
            lines = [p.strip() for p in r["article_text"].split("\n")]
            by_name[r["organization_name"]].append((r["article_date"], r["url"], list(dict.fromkeys(filter(None, lines)))))
    for name, found in by_name.items():
        for (_, before, old), (written, url, new) in itertools.pairwise(sorted(found)):
            out.append({"organization_name": name, "article_date": written, "url": url, "prev_url": before,
                        "added": [p for p in new if p not in old], "removed": [p for p in old if p not in new],
                        "n_kept": len(set(old) & set(new))})
    return out


def test_text_changes(spark, folder):
    got = corpus_queries.filing_text_changes(spark, folder)
    assert_same(got, changes(load(folder, "fund_corpus", ["url"])), got.columns)


def test_moved_paragraphs_are_no_change(spark):
    texts = ["a\nb\n\nc", "c\n a \nb", "c\nd\nd\na", None, "", "e"]
    dates = ["2020-01-01", "2020-01-01", "2020-01-31", "2020-02-01", "2020-03-01", "2021-01-01"]
    rows = [{"organization_name": "x", "article_date": d, "url": f"u{i}", "article_text": t}
            for i, (d, t) in enumerate(zip(dates, texts))]
    got = text_changes(spark.createDataFrame(rows + rows[:2], "organization_name string, article_date string, "
                                                              "url string, article_text string"))
    assert_same(got, changes(rows), got.columns)
    first = got.where("url = 'u1'").first()
    assert first["added"] == first["removed"] == [] and first["n_kept"] == 3
