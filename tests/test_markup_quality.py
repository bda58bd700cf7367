"""Markup quality, inventory and corpus-text queries against row-loop oracles."""

import re
from collections import Counter
from datetime import datetime

import pytest

import brute
from compare import assert_same, rows_of
from thematica.plans import corpus_queries as co
from thematica.plans import markup_queries as mq
from thematica.plans import score_queries as sq
from thematica.operators.textgroups import near_duplicates

DIRS = ["odd_dir", "small_dir"]


@pytest.fixture(params=DIRS)
def data_dir(request):
    return request.getfixturevalue(request.param)


def _real_day(text):
    for pattern, layout in [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{2}/\d{2}/\d{4}", "%m/%d/%Y")]:
        if text is not None and re.fullmatch(pattern, text):
            try:
                datetime.strptime(text, layout)
                return True
            except ValueError:
                return False
    return False


def _blank(text):
    return text is None or text.strip() == ""


def _matches(els, extraction):
    return any(extraction is not None and text == extraction for _, text, _ in els)


def test_validate_extractions(spark, data_dir):
    ext = brute.load(data_dir, "extractions")
    want = []
    for r in brute.distinct_rows(ext).itertuples():
        els = brute.elements(r.annotated_sentence)
        reasons = []
        if _blank(r.main_company):
            reasons.append("missing_company")
        if not _real_day(r.article_date):
            reasons.append("bad_date")
        if _blank(r.extraction):
            reasons.append("missing_extraction")
        if els is None:
            reasons.append("bad_markup")
        elif not _matches(els, r.extraction):
            reasons.append("unmatched_extraction")
        want.append(dict(report_file=r.report_file, record_no=r.record_no, valid=not reasons,
                         reasons=sorted(reasons)))
    assert_same(mq.validate_extractions(spark, data_dir), want, ["report_file", "record_no", "valid", "reasons"])


def test_report_file_quality(spark, data_dir):
    ext = brute.load(data_dir, "extractions")
    per = {}
    for f, n in Counter(ext.report_file).items():
        per[f] = dict(report_file=f, n_rows=n, n_records=0, n_null_company=0, n_null_date=0,
                      n_malformed=0, n_unmatched=0)
    for r in brute.distinct_rows(ext).itertuples():
        g = per[r.report_file]
        els = brute.elements(r.annotated_sentence)
        g["n_records"] += 1
        g["n_null_company"] += r.main_company is None
        g["n_null_date"] += r.article_date is None
        g["n_malformed"] += els is None
        g["n_unmatched"] += els is not None and r.extraction is not None and not _matches(els, r.extraction)
    cols = ["report_file", "n_rows", "n_records", "n_null_company", "n_null_date", "n_malformed", "n_unmatched"]
    assert_same(mq.report_file_quality(spark, data_dir), list(per.values()), cols)


def test_negated_mentions_count_every_delivered_row(spark, data_dir):
    ext = brute.load(data_dir, "extractions")
    per = {}
    for r in ext.itertuples():
        if r.main_company is None:
            continue
        hits = brute.row_hits(r.extraction, r.annotated_sentence)
        topics = {t for (t, scope) in hits if scope in ("sentence", "paragraph")}
        negated = r.annotated_sentence is not None and "prop_negation_event" in r.annotated_sentence.lower()
        for t in topics:
            g = per.setdefault((r.main_company, t), [0, 0])
            g[0] += 1
            g[1] += negated
    want = [dict(main_company=c, topic=t, n_hit_rows=h, n_negated_rows=n) for (c, t), (h, n) in per.items()]
    assert_same(mq.negated_mentions(spark, data_dir), want,
                ["main_company", "topic", "n_hit_rows", "n_negated_rows"])


def test_markup_attribute_inventory(spark, data_dir):
    ext = brute.load(data_dir, "extractions")
    n_elements, n_rows, values = Counter(), Counter(), {}
    for r in ext.itertuples():
        els = brute.elements(r.annotated_sentence)
        if els is None:
            continue
        seen = set()
        for _, _, attrs in els:
            for name, value in attrs.items():
                n_elements[name] += 1
                values.setdefault(name, Counter())[value] += 1
                seen.add(name)
        for name in seen:
            n_rows[name] += 1
    want = []
    for name, counts in values.items():
        top = min(counts.items(), key=lambda kv: (-kv[1], kv[0]))[0]
        want.append(dict(attribute=name, n_elements=n_elements[name], n_rows=n_rows[name],
                         n_values=len(counts), top_value=top))
    assert_same(mq.markup_attribute_inventory(spark, data_dir), want,
                ["attribute", "n_elements", "n_rows", "n_values", "top_value"])


def test_section_name_distribution(spark, data_dir):
    ext = brute.load(data_dir, "extractions")
    per = {}
    for r in ext.itertuples():
        section = None
        if r.annotated_sentence is not None:
            pattern = ("EVENT_" + re.escape(re.sub(" +", "_", r.event_type))
                       + r'[^>]*prop_SectionName="([^"]*)"')
            m = re.search(pattern, r.annotated_sentence)
            section = m.group(1) if m else None
        g = per.setdefault((r.event_type, section), [0, set()])
        g[0] += 1
        if r.main_company is not None:
            g[1].add(r.main_company)
    want = [dict(event_type=e, section_name=s, n_rows=n, n_companies=len(c)) for (e, s), (n, c) in per.items()]
    assert_same(co.section_name_distribution(spark, data_dir), want,
                ["event_type", "section_name", "n_rows", "n_companies"])


def test_profile_catalog_gaps(spark, data_dir):
    ext, cat = brute.load(data_dir, "extractions"), brute.load(data_dir, "theme_catalog")
    known = {(p, t) for p, t in zip(cat.profile, cat.topic)}
    scopes = {"event": None, "section": {"sentence"}, "peak": {"sentence"}, "signed": {"sentence", "paragraph"}}
    per = {}
    for r in brute.distinct_rows(ext).itertuples():
        hits = brute.row_hits(r.extraction, r.annotated_sentence)
        for profile, allowed in scopes.items():
            for t in {t for (t, scope) in hits if allowed is None or scope in allowed}:
                if (profile, t) in known:
                    continue
                g = per.setdefault((profile, t), [0, set()])
                g[0] += 1
                if r.main_company is not None:
                    g[1].add(r.main_company)
    want = [dict(profile=p, topic=t, n_rows=n, n_companies=len(c)) for (p, t), (n, c) in per.items()]
    assert_same(sq.profile_catalog_gaps(spark, data_dir), want, ["profile", "topic", "n_rows", "n_companies"])


def _shingles(text):
    if text is None:
        return set()
    words = [w.lower() for w in re.findall(r"[^\W_]+", text)]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def _expected_near_duplicates(corpus):
    corpus = corpus.drop_duplicates(["url"])
    sets = {u: _shingles(t) for u, t in zip(corpus.url, corpus.article_text)}
    urls = sorted(u for u, s in sets.items() if s)
    want = {}
    for i, a in enumerate(urls):
        for b in urls[i + 1:]:
            sim = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if sim >= 0.8:
                want[(a, b)] = sim
    return want


def _check_near_duplicates(got_df, want):
    got = {(a, b): s for a, b, s in rows_of(got_df, ["url_a", "url_b", "similarity"])}
    assert set(got) <= set(want)
    assert len(got) >= 0.95 * len(want)
    for pair, sim in got.items():
        assert abs(sim - want[pair]) < 1e-9


@pytest.fixture(params=DIRS + ["large_dir"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)


def test_near_duplicate_filings(spark, corpus_dir):
    want = _expected_near_duplicates(brute.load(corpus_dir, "fund_corpus"))
    _check_near_duplicates(co.near_duplicate_filings(spark, corpus_dir), want)


def test_near_duplicates_on_built_texts(spark):
    # Made-up filing text for the test.
    base = ("The fund seeks long term capital growth by investing in companies that develop "
            "renewable energy storage grid software electric vehicles and water treatment across "
            "developed and emerging markets while managing currency risk through forward contracts "
            "and keeping at least eighty percent of net assets in such securities at all times")
    words = base.split()
    one_word = " ".join(words[:30] + ["batteries"] + words[31:])
    half = " ".join(words[:25] + ["unrelated"] * 30)
    rows = [
        ("u1", base), ("u1", base),                      # a redelivered filing
        ("u2", base + "  "),                             # same shingles, other url
        ("u3", one_word),                                # one word changed
        ("u4", half),                                    # shares only a prefix
        ("u5", None), ("u6", "too short to pair"),       # no shingles
        ("u7", base.upper().replace(" ", ", ")),         # case and punctuation differ
        ("u8", "Ünïcode wörds ärë wörds tôo " * 3),
        ("u9", "Ünïcode wörds ärë wörds tôo " * 3 + "ok"),
    ]
    corpus = spark.createDataFrame(rows, "url string, article_text string")
    want = _expected_near_duplicates(corpus.toPandas().astype(object))
    assert ("u1", "u2") in want and ("u1", "u3") in want and ("u8", "u9") in want
    _check_near_duplicates(near_duplicates(corpus), want)


def test_shared_text_company_groups(spark, corpus_dir):
    data_dir = corpus_dir
    corpus = brute.load(data_dir, "fund_corpus")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_text = {}
    for org, text in zip(corpus.organization_name, corpus.article_text):
        if text is not None:
            by_text.setdefault(text.strip(), set()).add(org)
    for orgs in by_text.values():
        orgs = sorted(orgs)
        for o in orgs[1:]:
            a, b = find(orgs[0]), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for o in parent:
        groups.setdefault(find(o), []).append(o)
    want = [dict(organization_name=o, group_id=min(members), group_size=len(members))
            for members in groups.values() if len(members) >= 2 for o in members]
    assert_same(co.shared_text_company_groups(spark, data_dir), want,
                ["organization_name", "group_id", "group_size"])
