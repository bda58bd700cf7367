"""Topic aliases, score revisions and missed mentions, row by row."""

import math
from collections import Counter, defaultdict

import brute
from compare import assert_same
from test_companies import day, extractions, folder, key, load, shown
from test_promises import words
from thematica.plans import gap_queries as gq
from thematica.plans import score_queries

SCOPES = {"event": None, "section": {"sentence"}, "peak": {"sentence"}, "signed": {"sentence", "paragraph"}}


def cosine(a, b):
    return sum(n * b[p] for p, n in a.items()) / math.sqrt(sum(n * n for n in a.values()) * sum(n * n for n in b.values()))


def test_topic_aliases(spark, folder):
    counts = defaultdict(Counter)
    for r in extractions(folder):
        hits = brute.row_hits(r["extraction"], r["annotated_sentence"])
        for profile, scopes in SCOPES.items():
            for topic in {t for t, scope in hits if scopes is None or scope in scopes}:
                counts[profile, topic][r["extraction"].strip().lower()] += 1
    listed = {(r["profile"], r["topic"]) for r in load(folder, "theme_catalog")}
    want = []
    for (profile, topic), phrases in counts.items():
        if (profile, topic) not in listed:
            rated = {t: cosine(phrases, other) for (p, t), other in counts.items() if p == profile and (p, t) in listed}
            best = max(rated.values(), default=0)
            want.append({"profile": profile, "topic": topic, "similarity": best,
                         "suggested_topic": min(t for t, s in rated.items() if s >= best - 1e-9) if best else None})
    got = gq.suggest_topic_aliases(spark, folder)
    assert want
    assert_same(got, want, got.columns)


def test_score_revisions(spark, folder):
    names = brute.catalog_names(brute.load(folder, "theme_catalog"), "signed")
    arrivals = defaultdict(list)
    for r in load(folder, "api_extractions", ["event_id"]):
        if r["ticker"] is not None and r["event_date"] is not None:
            weight = {"OS IS Investment Objective": 1, "OS IS short name": 1, "OS IS Principle Strategy": 0.6}.get(
                r["event_name"], 0.03) * (-1 if "prop_negation_event" in r["event_name"].lower() else 1)
            for topic in {names[t] for t in brute.api_topics(r["properties"])[1] or [] if t in names}:
                arrivals[r["ticker"], r["event_date"], topic].append((r["received_at"], weight))
    want = []
    for (ticker, event_date, topic), found in arrivals.items():
        score, own = 0, []
        for moment in sorted({t for t, _ in found}):
            known = [w for t, w in found if t <= moment]
            now = min(known) if abs(min(known)) > max(known) else max(known)
            if now != score:
                own.append((now, moment))
            score = now
        for (value, start), (_, end) in zip(own, [*own[1:], (0, None)]):
            want.append((ticker, event_date, topic, round(value, 9), start.timestamp(), end and end.timestamp()))
    got = gq.api_score_revisions(spark, folder)
    rows = got.selectExpr("ticker", "event_date", "topic", "round(score, 9)", "unix_micros(known_from) / 1e6",
                          "unix_micros(known_until) / 1e6").collect()
    assert sorted(map(tuple, rows), key=repr) == sorted(want, key=repr)
    assert_same(got.where("known_until is null"), score_queries.score_signed_profile_api(spark, folder).where("score != 0"),
                ["ticker", "event_date", "topic", "score"])


def test_missed_mentions(spark, folder):
    counts, seen, judged = defaultdict(Counter), set(), set()
    for r, themes in shown(folder):
        filing = (key(r["main_company"]), day(r["article_date"]))
        if all(filing):
            judged.add(filing)
        for theme in themes:
            seen.add((*filing, theme))
            if words(r["extraction"]):
                counts[tuple(words(r["extraction"]))][theme] += 1
    theme_of = {p: min(n, key=lambda t: (-n[t], t)) for p, n in counts.items()}
    want = []
    for r in load(folder, "fund_corpus", ["url"]):
        filing, text = (key(r["organization_name"]), day(r["article_date"])), words(r["article_text"])
        found = defaultdict(Counter)
        for n in {len(p) for p in theme_of} if filing in judged else ():
            for i in range(len(text) - n + 1):
                phrase = tuple(text[i:i + n])
                if phrase in theme_of and (*filing, theme_of[phrase]) not in seen:
                    found[theme_of[phrase]][" ".join(phrase)] += 1
        want += [{"url": r["url"], "company_key": filing[0], "day": filing[1], "topic": t, "phrases": sorted(n),
                  "n_mentions": n.total()} for t, n in found.items()]
    got = gq.missed_theme_mentions(spark, folder)
    assert_same(got, want, got.columns)
