"""Straightforward single-process versions of the scoring rules, used as
oracles: row loops over pandas frames, ElementTree, re and ast."""

from __future__ import annotations

import ast
import math
import os
import re
import xml.etree.ElementTree as ET

import pandas as pd


def load(data_dir: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(os.path.join(data_dir, f"{name}.parquet"))
    return df.astype(object).where(df.notna(), None)


def repair(markup: str) -> str:
    markup = re.sub(r"=([a-z0-9_]+)", r"='\1'", markup)
    markup = markup.replace("&", "&amp;")
    return re.sub(r"</?sa\.irrelevant\.rule>", "", markup)


def elements(markup):
    """None when null or malformed, else [(tag, text, attrs)] of TRUEEVENT elements."""
    if markup is None:
        return None
    try:
        root = ET.fromstring(repair(markup))
    except ET.ParseError:
        return None
    return [(e.tag, "".join(e.itertext()), dict(e.attrib))
            for e in root.iter() if e.tag.startswith("TRUEEVENT")]


def row_hits(extraction, markup) -> dict:
    """{(topic, scope): n_elements} over elements matching the extraction."""
    out: dict = {}
    for _, text, attrs in elements(markup) or []:
        if extraction is None or text != extraction:
            continue
        pairs = {(k.replace("prop_", ""), v) for k, v in attrs.items() if "prop_topic_" in k}
        for p in pairs:
            out[p] = out.get(p, 0) + 1
    return out


def distinct_rows(ext: pd.DataFrame) -> pd.DataFrame:
    return ext.drop_duplicates(["report_file", "record_no"])


def catalog_names(cat: pd.DataFrame, profile: str) -> dict:
    sel = cat[(cat.profile == profile) & cat.exported.astype(bool)]
    return {t: d.strip() for t, d in zip(sel.topic, sel.display_name)}


def _ci(text, needle):
    return text is not None and needle in text.lower()


def row_score(profile: str, hits: dict, topic: str, event_type, markup) -> float:
    if profile == "event":
        n = sum(v for (t, _), v in hits.items() if t == topic)
        w = 5.0 * (0.2 if _ci(event_type, "catch") else 1) * (2 if _ci(event_type, "forecast") else 1)
        return n * w
    if profile in ("section", "peak"):
        n = hits.get((topic, "sentence"), 0)
        catch = 0.002 if profile == "section" else 0.1
        w = ((catch if _ci(markup, "_catch") else 1) * (3 if _ci(markup, "prop_investmentobj") else 1)
             * (2 if _ci(markup, "prop_principlestrat") else 1))
        return n * w
    flag = 1 if (hits.get((topic, "sentence"), 0) or hits.get((topic, "paragraph"), 0)) else 0
    w = {"OS IS Investment Objective": 1.0, "OS IS short name": 1.0,
         "OS IS Principle Strategy": 0.6}.get(event_type, 0.03)
    return flag * w * (-1 if _ci(markup, "prop_negation_event") else 1)


def scored_rows(ext: pd.DataFrame, cat: pd.DataFrame, profile: str) -> list[dict]:
    names = catalog_names(cat, profile)
    out = []
    for r in distinct_rows(ext).itertuples():
        hits = row_hits(r.extraction, r.annotated_sentence)
        for topic in {t for t, _ in hits}:
            if topic not in names:
                continue
            s = row_score(profile, hits, topic, r.event_type, r.annotated_sentence)
            if s != 0:
                out.append(dict(report_file=r.report_file, record_no=r.record_no,
                                main_company=r.main_company, article_date=r.article_date,
                                topic=names[topic], row_score=s, sentence=r.sentence,
                                extraction=r.extraction))
    return out


def by_date(ext: pd.DataFrame, cat: pd.DataFrame, profile: str) -> pd.DataFrame:
    names = catalog_names(cat, profile)
    groups = {(c, d) for c, d in zip(ext.main_company, ext.article_date) if c is not None and d is not None}
    values: dict = {}
    for s in scored_rows(ext, cat, profile):
        key = (s["main_company"], s["article_date"])
        if key in groups:
            values.setdefault((*key, s["topic"]), []).append(s["row_score"])
    rows = []
    for c, d in groups:
        for topic in names.values():
            vals = values.get((c, d, topic), [])
            if profile in ("event", "section"):
                score = float(sum(vals))
            elif profile == "peak":
                score = max(vals + [0.0])
            else:
                hi, lo = max(vals + [0.0]), min(vals + [0.0])
                score = lo if abs(lo) > hi else hi
            rows.append(dict(main_company=c, article_date=d, topic=topic, score=score))
    df = pd.DataFrame(rows)
    if profile in ("event", "section"):
        df["raw_score"] = df["score"]
        stats = df.groupby("topic")["raw_score"].agg(["min", "max"])
        df = df.join(stats, on="topic")
        df["score"] = [(r - lo) / (hi - lo) if hi != lo else None
                       for r, lo, hi in zip(df.raw_score, df["min"], df["max"])]
        df = df.drop(columns=["min", "max"])
    return df


def clean_sentence(s: str) -> str:
    for pattern in [r"(?i)Principal Investment Strateg(y|ies):? *", r"(?i)Investment Objectives?:* *",
                    r"(?i)short_desc ", r"(?i)short_name "]:
        s = re.sub(pattern, "", s)
    return s


def snippet(sentence, extraction):
    if sentence is None:
        return None
    cleaned = clean_sentence(sentence)
    if extraction is None:
        return cleaned
    for piece in re.split(r"(?<=[^A-Z].[.?]) +(?=[A-Z])", cleaned):
        if extraction in piece:
            return piece.strip()
    return cleaned


def best_row(rows: list[dict], highest: bool) -> dict:
    sign = -1 if highest else 1
    return min(rows, key=lambda s: (sign * s["row_score"], s["report_file"], s["record_no"]))


def with_sentence_evidence(df: pd.DataFrame, ext, cat, profile: str) -> pd.DataFrame:
    per = {}
    for s in scored_rows(ext, cat, profile):
        if s["main_company"] is not None:
            per.setdefault((s["main_company"], s["topic"]), []).append(s)
    ev = []
    for c, t, score in zip(df.main_company, df.topic, df.score):
        if score is not None and not (isinstance(score, float) and math.isnan(score)) and score > 0:
            ev.append(best_row(per[(c, t)], True)["sentence"])
        else:
            ev.append("")
    df = df.copy()
    df["evidence"] = ev
    return df


def signed_first_date(ext: pd.DataFrame, cat: pd.DataFrame) -> pd.DataFrame:
    agg = by_date(ext, cat, "signed")
    first = agg.groupby("main_company")["article_date"].min().reset_index()
    agg = agg.merge(first, on=["main_company", "article_date"])
    per = {}
    for s in scored_rows(ext, cat, "signed"):
        if s["main_company"] is not None:
            per.setdefault((s["main_company"], s["topic"]), []).append(s)
    ev = []
    for c, t, score in zip(agg.main_company, agg.topic, agg.score):
        if score == 0:
            ev.append("")
        else:
            b = best_row(per[(c, t)], score > 0)
            ev.append(snippet(b["sentence"], b["extraction"]))
    agg["evidence"] = ev
    return agg


def api_topics(literal):
    """(parsed, [keys, once per dict holding them])."""
    if literal is None:
        return False, None
    try:
        value = ast.literal_eval(literal)
    except Exception:
        return False, None
    if not isinstance(value, list) or not all(isinstance(d, dict) for d in value):
        return False, None
    return True, [k for d in value for k in d if isinstance(k, str) and k.startswith("topic_")]


def company_exposures(ext: pd.DataFrame, cat: pd.DataFrame) -> dict:
    """{company: {topic: signed exposure}} over all of a company's rows, non-zero only."""
    per: dict = {}
    for s in scored_rows(ext, cat, "signed"):
        if s["main_company"] is not None:
            per.setdefault((s["main_company"], s["topic"]), []).append(s["row_score"])
    out: dict = {}
    for (c, t), vals in per.items():
        hi, lo = max(vals + [0.0]), min(vals + [0.0])
        e = lo if abs(lo) > hi else hi
        if e != 0:
            out.setdefault(c, {})[t] = e
    return out


def ranked_neighbors(vectors: dict) -> dict:
    """{company: [(cosine, other)] with cosine > 0, best first, ties by name}."""
    norms = {c: math.sqrt(sum(x * x for x in v.values())) for c, v in vectors.items()}
    ranked = {}
    for a, va in vectors.items():
        sims = []
        for b, vb in vectors.items():
            if a != b:
                sim = sum(x * vb.get(t, 0.0) for t, x in va.items()) / (norms[a] * norms[b])
                if sim > 1e-12:
                    sims.append((sim, b))
        sims.sort(key=lambda p: (-p[0], p[1]))
        ranked[a] = sims
    return ranked
