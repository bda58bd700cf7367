"""Extraction rows made from annotator documents."""

import html
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

import brute
from compare import assert_same
from thematica import jobs
from thematica.functions.markup import write_markup
from thematica.plans import catalog_queries as cq
from thematica.plans import score_queries

PREFIXES = ("TRUEEVENT_", "EVENT_")


def document(text):
    for code, sign in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"')):
        text = text.replace(code, sign)
    return brute.re.sub(r"=([a-z0-9_]+)", r"='\1'", text).replace("&", "&amp;")


def shape(node):
    """Elements, attributes and texts, comments and the order of attributes left out."""
    return node.tag, sorted(node.attrib.items()), node.text or "", [(shape(c), c.tail or "") for c in node]


def expected(rows):
    """Row by row: the first of equal events, with its innermost sentence in canonical XML."""
    seen, out = set(), []
    for r in sorted(rows, key=lambda r: r["row_no"]):
        try:
            root = ET.fromstring(document(r["annotated_text"] or ""))
        except ET.ParseError:
            continue
        parents = {child: node for node in root.iter() for child in node}
        for number, node in enumerate((e for e in root.iter() if e.tag.startswith(PREFIXES)), 1):
            around = node
            while around is not None and around.tag != "s":
                around = parents.get(around)
            bare = node.tag[node.tag.index("EVENT_") + 6:]
            suffix = bare[-2:] if bare[-2:] in ("_P", "_N", "_X") else ""
            content = (r["organization_name"], r["article_date"], bare[:len(bare) - len(suffix)].replace("_", " "),
                       "".join(node.itertext()), {"_P": "POSITIVE", "_N": "NEGATIVE"}.get(suffix),
                       None if around is None else "".join(around.itertext()))
            xml = None if around is None else repr(shape(around))
            if (*content, xml) not in seen:
                seen.add((*content, xml))
                out.append((r["row_no"], number, *content, r["url"], xml))
    return sorted(out, key=repr)


def made_up_documents():
    """Documents made up for the test: nesting, raw signs, sections, events outside sentences."""
    event = '<TRUEEVENT_OS_A_P id=1 prop_topic_x=sentence q="a\'b">%s</TRUEEVENT_OS_A_P>'
    texts = [
        "<doc><s>one " + event % "R&D a=b &amp; <b>bold</b>" + " tail</s>" + event % "outside" + "</doc>",
        "<s>outer <s>" + event % ("x <EVENT_B_X z='\"'>in</EVENT_B_X>") + "</s> and " + event % "y" + "</s>",
        "<doc><s><![CDATA[a < b & c]]>=<!-- note -->abc" + event % "t" + "]]<!---->&gt;</s></doc>",
        "<doc><s><sa.irrelevant.rule k=1>" + event % "kept" + "</sa.irrelevant.rule></s></doc>",
        "<doc><s xmlns:p='u' p:a='1' xml:lang='en'><p:c/>" + event % "spaced" + "</s></doc>",
        "<doc><s>broken</doc>", "", None]
    return [(i, "org", "2020-01-01", f"u{i}", t if t is None else html.escape(t, quote=False) if i % 2 == 0 and "&" not in t
             else t) for i, t in enumerate(texts + texts[:2])]


SCHEMA = "row_no long, organization_name string, article_date string, url string, annotated_text string"


@pytest.mark.parametrize("source", ["made up", "small_dir", "odd_dir"])
def test_extractions_equal_row_by_row_version(spark, request, source):
    if source == "made up":
        rows = spark.createDataFrame(made_up_documents(), SCHEMA)
    else:
        rows = spark.read.parquet(request.getfixturevalue(source) + "/annotator_results.parquet")
    got = []
    for r in cq.extract_annotations(rows).collect():
        xml = None
        if r["annotated_sentence"] is not None:
            # Scoring repairs the sentence once more before it parses it.
            repaired = brute.repair(r["annotated_sentence"])
            xml = ET.fromstring(repaired)
            assert "".join(xml.itertext()) == r["sentence"]
        got.append((*r[:8], r["url"], xml))
    want = expected([r.asDict() for r in rows.collect()])
    assert len(want) > 5 and sorted((g[:9] for g in got), key=repr) == sorted((w[:9] for w in want), key=repr)
    events = {w[:2]: w[9] for w in want}
    for g in got:
        if g[9] is not None and "sa.irrelevant.rule" not in events[g[:2]]:
            assert repr(shape(g[9])) == events[g[:2]]


def test_written_markup_ignores_the_order_of_attributes():
    assert write_markup(ET.fromstring("<s b='2' a='1'/>")) == write_markup(ET.fromstring('<s a="1" b="2"></s>'))


def test_extracted_table_can_be_scored(spark, small_dir, tmp_path):
    jobs.extract(spark, small_dir, str(tmp_path))
    spark.read.parquet(small_dir + "/theme_catalog.parquet").write.parquet(str(tmp_path / "theme_catalog.parquet"))
    scores = score_queries.aggregate_signed_by_date(spark, str(tmp_path))
    assert scores.where(F.col("score") != 0).count() > 0
    assert_same(spark.read.parquet(str(tmp_path / "quarantine")), cq.annotator_quarantine(spark, small_dir),
                ["row_no", "reason"])
