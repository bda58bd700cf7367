"""Long cells, single parses, orthogonal companies and long chains of links."""

import csv
import io
import re
import tracemalloc

import pyarrow as pa
import pytest

from compare import rows_of
from thematica.functions.markup import PARSED_ARROW, parse_elements, parse_in_blocks
from thematica.functions.shingles import signatures
from thematica.operators import scoring, similarity
from thematica.operators.components import connected_components
from thematica.plans import api_queries, gap_queries, markup_queries, score_queries
from thematica.plans.learning_queries import with_terms
from thematica.sources import tables


@pytest.mark.parametrize("query", [
    markup_queries.topic_hits, markup_queries.annotation_elements, markup_queries.quarantine_bad_markup,
    api_queries.api_topic_hits, score_queries.score_event_profile_api])
def test_each_row_is_parsed_once(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") <= 1


def test_companies_without_common_themes_are_not_similar(spark):
    rows = [(f"c{i}", f"t{i // 2}", 0.1 * (i + 1)) for i in range(6)]
    weights = spark.createDataFrame(rows, "main_company string, topic string, weight double")
    got = rows_of(similarity.exact_top_k(weights), ["main_company", "neighbor", "similarity"])
    assert got == sorted([(f"c{i}", f"c{i ^ 1}", 1.0) for i in range(6)])


def test_components_of_a_long_chain(spark):
    edges = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1002, 1001), (7000, 7000)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert rows_of(got, ["node", "component"]) == sorted(
        [(i, 0) for i in range(1, 301)] + [(1001, 1000), (1002, 1000)], key=repr)


@pytest.mark.parametrize("query", [score_queries.api_vs_batch_agreement, score_queries.aggregate_signed_by_date])
def test_scores_are_spread_over_topics_last(spark, small_dir, query):
    plan = query(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < min(plan.find(node) % len(plan) for node in ("Aggregate", "Join"))


def test_shingles_are_held_as_plain_numbers():
    texts = pa.array([None, "too short"] + [" ".join(f"w{i}x{j}" for j in range(3000)) for i in range(200)])
    tracemalloc.start()
    got = signatures(texts, 5, 15, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    sizes = [len(r["hashes"]) for r in got.to_pylist()]
    assert sizes == [0, 0] + [2996] * 200
    assert peak < 4 * 8 * sum(sizes)


def test_word_runs_of_a_long_text(spark):
    words = [f"W{i % 7919}" for i in range(20000)]
    texts = spark.createDataFrame([(0, " - ".join(words)), (1, "One, one TWO"), (2, " . "), (3, None)], "id int, text string")
    got = {r["id"]: r["terms"] for r in with_terms(texts, "text").collect()}
    low = [w.lower() for w in words]
    want = {" ".join(low[i:i + n]) for n in (1, 2, 3) for i in range(len(low) - n + 1)}
    assert len(got[0]) == len(want) and set(got[0]) == want
    assert sorted(got[1]) == ["one", "one one", "one one two", "one two", "two"]
    assert got[2] == got[3] == []


def test_only_known_phrases_are_counted(spark, small_dir):
    plan = gap_queries.missed_theme_mentions(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    depth = [len(re.match("[^A-Za-z]*", line)[0]) for line in plan]
    at = next(i for i, line in enumerate(plan) if re.search(r"Generate explode.*\[phrase#", line))
    above = [plan[i][depth[i]:] for i in range(at) if depth[i] < min(depth[i + 1:at + 1])]
    assert next(node for node in reversed(above) if not node.startswith(("Project", "Filter"))).startswith("Join")


def test_only_runs_that_begin_like_a_phrase_are_cut(spark, small_dir):
    plan = gap_queries.missed_theme_mentions(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString().split("\n")
    at = next(i for i, line in enumerate(plan) if re.search(r"Generate explode.*\[phrase#", line))
    texts_cut = next(i for i, line in enumerate(plan) if i > at and "Generate explode(regexp_extract_all" in line)
    assert any("Join LeftSemi" in line for line in plan[at:texts_cut])


def test_topics_and_weights_of_a_row_are_computed_once(spark, small_dir):
    rows = scoring.extraction_topic_rows(tables.extractions(spark, small_dir), with_text=False)
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate explode") < plan.index("prop_negation_event")
    assert plan.count(".attrs") == 1


def test_few_parsed_documents_are_held_at_a_time():
    document = "<d>" + "<EVENT_Some_type_P prop_topic_a='x' prop_b='y'>some text</EVENT_Some_type_P>" * 20 + "</d>"
    texts = pa.array([document, None, "<d>"] * 1000)
    tracemalloc.start()
    got = parse_in_blocks(texts, lambda text: parse_elements(text, ("EVENT_",)), PARSED_ARROW)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert got[:3].to_pylist() == got[-3:].to_pylist() == [
        dict(zip(("status", "elements"), parse_elements(text, ("EVENT_",)))) for text in texts[:3].to_pylist()]
    assert len(got) == len(texts) and peak < 8e6
