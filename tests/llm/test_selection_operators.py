"""Clustering, importance resampling and source mixing against brute-force versions."""

import math
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus import documents, prose, texts
from thematica.llm import centroids, importance, mixing
from thematica.llm.numbering import number_rows

TOKEN = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
UPPER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark)


def test_places_are_gapless_in_groups_of_any_size(spark):
    rows = spark.range(5000).select((F.col("id") % 7 == 0).cast("int").alias("g"), F.lit(1).alias("tie"), "id")
    got = number_rows(rows.repartition(5), ["g"], [F.col("tie"), F.col("id").desc()], "place").collect()
    for group in (0, 1):
        ids = [r["id"] for r in sorted((r for r in got if r["g"] == group), key=lambda r: r["place"])]
        assert ids == sorted(ids, reverse=True)
        assert {r["place"] for r in got if r["g"] == group} == set(range(len(ids)))


def made_up_vectors(components):
    rng = np.random.default_rng(3)
    middles = rng.normal(0, 3, (6, components))
    rows = [(i, (middles[i % 6] + rng.normal(0, 0.2, components)).tolist(), i) for i in range(600)]
    rows += [(i, rows[0][1], 0) for i in range(600, 900)]
    bad = [None, [], [1.0] * (components - 1), [None] + [1.0] * (components - 1),
           [float("nan")] + [1.0] * (components - 1), [float("-inf")] + [1.0] * (components - 1)]
    return rows + [rows[5], (None, rows[7][1], 1)], [(1000 + i, v, None) for i, v in enumerate(bad)]


def test_clusters_equal_brute_force(spark):
    good, bad = made_up_vectors(8)
    table = spark.createDataFrame(good + bad, "vec_id long, embedding array<double>, cluster long").repartition(4)
    points = [(i, [math.floor(256 * x) for x in v]) for i, v, _ in good]
    start = sorted(points, key=lambda p: (p[0] is None, sha256(f"2:{p[0]}".encode()).hexdigest()))
    middles = [v for _, v in start[:12]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(middles))

    for _ in range(5):
        groups = defaultdict(list)
        for _, v in points:
            groups[nearest(v)[1]].append(v)
        for k, members in groups.items():
            middles[k] = [sum(column) // len(members) for column in zip(*members)]
    found = [(i, *nearest(v)[::-1]) for i, v in points]
    inertia = Counter()
    for _, k, distance in found:
        inertia[k] += distance
    digest = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in middles]
    want = Counter((i, k, d, inertia[k], inertia.total(), digest[k]) for i, k, d in found)
    got = centroids.cluster_vectors(table, clusters=12, components=8)
    assert Counter(map(tuple, got.collect())) == want
    assert centroids.cluster_vectors(table.where("vec_id >= 1000"), components=8).count() == 0


def test_hilbert_curve_visits_neighbours():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = [k.tobytes() for k in centroids.hilbert_keys(grid, 3)]
    path = grid[sorted(range(len(grid)), key=keys.__getitem__)]
    assert len(set(keys)) == len(grid)
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_boxes_rule_out_far_centroids_only():
    rng = np.random.default_rng(4)
    middles = np.floor(rng.normal(0, 500, (30, 8)))
    skipped = 0
    for middle in middles:
        points = np.floor(middle + rng.normal(0, 60, (50, 8)))
        left = centroids.candidates(points.min(axis=0), points.max(axis=0), middles)
        assert set(((points[:, None] - middles) ** 2).sum(axis=2).argmin(axis=1)) <= set(left)
        skipped += len(middles) - len(left)
    assert skipped > len(middles) ** 2 / 2


def runs(text, longest):
    words = TOKEN.findall((text or "").translate(UPPER))
    return [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_sample_equals_brute_force(spark, docs, longest, monkeypatch):
    # Short pieces, so that word runs cross their borders.
    monkeypatch.setattr(importance, "PIECE_BYTES", 50)
    target = [prose(2, 60), "One  TWO three", None]
    benchmark = spark.createDataFrame([(t,) for t in target], "text string")
    rows = docs.select("doc_id", "text").collect()
    s, t = (Counter(crc32(f.encode()) % 500 for text in group for f in runs(text, longest))
            for group in ([r["text"] for r in rows], target))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500))))
            for b in range(500)]
    want, order = {}, []
    for doc_id, text in rows:
        found = runs(text, longest)
        weight = sum(gain[crc32(f.encode()) % 500] for f in found) // len(found) if found else 0
        score = None
        if doc_id is not None:
            h = int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if len(runs(text, 1)) >= 20:
                order.append((-score, doc_id))
        want[doc_id] = (len(found), weight, score)
    drawn = [doc_id for _, doc_id in sorted(order)[:40 * len(order) // 100]]
    got = importance.importance_sample(docs, benchmark, 500, longest, percent=40).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: (r["n_features"], r["weight"], r["score"]) for r in got} == want
    assert sorted((r["rank"], r["doc_id"]) for r in got if r["rank"]) == list(enumerate(drawn, 1))


def test_importance_sample_of_nothing(spark, docs):
    none = spark.createDataFrame([], "text string")
    assert importance.importance_sample(docs.limit(0), none).count() == 0
    assert importance.importance_sample(docs, none).count() == docs.count()


def test_shares_stop_at_their_limits():
    assert mixing.share_out(100, [5, 2, 1], [300, 300, 300]) == [62.5, 25, 12.5]
    assert mixing.share_out(80, [5, 2, 1], [10, 300, 300]) == pytest.approx([10, 140 / 3, 70 / 3])
    assert mixing.share_out(90, [5, 2, 1], [0, 30, 60]) == [0, 30, 60]
    assert mixing.share_out(0, [], []) == []


def test_mix_meets_its_targets(spark):
    # One source holds most rows, many of them alike; others are small, missing or without words.
    rows = [(i, prose(i % 5, 5 + i % 90) if i % 3 else "same old words " * 10,
             "big" if i % 10 else ["a", "\U0001f600", "￿", None, "none"][i // 10 % 5], i) for i in range(3000)]
    rows = [(i, None if source == "none" else text, source, size) for i, text, source, size in rows]
    docs = spark.createDataFrame([*rows, (None, "no id", "a", 1)], "doc_id long, text string, source string, size long")
    plan = mixing.mixing_plan(docs.repartition(7)).collect()
    assert sorted(map(str, plan)) == sorted(map(str, mixing.mixing_plan(docs.coalesce(1)).collect()))
    name = {row[0]: row[2] for row in rows} | {None: "a"}
    size, taken, target = Counter(), Counter(), {}
    for row in plan:
        source = name[row["doc_id"]]
        size[source] += row["size"]
        taken[source] += row["size"] * row["copies"]
        target[source] = row["target"]
        assert 0 <= row["copies"] <= 3
    assert {row["doc_id"]: row["size"] for row in plan if row["doc_id"] is not None} == {
        i: len((text or "").split()) for i, text, _, _ in rows}
    order = ["a", "big", "none", "￿", "\U0001f600", None]
    want = mixing.share_out(size.total(), [5, 2, 1, 5, 2, 1], [3 * size[s] for s in order])
    assert [target[s] for s in order] == pytest.approx(want)
    assert all(abs(taken[s] - target[s]) <= 95 for s in order)


def test_few_long_documents_do_not_spoil_a_mix(spark):
    sizes = [("a", 4000), ("b", 7000)] + [("ab"[i % 2], 20 + i % 50) for i in range(800)] + [("c", 30)] * 900
    docs = spark.createDataFrame([(i, source, "word " * n) for i, (source, n) in enumerate(sizes)],
                                 "doc_id long, source string, text string")
    taken = (mixing.mixing_plan(docs).join(docs.select("doc_id", "source"), "doc_id")
             .groupBy("source").agg(F.sum(F.col("size") * F.col("copies")), F.first("target")))
    for _, words, target in taken.collect():
        assert abs(words - target) <= 0.01 * target


def test_mixed_documents_keep_their_columns(spark, docs):
    sourced = docs.dropDuplicates(["doc_id"]).withColumn("source", F.concat(F.lit("s"), F.col("doc_id") % 3))
    plan = mixing.mixing_plan(sourced)
    mixed = mixing.mix_documents(sourced, plan)
    assert mixed.columns == sourced.columns
    want = {r["doc_id"]: r["copies"] for r in plan.collect() if r["copies"] and r["doc_id"] is not None}
    assert Counter(r["doc_id"] for r in mixed.collect()) == want
    assert mixing.mixing_plan(sourced.limit(0)).count() == 0
