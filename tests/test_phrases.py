"""New themes: subjects planted in a made-up corpus are found, catalog themes and standard wording are not."""

import random

from pyspark.sql import functions as F

from thematica.operators.phrases import new_themes, runs_of

SYLLABLES = ["ba", "ce", "di", "fo", "gu", "ha", "ki", "lo", "mu", "ne", "pi", "ro"]


def filler(rng):
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(12))


def corpus_rows():
    rng, rows = random.Random(3), []
    for i in range(60):
        lines = ["Past performance is no promise of returns."]
        for j in range(30):
            subject = {0: "Tidal Turbines", 1: "clean water", 2: "smart tidal turbines"}.get(j) if i % 5 == 0 else None
            lines.append(f"{filler(rng)} {subject or filler(rng)}, {filler(rng)}")
        rows.append((f"org{i}", "\n".join(lines)))
    shared = f"{filler(rng)} family prospectus {filler(rng)}"
    rows += [(f"family{i}", shared) for i in range(10)]
    return [*rows, rows[0], ("empty", ""), ("none", None)]


def test_planted_subjects_are_found(spark):
    corpus = spark.createDataFrame(corpus_rows(), "organization_name string, article_text string").repartition(3)
    catalog = spark.createDataFrame([("signed", "topic_cleanwater", "clean_water ", True)],
                                    "profile string, topic string, display_name string, exported boolean")
    got = new_themes(corpus, catalog).collect()
    assert [(r["theme"], r["phrases"], r["n_organizations"], r["n_paragraphs"]) for r in got] == [
        ("tidal turbines", ["smart tidal", "smart tidal turbines", "tidal turbines"], 12, 24)]
    assert new_themes(corpus.limit(0), catalog).count() == 0
    assert {r["theme"] for r in new_themes(corpus, catalog.limit(0)).collect()} == {"tidal turbines", "clean water"}


def test_runs_of_consecutive_words(spark):
    lines = ["", "one", "one two", "a a a a", "é 東京 b2 ffff g"]
    rows = spark.createDataFrame([(line, n) for line in lines for n in (1, 2, 3)], "line string, n int")
    for r in rows.withColumn("runs", runs_of(F.col("line"), F.col("n"))).collect():
        words = r["line"].split()
        assert r["runs"] == [" ".join(words[i:i + r["n"]]) for i in range(len(words) - r["n"] + 1)]
