"""Corpus operators against brute-force versions on small made-up documents."""

import base64
import gzip
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

import corpus_pipeline
from corpus import WORDS, documents, prose, texts
from thematica.llm import (decontamination, jaccard, language, packing, personal, quality, queries, secrets,
                           substrings, toxicity, urls)

WORD = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_every_operator_accepts_an_empty_table(spark, docs):
    none, vocabulary = docs.limit(0), queries.vocabulary_path()
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, prose(2, 60))], "item_id long, text string")
    results = [quality.quality_report(none), secrets.secret_report(none), personal.personal_data_report(none),
               substrings.repeated_string_report(none), jaccard.near_duplicate_components(none),
               packing.pack(none, vocabulary), decontamination.benchmark_matches(none, items),
               decontamination.benchmark_matches(docs, items.limit(0)),
               language.predict_language(none, language.fit_language_network(none)),
               toxicity.score_toxicity(none, toxicity.fit_lexicon(none, labels)),
               urls.judge_urls(spark.createDataFrame([], "page_id long, url string"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_quality_counts(docs):
    got = by_id(quality.quality_report(docs))
    for i, text in enumerate(texts()):
        text = text or ""
        words = WORD.findall(text)
        windows = [tuple(words[j:j + 8]) for j in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k for j, w in enumerate(windows) if often[w] > 1 for k in range(j, j + 8)}
        lines = Counter(line for line in text.split("\n") if WORD.search(line))
        row = got[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), sum(lines.values()) - len(lines), len(repeated))
        assert row["base_failed"] == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row["kept"] and row["base_failed"])
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} - {None} == {i for i, r in got.items() if r["kept"]} - {None}


def test_order_of_rules_does_not_change_the_verdict(docs):
    one = quality.keep_good_documents(docs, rules=quality.RULES)
    other = quality.keep_good_documents(docs, rules=quality.RULES[::-1])
    assert one.exceptAll(other).count() == other.exceptAll(one).count() == 0


def test_near_duplicate_components(docs):
    sets = {}
    for i, text in enumerate(texts()):
        words = [w.lower() for w in WORD.findall(text or "")]
        sets[i] = ({tuple(words[j:j + 5]) for j in range(len(words) - 4)} if len(words) > 4
                   else {tuple(words)} if words else set())
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    # The second run joins every region in many small chunks.
    for region in (jaccard.REGION_SHINGLES, 300):
        got = by_id(jaccard.near_duplicate_components(docs, region))
        assert {i: (got[i]["n_shingles"], got[i]["component_id"]) for i in sets} == {
            i: (len(sets[i]), component[i]) for i in sets}
    kept = jaccard.keep_one_per_component(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == sorted(set(component.values()))


def test_region_join_finds_every_pair_between_components():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 60, (4, 60), dtype=np.uint64)
    sets = [np.unique(np.append(b[rng.random(60) < 0.93], rng.integers(0, 1 << 60, 3, dtype=np.uint64)))
            for b in base for _ in range(25)]
    want = [(i, j) for i in range(100) for j in range(i + 1, 100)
            if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
    assert want and jaccard.join_region(sets, np.arange(100)) == want


def test_pages_of_one_template_join_in_chunks(spark):
    # Pages that share most of their words, none linked but for two pairs.
    shared = prose(1, 130).split()
    pages = [" ".join([*shared, *prose(100 + i, 17).split()]) for i in range(120)]
    pages += [pages[3] + " end", pages[7] + " end"]
    docs = spark.createDataFrame(list(enumerate(pages)), "doc_id long, text string")
    got = by_id(jaccard.near_duplicate_components(docs, 3000))
    assert {i: r["component_id"] for i, r in got.items()} == {**{i: i for i in range(120)}, 120: 3, 121: 7}


def test_repeated_strings(docs):
    got, seen = by_id(substrings.repeated_string_report(docs.where("doc_id is not null"))), set()
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for j in range(len(data) - 99):
            gone[j:j + 100] |= data[j:j + 100] in seen
            seen.add(data[j:j + 100])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["kept_sha256"]) == (
            len(data), gone.sum(), sha256(kept).hexdigest())


def test_personal_data_is_found_and_revealing_names_removed(spark):
    # Made-up people, addresses and numbers.
    rows = [(i, f"Note {i} write to Jane Quixley at jq@made.example on item {w}") for i, w in enumerate(
        ["lamp", "desk", "chair"])] + [(i, f"please write a note at home on item {i}") for i in range(10, 60)]
    odd = "é a@b.c_d@e.f 999.1.1.1 1.2.3.4.5 card 4111 1111 1111 1111, +1 (555) 010-0199 +12"
    docs = spark.createDataFrame([*rows, (100, odd), (101, None)], "doc_id long, text string")
    report = by_id(personal.personal_data_report(docs))
    base = "email:2:7,email:7:13,ip:24:31,card:39:58,phone:60:77"
    assert report[100]["spans"] == base and report[100]["base_sha256"] == sha256(base.encode()).hexdigest()
    assert report[101]["spans"] == "" and report[10]["spans"] == ""
    clean = by_id(personal.sanitise(docs))
    assert "Quixley" not in clean[0]["text"] and "[email]" in clean[0]["text"] and "item lamp" in clean[0]["text"]
    assert clean[10]["text"] == "please write a note at home on item 10"


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_plain_values_equal_simple_patterns(spark):
    """Texts of numbers made up for the test, a megabyte long among them."""
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {"email": True, "ip": all(int(p) < 256 for p in value.split(".")) if kind == "ip" else True,
                "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    rng = random.Random(7)
    makers = [lambda: str(rng.randrange(10 ** rng.randrange(1, 20))), lambda: f"+{rng.randrange(10 ** 11)}",
              lambda: ".".join(str(rng.randrange(300)) for _ in range(4)), lambda: f"é{rng.randrange(99)}@a.b", lambda: "4111 1111-11111111"]
    rows = [" x ".join(rng.choice(makers)() for _ in range(n)) for n in (1, 2, 3, 4, 5, 50, 70_000)]
    got = by_id(personal.personal_data_report(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")))
    for i, text in enumerate(rows):
        found = [f"{kind}:{m.start()}:{m.end()}" for kind, pattern in patterns.items()
                 for m in re.finditer(pattern, text) if valid(kind, m[0])]
        assert got[i]["base_sha256"] == sha256(",".join(found).encode()).hexdigest()


def test_copies_and_shared_footers_do_not_hide_telling_words(spark):
    # Made-up people and addresses.
    twice = f"Jane Quixley at jq@made.example {prose(5, 30)} ask Quixley or jq@made.example for more"
    footer = f" {prose(6, 12)} Zebulon zz@made.example"
    rows = [twice] * 100 + [prose(i, 30) + footer for i in range(100, 110)] + [prose(i, 30) for i in range(200, 400)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    clean = by_id(personal.sanitise(docs))
    assert not any("Quixley" in clean[i]["text"] or "Zebulon" in clean[i]["text"] for i in range(110))


def test_telling_words_are_replaced_in_the_whole_text(spark):
    # Made-up people and addresses.
    rows = [f"QUIXLEY, {prose(i, 40)} Jane Quixley at jq@made.example {prose(i + 50, 60)} Quixley." for i in range(5)]
    docs = spark.createDataFrame(list(enumerate([*rows, *(prose(i, 40) for i in range(100, 200))])),
                                 "doc_id long, text string")
    clean = by_id(personal.sanitise(docs))
    assert not any("quixley" in clean[i]["text"].lower() for i in range(5))
    assert by_id(personal.personal_data_report(docs))[0]["spans"].split(",")[1] == "term:0:7"


# The credentials below are made up.
SECRET = 'token = "abc123456"'
ENCODED = base64.b64encode(SECRET.encode()).decode()


@pytest.mark.parametrize("text, plain, decoded", [
    (f"see {SECRET}", ["assign:4:22"], []),
    ("see " + base64.b64encode(gzip.compress(base64.b64encode(SECRET.encode()))).decode(), [], ["decoded_assign"]),
    ("a token%20%3D%20abc123456 b", [], ["decoded_assign:2:25"]),
    ("a %2574oken=abc1234 b", [], ["decoded_assign:2:19"]),
    ("AKIA" + "Q" * 16 + " AKIAQ " + "0f" * 12 + " 0f", ["access:0:20", "hex:27:51"], []),
    # Thousands of escapes inside each other.
    ("a %" + "25" * 5000 + "41KIA" + "Q" * 16, ["hex:3:10005"], ["decoded_access:2:10024"]),
    ("a &#38;" + "#38;" * 5000 + "#65;KIA" + "Q" * 16, [], ["decoded_access:2:20030"]),
    ("a " + "%3" * 1100 + "%35 token%3Dabc1234", [], ["decoded_assign"]),
    # The same encoded part twice, and twice more inside another one.
    (f"{ENCODED} {ENCODED}", [], ["decoded_assign:0:28", "decoded_assign:29:57"]),
    (" ".join([ENCODED, *[base64.b64encode(f"{ENCODED} {ENCODED}".encode()).decode()] * 2]), [],
     ["decoded_assign:0:28", "decoded_assign:29:105", "decoded_assign:106:182"]),
    ("see dG9rZW49YWJjMTIz", [], ["decoded_assign:4:20"]),
    *((base64.b64encode(f"{mark}{SECRET}".encode()).decode(), [], ["decoded_assign:0:"])
      for mark in ("\ufeff", "\u200d", "\x1b[0m", "\0")),
    ("token = abc", [], []), ("", [], [])])
def test_secrets(text, plain, decoded):
    found, hidden = secrets.find_secrets(text)
    assert [f"{f.kind}:{f.start}:{f.end}" for f in found] == plain
    assert len(hidden) == len(decoded)
    assert all(f"{f.kind}:{f.start}:{f.end}".startswith(d) for f, d in zip(hidden, decoded, strict=True))
    assert secrets.find_secrets(secrets.redact(text)) == ([], [])


def test_long_texts_that_differ_never_hash_alike(spark):
    # Sums of powers modulo 2**64 are equal for these two, whatever the base.
    line = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = line.translate(str.maketrans("ab", "ba"))
    rows = [(0, f"{line}\n{other}\n{line}"), (1, f"{line} x y z"), (2, f"{other} x y z"), (3, f"{line} x y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert by_id(quality.quality_report(docs))[0]["n_dup_lines"] == 1
    assert {i: r["component_id"] for i, r in by_id(jaccard.near_duplicate_components(docs)).items()} == {
        0: 0, 1: 1, 2: 2, 3: 1}


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


ENCODINGS = {
    "UTF-16": lambda b: b64(b.decode().encode("utf-16-le")),
    "UTF-16 with mark": lambda b: b64(b.decode().encode("utf-16")),
    "a byte that is no text": lambda b: b64(b"x\xff" + b),
    "wrapped lines": lambda b: "\n".join(re.findall(".{1,20}", b64(b"some words before " + b))),
    "wrapped and escaped": lambda b: "\\n".join(re.findall(".{1,20}", b64(b"some words before " + b))),
    "wrapped gzip": lambda b: "\r\n  ".join(re.findall(".{1,24}", b64(gzip.compress(b, mtime=0)))),
    "second gzip member": lambda b: b64(gzip.compress(b"first", mtime=0) + gzip.compress(b, mtime=0)),
    "cut gzip": lambda b: b64(gzip.compress(b + random.Random(1).randbytes(500), mtime=0)[:-200]),
    "after a path": lambda b: "https://a.example/static/v2/" + b64(b),
    "gzip after a path": lambda b: "https://a.example/static/v2/" + b64(gzip.compress(b, mtime=0)),
    "zlib after a name": lambda b: "data_" + b64(zlib.compress(b)),
    "twice compressed": lambda b: b64(zlib.compress(gzip.compress(b, mtime=0))),
    "in a long archive": lambda b: b64(zlib.compress(b"- " * 900_000 + b + b" -" * 400_000)),
}


@pytest.mark.parametrize("encode", ENCODINGS.values(), ids=ENCODINGS)
def test_secrets_in_unclean_encodings(encode, monkeypatch):
    monkeypatch.setattr(secrets, "PIECE_BYTES", 1 << 20)
    # A made-up credential.
    text = "before " + encode(b'token = "abc123456"') + " after"
    plain, hidden = secrets.find_secrets(text)
    assert not plain and {f.kind for f in hidden} == {"decoded_assign"}
    clean = secrets.redact(text)
    assert clean.startswith("before ") and clean.endswith(" after") and secrets.find_secrets(clean) == ([], [])


def test_plain_secrets_equal_simple_patterns(spark, small_dir):
    """Whole documents against the patterns run one by one."""
    words = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    patterns = {"assign": words + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": "(AKIA[A-Z0-9]+)", "hex": "([0-9a-f]+)"}
    least = {"assign": 6, "access": 20, "hex": 24}
    docs = spark.read.parquet(small_dir + "/documents.parquet")
    want = {}
    for doc_id, text in docs.select("doc_id", "text").collect():
        found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern) in enumerate(patterns.items())
                 for m in re.finditer(pattern, text or "") if len(m[1]) >= least[kind]]
        want[doc_id] = sha256(",".join(f[2] for f in sorted(found)).encode()).hexdigest()
    got = secrets.secret_report(docs)
    assert {r["doc_id"]: r["base_sha256"] for r in got.collect()} == want


def test_secret_columns(docs):
    assert secrets.redact_secrets(docs).exceptAll(docs).count() == 0


def test_url_rules_and_vocabulary():
    judge = urls.UrlJudge(queries.URL_RULES)
    cases = {"http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
             "http://a.example.net/de/": ("a.example.net", "/de/", "net/", "block"),
             "http://example.com/de/x#y": ("example.com", "/de/x", "example.com/de/", "block"),
             "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
             "http://a.net": ("a.net", "", None, "allow"), "a.net/": ("", "", None, "allow"),
             "https://casino.example.com/": ("casino.example.com", "/", None, "block"),
             "https://free-bets.example.com/": ("free-bets.example.com", "/", None, "block"),
             "https://freedom.example.com/bets": ("freedom.example.com", "/bets", None, "allow"),
             None: ("", "", None, "allow")}
    assert {url: judge.judge(url) for url in cases} == cases


def test_disguised_insults_count_and_excepted_phrases_do_not():
    lexicon = toxicity.Lexicon({toxicity.fold(w): 2.0 for w in ("moron", "trash", "idiot")})
    assert lexicon.measure("you m0r0n") == lexicon.measure("you моrоn") == lexicon.measure("you MORON")
    assert lexicon.measure("the trash can is full") == (0.0, 0.0) == lexicon.measure("idiotic")
    assert lexicon.score("you moron") > lexicon.score("you there")


def test_toxicity_held_out(spark, large_dir):
    got = queries.document_toxicity(spark, large_dir)
    labels = spark.read.parquet(f"{large_dir}/labels.parquet")
    rows = got.join(labels, "doc_id").where("held_out and toxic is not null").select("toxic", "predicted").collect()
    hits = sum(r["toxic"] and r["predicted"] for r in rows)
    assert hits >= 0.8 * sum(r["toxic"] for r in rows) and hits >= 0.8 * sum(r["predicted"] for r in rows)


def test_language_held_out(spark, large_dir):
    docs = spark.read.parquet(f"{large_dir}/documents.parquet").select("doc_id", "lang")
    got = queries.document_languages(spark, large_dir).join(docs, "doc_id").where("held_out and lang is not null")
    assert got.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(spark, docs):
    network = language.train_network(np.full((4, language.WINDOW_BYTES), 97, np.uint8), np.array([0, 1, 0, 1]),
                                     ["aa", "bb"], epochs=1)
    got = by_id(language.predict_language(docs, network))
    assert {got[i]["lang_pred"] for i, t in enumerate(texts()) if not any(map(str.isalpha, t or ""))} == {"und"}


def test_packing_round_trip(docs):
    path = queries.vocabulary_path()
    reference = tokenizers.Tokenizer.from_file(path)
    placed = packing.pack(docs, path, with_ids=True).cache()
    rows = placed.where("doc_id is not null and doc_id != 3").orderBy("doc_id", "piece").collect()
    ids: dict[int, list[int]] = {}
    for r in rows:
        assert r["start"] == len(ids.setdefault(r["doc_id"], [])) and len(r["ids"]) == r["length"]
        ids[r["doc_id"]] += r["ids"]
    assert ids == {i: [*reference.encode(t or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
                   for i, t in enumerate(texts()) if i != 3}
    spans: dict[int, list[tuple[int, int]]] = {}
    for r in placed.collect():
        spans.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in spans.values():
        own.sort()
        assert [at for at, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= packing.SEQUENCE_TOKENS
    assert {len(s["ids"]) for s in packing.packed_sequences(placed).collect()} <= set(range(1, 1025))


def test_end_of_text_marks_are_single_tokens():
    path = queries.vocabulary_path()
    reference, own = tokenizers.Tokenizer.from_file(path), packing.Tokenizer(path)
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x  <|endoftext|>  \n y", "<|endoftext"):
        assert own.encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_prepared_corpus_holds_the_tokens(spark, docs):
    placed = corpus_pipeline.packing(spark, docs, "")
    sequences = packing.packed_sequences(placed).agg(F.sum(F.size("ids"))).first()[0]
    assert sequences == placed.agg(F.sum("length")).first()[0] > 0


def test_pipeline_prepares_a_corpus(spark, tmp_path):
    """Made-up documents: copies, a benchmark item, a credential, junk and odd rows."""
    clean, item = [f"{prose(i, 90)}\n{prose(i + 500, 40)}." for i in range(6)], prose(77, 40)
    rows = [*clean, clean[0], clean[1] + " end", f"{prose(20, 60)} {item} {prose(21, 60)}",
            f"{prose(30, 80)} {SECRET} {prose(31, 40)}", "too short", "again and again " * 60, "", None]
    docs = spark.createDataFrame([*((i, t, "en", "s", len(t or "")) for i, t in enumerate(rows)), (2, clean[2], "en", "s", 1)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    placed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(r["doc_id"] for r in placed) == [0, 1, 2, 3, 4, 5, 9]
    tokenizer = tokenizers.Tokenizer.from_file(queries.vocabulary_path())
    texts_left = {r["doc_id"]: tokenizer.decode([i for i in r["ids"] if i != packing.END_OF_DOCUMENT]) for r in placed}
    assert texts_left == {**dict(enumerate(clean)), 9: rows[9].replace(SECRET[:-1], "[secret]")}


def test_exact_fills_are_preferred():
    plan = packing.plan_sequences({600: 3, 424: 1, 300: 1, 124: 1, 200: 2, 24: 1})
    assert sum(n for _, n in plan) == 3 and Counter(sum(lengths) for lengths, _ in plan)[1024] == 3


def test_benchmark_items_are_found_word_for_word_and_reworded(spark, docs):
    item = prose(2, 60)
    reworded = " ".join("other" if i % 7 == 3 else w for i, w in enumerate(item.split()))
    more = spark.createDataFrame([(900, prose(70, 90) + " " + reworded + " " + prose(71, 50))],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, prose(99, 50)), (3, None), (4, "")], "item_id long, text string")
    got = decontamination.benchmark_matches(docs.select("doc_id", "text").unionByName(more), items)
    assert {(r["doc_id"], r["item_id"]) for r in got.collect()} == {(i, 1) for i in (*range(15, 25), 900)}
    assert decontamination.drop_contaminated(docs, items).columns == docs.columns


def test_short_benchmark_items_match_word_for_word_only(spark):
    items = spark.createDataFrame([(1, "Yes"), (2, "the answer is four"), (3, "Which river runs through the town?")],
                                  "item_id long, text string")
    texts = ["Yes, the answer to that is four.", "which river runs through the Town? " + prose(1, 40),
             "Through the town runs which of these, a road or a river?"]
    got = decontamination.benchmark_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), items)
    assert [(r["doc_id"], r["item_id"]) for r in got.collect()] == [(1, 3)]


def test_copies_of_thousands_of_benchmark_items_are_found(spark):
    rng = np.random.default_rng(7)
    words = np.array([a + b for a in WORDS for b in WORDS])

    def text(n):
        return " ".join(words[(len(words) * rng.random(n) ** 3).astype(int)])

    items = [(i, text(rng.integers(16, 60))) for i in range(2000)]
    docs = [(i, f"{text(rng.integers(20, 90))} {item} {text(50)}") for i, item in items]
    got = decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string").repartition(4),
                                            spark.createDataFrame(items, "item_id long, text string"))
    assert sum(r["doc_id"] == r["item_id"] for r in got.collect()) == len(items)


def test_benchmark_item_in_a_third_of_the_documents_is_found(spark):
    item = prose(2, 30)
    filler = [" ".join(f"{w}{i}" for w in prose(i, 60).split()) for i in range(300)]
    docs = [(i, f"{text} {item} {text}" if i % 3 == 0 else text) for i, text in enumerate(filler)]
    # The words around the copies belong to other items.
    items = [(1, item), *((2 + i, filler[i]) for i in range(3))]
    got = decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                                            spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"] for r in got.where("item_id = 1").collect()} == set(range(0, 300, 3))
