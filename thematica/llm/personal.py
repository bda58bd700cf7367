"""Removes personal data, and the terms that give away whose it is.

E-mail and IP addresses, card and phone numbers are found by pattern.  Every
distinct value is a protected entity.  Words near a value may reveal it even
where the value itself is blanked out: how much is estimated over the whole
corpus from how often word and value occur together and how often the word
occurs at all.  Telling words are replaced by a general one, and those that
almost determine the entity are removed.

Everything here is an expression or a join, without Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thematica.session import materialize

KINDS = ("email", "ip", "card", "phone")
# A match may begin where the one before it ended, or where its run of characters begins.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
WORD_PATTERN = r"\p{L}{3,}"
CONTEXT_CHARACTERS = 60

# Share of an entity's information that a word may reveal before it is generalised, or removed.
GENERALISE_FROM = 0.7
REMOVE_FROM = 0.9
LEAST_TEXTS = 2

_PLACE = "struct<start:int,end:int,value:string,before:string,after:string>"


def places(text: Column, pattern: str | Column) -> Column:
    """All matches of ``pattern`` with their code-point spans and the text around them.

    Spans follow from the lengths of the matches and of the texts between them.
    They are added up in about as many groups as a group has matches, first
    within each and then over all, since a growing array is copied at each step.
    """
    def locate(found: Column) -> Column:
        matches, between = found["matches"], found["between"]
        n = F.size(matches)
        width = F.ceil(F.sqrt(n)).cast("int")

        def step(state: Column, i: Column) -> Column:
            before, value = F.element_at(between, i), F.element_at(matches, i)
            start = state["at"] + F.length(before)
            end = start + F.length(value)
            place = F.struct(start.alias("start"), end.alias("end"), value.alias("value"),
                             F.right(before, F.lit(CONTEXT_CHARACTERS)).alias("before"),
                             F.left(F.element_at(between, i + 1), F.lit(CONTEXT_CHARACTERS)).alias("after"))
            return F.struct(end.alias("at"), F.concat(state["places"], F.array(place)).alias("places"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_PLACE}>").alias("places"))
        groups = F.transform(F.sequence(F.lit(1), n, width), lambda first: F.aggregate(
            F.sequence(first, F.least(first + width - 1, n)), start, step))

        def shift(state: Column, group: Column) -> Column:
            at = F.element_at(state, -1) + group["at"]
            return F.concat(state, F.array(at))

        def shifted(groups: Column) -> Column:
            offsets = F.aggregate(groups, F.array(F.lit(0)), shift)
            return F.flatten(F.zip_with(groups, F.slice(offsets, F.lit(1), F.size(groups)), lambda group, at: F.transform(
                group["places"], lambda p: F.struct(
                    (p["start"] + at).alias("start"), (p["end"] + at).alias("end"),
                    *(p[name].alias(name) for name in ("value", "before", "after"))))))

        return F.transform(F.array(groups), shifted)[0]

    def with_gaps(matches: Column) -> Column:
        both = F.struct(matches.alias("matches"), F.split(text, pattern, -1).alias("between"))
        return F.when(F.size(matches) > 0, F.transform(F.array(both), locate)[0]).otherwise(
            F.array().cast(f"array<{_PLACE}>"))

    return F.transform(F.array(F.regexp_extract_all(text, F.lit(pattern), F.lit(0))), with_gaps)[0]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check-digit test of card numbers: every second digit from the right counts double."""
    doubled = F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))
    total = F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0),
        lambda total, i: total + F.when(i % 2 == 1, F.substring(F.reverse(digits), i, F.lit(1)).cast("int"))
        .otherwise(doubled[F.substring(F.reverse(digits), i, F.lit(1)).cast("int")]))
    return total % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(
            "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    digits = F.length(_digits(value))
    if kind == "card":
        return F.when(digits.between(16, 19), passes_luhn(_digits(value))).otherwise(False)
    return digits.between(8, 15) if kind == "phone" else F.lit(True)


def find_values(text: Column) -> Column:
    """Valid values of all kinds in one array, by kind and start."""
    def of_kind(kind: str) -> Column:
        valid = F.filter(places(text, PATTERNS[kind]), lambda p: _is_valid(kind, p["value"]))
        return F.transform(valid, lambda p: F.struct(F.lit(kind).alias("kind"), *(
            p[name].alias(name) for name in ("start", "end", "value", "before", "after"))))

    return F.concat(*map(of_kind, KINDS))


def _context_words(values: DataFrame) -> DataFrame:
    """(row, text_id, entity, context, word) for the whole words around each value."""
    value = F.col("found")
    before = F.transform(places(F.concat(value["before"], F.lit(" ")), WORD_PATTERN), lambda p: F.struct(
        F.lower(p["value"]).alias("word"), (value["start"] - F.length(value["before"]) + p["start"]).alias("start"),
        (value["start"] - F.length(value["before"]) + p["end"]).alias("end")))
    after = F.transform(places(value["after"], WORD_PATTERN), lambda p: F.struct(
        F.lower(p["value"]).alias("word"), (value["end"] + p["start"]).alias("start"),
        (value["end"] + p["end"]).alias("end")))
    # A word at the far edge of a full context may be cut off.
    before = F.filter(before, lambda w: (F.length(value["before"]) < CONTEXT_CHARACTERS)
                      | (w["start"] > value["start"] - CONTEXT_CHARACTERS))
    after = F.filter(after, lambda w: (F.length(value["after"]) < CONTEXT_CHARACTERS)
                     | (w["end"] < value["end"] + CONTEXT_CHARACTERS))
    return (values.select("row", "text_id", F.xxhash64(value["kind"], value["value"]).alias("entity"),
                          F.xxhash64(value["before"], value["after"]).alias("context"),
                          F.explode(F.concat(before, after)).alias("near"))
            .select("row", "text_id", "entity", "context", "near.word"))


def telling_words(docs: DataFrame, values: DataFrame) -> DataFrame:
    """(row, words) with the words, and their disclosure, that reveal a value of the row.

    Words next to the values are judged.

    Disclosure is the pointwise mutual information of word and entity as a
    share of the entity's own information: 1 if the word occurs with that
    entity only, 0 if it says nothing.  All counts are of distinct texts, so
    copies of a document change nothing.  Words seen with an entity in a single
    text and context give no estimate and are left alone.
    """
    words = materialize(_context_words(values), "context-words")
    together = (words.groupBy("entity", "word").agg(
        F.countDistinct("text_id").alias("together"), (F.min("context") < F.max("context")).alias("contexts_differ"))
                .where((F.col("together") >= LEAST_TEXTS) | F.col("contexts_differ")))
    entities = values.groupBy(F.xxhash64("found.kind", "found.value").alias("entity")).agg(
        F.countDistinct("text_id").alias("entity_docs"))
    distinct_words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), F.lit(0)))
    distinct_texts = (docs.select(F.xxhash64("text").alias("text_id"), distinct_words.alias("words"))
                      .groupBy("text_id").agg(F.first("words").alias("words")))
    frequency = (distinct_texts.select(F.explode("words").alias("word")).groupBy("word")
                 .agg(F.count("*").alias("word_docs")))
    total = docs.select(F.xxhash64("text").alias("text_id")).distinct().agg(F.count("*").alias("docs"))
    share = F.least(F.col("together") / F.col("word_docs"), F.lit(1.0))
    information = F.log((F.col("docs") + 1) / F.col("entity_docs"))
    scored = (together.join(entities, "entity").join(frequency, "word").join(F.broadcast(total))
              .select("entity", "word", (1 + F.log(share) / information).alias("disclosure"))
              .where(F.col("disclosure") >= GENERALISE_FROM))
    held = values.select("row", F.xxhash64("found.kind", "found.value").alias("entity")).distinct()
    return (held.join(scored, "entity").groupBy("row", "word").agg(F.max("disclosure").alias("disclosure"))
            .groupBy("row").agg(F.collect_list(F.struct("word", "disclosure")).alias("words")))


def _occurrences(words: Column) -> Column:
    """start, end and disclosure of the given words wherever they stand in the text, outside the values."""
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(words["word"], "|"), F.lit(r")(?!\p{L})"))
    outside = F.filter(places(F.col("text"), pattern), lambda p: ~F.exists(
        "found", lambda value: (value["start"] < p["end"]) & (p["start"] < value["end"])))
    disclosure = F.map_from_entries(words)
    return F.transform(outside, lambda p: F.struct(
        p["start"].alias("start"), p["end"].alias("end"), disclosure[F.lower(p["value"])].alias("disclosure")))


def find_personal_data(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """doc_id, found (values) and telling (words with their disclosure) for every document.

    Null texts count as empty; repeated rows are reported each.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("text_id"),
                         find_values(F.col("text")).alias("found"), "text")
    if not keep_text:
        found = found.withColumn("text", F.when(F.size("found") > 0, F.col("text")))
    found = materialize(found, "personal-data")
    values = found.select("row", "text_id", F.explode("found").alias("found"))
    telling = F.when(F.size("words") > 0, _occurrences(F.col("words")))
    return (found.join(telling_words(texts, values), "row", "left").withColumn("telling", telling)
            .drop("row", "text_id", "words", *([] if keep_text else ["text"])))


def _joined(kind: Column, spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"] if kind is None else kind, s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("found", lambda p: p["kind"] == kind)).cast("long")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts, digest and spans of personal data in every document.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256 (digest of
    the values' spans), spans (values, then telling words as ``term``), as
    kind:start:end in code points.
    """
    found = find_personal_data(docs)
    base = _joined(None, F.col("found"))
    terms = _joined(F.lit("term"), F.col("telling"))
    return found.select(
        "doc_id",
        *(_count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(base, 256).alias("base_sha256"),
        F.concat_ws(",", F.nullif(base, F.lit("")), terms).alias("spans"))


def sanitise(docs: DataFrame) -> DataFrame:
    """doc_id and text with values replaced by their kind and telling words generalised or removed."""
    found = find_personal_data(docs, keep_text=True)
    words = F.transform(F.coalesce("telling", F.array().cast("array<struct<start:int,end:int,disclosure:double>>")),
                        lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"), F.when(
                            w["disclosure"] >= REMOVE_FROM, "").otherwise("[term]").alias("with")))
    values = F.transform("found", lambda p: F.struct(
        p["start"].alias("start"), p["end"].alias("end"), F.concat(F.lit("["), p["kind"], F.lit("]")).alias("with")))

    def replace(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        done = F.struct(span["end"].alias("at"), F.concat(state["text"], gap, span["with"]).alias("text"))
        # Of overlapping spans the first is written; the rest only moves on.
        moved = F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["text"].alias("text"))
        return F.when(span["start"] >= state["at"], done).otherwise(moved)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    text = F.aggregate(F.array_sort(F.concat(values, words)), start, replace, lambda state: F.concat(
        state["text"], F.substring(F.col("text"), state["at"] + 1, F.length("text"))))
    return found.select("doc_id", text.alias("text"))
