"""Annotation markup: repair and parsing.

The annotator writes events as XML elements (``TRUEEVENT_*``) inside a
sentence.  Its output is not quite XML: attribute values may be unquoted,
ampersands are raw, and some sentences are wrapped in ``sa.irrelevant.rule``
tags.  ``repair_markup`` fixes these with JVM-side regular expressions;
``markup_elements`` parses the repaired text in an Arrow-batched Python helper
(the one step Spark's built-ins cannot do: nested elements in document order,
with a well-formedness verdict instead of a failed task).  ``sentence_events``
does the same for whole documents and adds the sentence around each event.
"""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

ATTR_TYPE = StructType([StructField("name", StringType()), StructField("value", StringType())])
ELEMENT_TYPE = StructType([
    StructField("tag", StringType()),
    StructField("text", StringType()),
    StructField("attrs", ArrayType(ATTR_TYPE)),
])
PARSED_TYPE = StructType([
    StructField("status", StringType()),
    StructField("elements", ArrayType(ELEMENT_TYPE)),
])

SENTENCE_TAG = "s"
RULE_TAG = "sa.irrelevant.rule"
DOCUMENT_TYPE = StructType([
    StructField("status", StringType()),
    StructField("events", ArrayType(StructType([
        StructField("tag", StringType()), StructField("text", StringType()), StructField("sentence_no", IntegerType())]))),
    StructField("sentences", ArrayType(StructType([
        StructField("text", StringType()), StructField("markup", StringType())]))),
])

# The same as Arrow types.
_ELEMENTS = pa.list_(pa.struct({
    "tag": pa.string(), "text": pa.string(), "attrs": pa.list_(pa.struct({"name": pa.string(), "value": pa.string()}))}))
PARSED_ARROW = pa.struct({"status": pa.string(), "elements": _ELEMENTS})
DOCUMENT_ARROW = pa.struct({
    "status": pa.string(),
    "events": pa.list_(pa.struct({"tag": pa.string(), "text": pa.string(), "sentence_no": pa.int32()})),
    "sentences": pa.list_(pa.struct({"text": pa.string(), "markup": pa.string()}))})

# Parsed documents are turned into Arrow data after so many characters or documents.
BLOCK_CHARS = 1 << 18
BLOCK_DOCUMENTS = 1000

STATUS_OK = "ok"
STATUS_NULL = "null_markup"
STATUS_MALFORMED = "not_well_formed"


def repair_markup(col: Column, drop_rule_tags: bool = True) -> Column:
    """Quote bare attribute values, escape ampersands and (for sentence markup)
    drop the rule wrapper tags."""
    quoted = F.regexp_replace(col, r"=([a-z0-9_]+)", "='$1'")
    escaped = F.regexp_replace(quoted, "&", "&amp;")
    if not drop_rule_tags:
        return escaped
    return F.regexp_replace(escaped, r"</?sa\.irrelevant\.rule>", "")


def decode_escaped_markup(col: Column) -> Column:
    """Decode the HTML escapes the annotator applies to whole documents."""
    return F.replace(F.replace(F.replace(col, F.lit("&lt;"), F.lit("<")),
                               F.lit("&gt;"), F.lit(">")),
                     F.lit("&quot;"), F.lit('"'))


def parse_elements(markup: str | None, prefixes: tuple[str, ...]) -> tuple[str, list | None]:
    """Parse one markup string; return (status, elements whose tag has a prefix)."""
    if markup is None:
        return STATUS_NULL, None
    try:
        root = ET.fromstring(markup)
    except (ET.ParseError, ValueError):
        return STATUS_MALFORMED, None
    found = []
    for node in root.iter():
        tag = node.tag
        if isinstance(tag, str) and tag.startswith(prefixes):
            found.append({
                "tag": tag,
                "text": "".join(node.itertext()),
                "attrs": [{"name": k, "value": v} for k, v in node.attrib.items()],
            })
    return STATUS_OK, found


def parse_in_blocks(texts: pa.Array, parse: Callable[[str | None], tuple], kind: pa.StructType) -> pa.Array:
    """``parse`` of each text as one Arrow array of structs.

    Only a block of parsed documents exists as Python objects at a time; they
    take many times the memory of the texts.
    """
    names = [field.name for field in kind]
    parts, rows, chars = [], [], 0
    for value in texts:
        text = value.as_py()
        rows.append(dict(zip(names, parse(text))))
        chars += len(text or "")
        if chars >= BLOCK_CHARS or len(rows) >= BLOCK_DOCUMENTS:
            parts.append(pa.array(rows, kind))
            rows, chars = [], 0
    return pa.concat_arrays([*parts, pa.array(rows, kind)])


def markup_elements(prefixes: tuple[str, ...] = ("TRUEEVENT",)):
    """Build a vectorized UDF: repaired markup -> struct<status, elements>."""

    @arrow_udf(PARSED_TYPE)
    def _parse(markup: pa.Array) -> pa.Array:
        return parse_in_blocks(markup, lambda text: parse_elements(text, prefixes), PARSED_ARROW)

    # Spark would otherwise parse again for each filter on the result.
    return _parse.asNondeterministic()


# Text that the repair would change or XML would not take as it stands: a bare
# value after '=', '<', and the end of a character section.
_PROTECTED = re.compile(r"=(?=[a-z0-9_])|<|\]\]>")
_GUARDS = {"=": "=<!---->", "<": "<![CDATA[<]]>", "]]>": "]]<!---->>"}


def _guarded(text: str | None) -> str:
    return _PROTECTED.sub(lambda m: _GUARDS[m[0]], text or "")


def _quoted(value: str) -> str:
    # A parsed value holds one kind of quote at most, as the markup has no quote escapes.
    quote = "'" if '"' in value else '"'
    return quote + value + quote


def write_markup(node: ET.Element) -> str:
    """``node`` as markup that gives the same elements, attributes and texts after repair.

    Ampersands stay raw, as the repair escapes them.  Attributes come in the
    order of their names, so equal elements give equal markup.
    """
    spaces = {"http://www.w3.org/XML/1998/namespace": "xml"}

    def name(qualified: str) -> str:
        if qualified[0] != "{":
            return qualified
        space, local = qualified[1:].split("}")
        return f"{spaces.setdefault(space, f'n{len(spaces)}')}:{local}"

    parts: list[str] = []
    open_nodes: list[tuple[ET.Element | None, str]] = [(node, "")]
    while open_nodes:
        element, closing = open_nodes.pop()
        parts.append(closing)
        if element is None:
            continue
        tag = name(element.tag)
        attributes = "".join(f" {name(k)}={_quoted(v)}" for k, v in sorted(element.attrib.items()))
        parts.append(f"<{tag}{attributes}>{_guarded(element.text)}")
        # The space keeps the repair from taking the end of a rule tag that it leaves the start of.
        end = f"</{tag} >" if tag == RULE_TAG and attributes else f"</{tag}>"
        open_nodes.append((None, end + (_guarded(element.tail) if element is not node else "")))
        open_nodes += [(child, "") for child in reversed(element)]
    start, markup = len(f"<{name(node.tag)}"), "".join(parts)
    declared = "".join(f" xmlns:{prefix}={_quoted(space)}" for space, prefix in spaces.items() if prefix != "xml")
    return markup[:start] + declared + markup[start:]


def parse_sentence_events(markup: str | None, prefixes: tuple[str, ...]) -> tuple[str, list | None, list | None]:
    """(status, events, sentences): each event with the number of the innermost sentence around it."""
    if markup is None:
        return STATUS_NULL, None, None
    try:
        root = ET.fromstring(markup)
    except (ET.ParseError, ValueError):
        return STATUS_MALFORMED, None, None
    events, sentences = [], []
    numbers: dict[ET.Element, int] = {}
    nodes: list[tuple[ET.Element, ET.Element | None]] = [(root, None)]
    while nodes:
        node, around = nodes.pop()
        if node.tag == SENTENCE_TAG:
            around = node
        elif node.tag.startswith(prefixes):
            if around is not None and around not in numbers:
                numbers[around] = len(sentences)
                sentences.append({"text": "".join(around.itertext()), "markup": write_markup(around)})
            events.append({"tag": node.tag, "text": "".join(node.itertext()), "sentence_no": numbers.get(around)})
        nodes += [(child, around) for child in reversed(node)]
    return STATUS_OK, events, sentences


def sentence_events(prefixes: tuple[str, ...]):
    """Build a vectorized UDF: repaired document -> struct<status, events, sentences>."""

    @arrow_udf(DOCUMENT_TYPE)
    def _parse(markup: pa.Array) -> pa.Array:
        return parse_in_blocks(markup, lambda text: parse_sentence_events(text, prefixes), DOCUMENT_ARROW)

    return _parse.asNondeterministic()
