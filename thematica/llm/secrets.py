"""Finds credentials in texts, also inside encoded or compressed parts.

A text is the first layer of a worklist.  Percent-escapes, Unicode escapes,
base64 and compressed data found in a layer are decoded into new layers, which
are scanned and unwrapped in turn until nothing new appears.  Equal encoded
parts are opened once, and what they hold is reported at every place in the
original text where they stand.

Encoded parts are often not clean: they are wrapped into lines, follow a path
or a name without a break, hold UTF-16 or a few bytes that are no text at all.
So runs of lines are joined, compressed data is looked for inside a run, and
any decoded part with a stretch of plain characters is scanned.
"""

from __future__ import annotations

import binascii
import re
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("passw", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+|\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2}|&#(?:[0-9]{1,7}|[xX][0-9A-Fa-f]{1,6});")
# The shortest credential, an assignment of 12 bytes, takes 16 characters.
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,})={0,2}")
LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[\x20\t]*"
WRAPPED = re.compile(rf"(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{{16,}}(?:{LINE_BREAK}[A-Za-z0-9+/_-]+)+)={{0,2}}")
URL_SAFE = str.maketrans("-_", "+/")
# How gzip and zlib data begin in base64: gzip anywhere in a run, zlib after a sign that may separate it.
COMPRESSED = re.compile(r"H4sI|(?:^|(?<=[+/]))e(?:A[EF]|[FJN])")
HEAD = 1 << 12
PLAIN = re.compile(rb"[\t\n\r\x20-\x7e]{12}")
LONGEST_ESCAPE = 12
# Compressed parts are read in pieces of this size, each with the end of the one before.
PIECE_BYTES = 32 << 20
OVERLAP_BYTES = 1 << 20


class Finding(NamedTuple):
    start: int
    kind: str
    end: int


class Source(NamedTuple):
    """Maps spans of a decoded text to the text around it, which may have a source itself."""

    span: Callable[[int, int], tuple[int, int]]
    outer: Source | None


class Layer(NamedTuple):
    """A text of the worklist; the original one has no source."""

    text: str
    source: Source | None = None

    def origin(self, start: int, end: int) -> tuple[int, int]:
        """The span's place in the original text."""
        source = self.source
        while source:
            start, end = source.span(start, end)
            source = source.outer
        return start, end


def scan(text: str) -> list[Finding]:
    """Credentials written plainly in ``text``."""
    found = []
    lowered = text.lower()
    if any(word in lowered for word in ASSIGN_WORDS):
        found += [Finding(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [Finding(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [Finding(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return found


def _unescape(code: str) -> str:
    if code[0] == "%":
        return unquote(code, errors="replace")
    number = int(code[2:], 16) if code[0] == "\\" else int(code[3:-1], 16) if code[2] in "xX" else int(code[2:-1])
    return chr(number) if number < 0x110000 and not 0xD800 <= number < 0xE000 else "�"


def _decode(text: str, escape: re.Match[str]) -> tuple[str, int]:
    """The decoded escape and its end; one that decodes to the start of another goes on with that."""
    decoded, end = _unescape(escape[0]), escape.end()
    while decoded[-1] in "%\\&" and (inner := ESCAPE.match(decoded[-1] + text[end:end + LONGEST_ESCAPE])):
        decoded = decoded[:-1] + _unescape(inner[0])
        end += len(inner[0]) - 1
    return decoded, end


def _unescaped(layer: Layer) -> Layer | None:
    """The layer with its escapes decoded; spans map back character by character."""
    if not any(mark in layer.text for mark in ("%", "\\u", "\\x", "&#")):
        return None
    parts, starts, sources, at, length = [], [], [], 0, 0
    while m := ESCAPE.search(layer.text, at):
        decoded, end = _decode(layer.text, m)
        for text, source, step in ((layer.text[at:m.start()], at, 1), (decoded, m.start(), 0)):
            if text:
                parts.append(text)
                starts.append(length)
                sources.append((source, end, step))
                length += len(text)
        at = end
    if not at:
        return None
    parts.append(layer.text[at:])
    starts.append(length)
    sources.append((at, len(layer.text), 1))

    def span(start: int, end: int) -> tuple[int, int]:
        first, last = bisect_right(starts, start) - 1, bisect_right(starts, end - 1) - 1
        (a, _, step_a), (b, b_end, step_b) = sources[first], sources[last]
        return a + step_a * (start - starts[first]), b + end - starts[last] if step_b else b_end

    return Layer("".join(parts), Source(span, layer.source))


def _inflated(data: bytes) -> Iterator[bytes]:
    """Decompressed pieces of gzip or zlib data, all members of it; nothing if it is neither."""
    before = b""
    while data[:2] == b"\x1f\x8b" or (len(data) > 1 and data[0] & 15 == 8 and int.from_bytes(data[:2]) % 31 == 0):
        member = zlib.decompressobj(47)
        while not member.eof:
            try:
                piece = member.decompress(data, PIECE_BYTES)
            except zlib.error:
                return
            if not piece:
                break
            yield before + piece
            before, data = piece[-OVERLAP_BYTES:], member.unconsumed_tail
        data = member.unused_data


def _texts(data: bytes, opened: frozenset[bytes] = frozenset()) -> Iterator[str]:
    """Texts that bytes hold, compressed or not; none if they have no stretch of plain characters."""
    pieces = _inflated(data)
    if first := next(pieces, None):
        # Some compressed data decompresses to itself.
        digest = sha256(data).digest()
        for piece in chain([first], pieces) if digest not in opened else ():
            yield from _texts(piece, opened | {digest})
        return
    if data.count(0) * 4 > len(data):
        # UTF-16 and UTF-32 put zero bytes between plain characters.
        data = data.replace(b"\0", b"")
    if PLAIN.search(data):
        try:
            yield data.decode()
        except UnicodeDecodeError:
            yield data.decode("latin-1")


def _from_base64(run: str) -> bytes:
    usable = run[:-1] if len(run) % 4 == 1 else run
    return binascii.a2b_base64(usable + "=" * (-len(usable) % 4))


def _run_texts(run: str) -> Iterator[str]:
    """Texts in a run of base64 characters, wherever in it they begin."""
    for m in COMPRESSED.finditer(run):
        if next(_inflated(_from_base64(run[m.start():m.start() + HEAD])), None):
            yield from _texts(_from_base64(run[m.start():]))
    for start in range(4):
        found = False
        for text in _texts(_from_base64(run[start:])):
            yield text
            found = text.isascii()
        if found:
            # A clean text: the other alignments hold noise.
            return


def _decoded_blobs(text: str) -> Iterator[tuple[str, int, int]]:
    """Texts held in base64 parts, compressed or not, with their span."""
    for pattern in (BASE64, WRAPPED):
        for m in pattern.finditer(text):
            run = re.sub(LINE_BREAK, "", m[1]) if pattern is WRAPPED else m[1]
            for decoded in _run_texts(run.translate(URL_SAFE)):
                yield decoded, *m.span()


def _digest(text: str) -> bytes:
    return sha256(text.encode("utf-8", "surrogatepass")).digest()


def find_secrets(text: str) -> tuple[list[Finding], list[Finding]]:
    """(plain findings, findings in decoded layers), both as spans of ``text``.

    Kinds of decoded findings start with ``decoded_``.
    """
    plain = scan(text)
    known, hidden = set(plain), set()
    # What holds each kind of finding and each decoded part: another part, by digest, or a span of ``text``.
    holders: defaultdict[str | bytes, set[bytes | tuple[int, int]]] = defaultdict(set)

    def unwrap(layer: Layer | None, part: bytes | None) -> Iterator[tuple[Layer, bytes]]:
        """Note the findings of a layer and give the new parts inside it."""
        while layer:
            if part or layer.source:
                for found in scan(layer.text):
                    holders[found.kind].add(part or layer.origin(found.start, found.end))
            for decoded, start, end in _decoded_blobs(layer.text):
                inner = _digest(decoded)
                new = inner not in holders
                holders[inner].add(part or layer.origin(start, end))
                if new:
                    yield Layer(decoded), inner
            layer = _unescaped(layer)

    # Parts are unwrapped as soon as they are found, so only those around the current one are in memory.
    work = [unwrap(Layer(text), None)]
    while work:
        if found := next(work[-1], None):
            work.append(unwrap(*found))
        else:
            work.pop()
    for kind in KINDS:
        reached, inside = set(), [kind]
        while inside:
            new = holders.get(inside.pop(), set()) - reached
            reached |= new
            inside += [holder for holder in new if isinstance(holder, bytes)]
        hidden |= {Finding(place[0], f"decoded_{kind}", place[1]) for place in reached
                   if isinstance(place, tuple) and Finding(place[0], kind, place[1]) not in known}
    return sorted(plain, key=lambda f: (f.start, KINDS.index(f.kind))), sorted(hidden)


def _joined(findings: list[Finding]) -> str:
    return ",".join(f"{f.kind}:{f.start}:{f.end}" for f in findings)


def redact(text: str, marker: str = "[secret]") -> str:
    """``text`` with every finding replaced; overlapping findings become one marker."""
    plain, hidden = find_secrets(text)
    parts, at = [], 0
    for start, _, end in sorted(plain + hidden):
        if start >= at:
            parts += [text[at:start], marker]
        at = max(at, end)
    return "".join(parts) + text[at:]


def secret_report(docs: DataFrame) -> DataFrame:
    """Findings of every document as counts, a digest and a list of spans.

    Columns: doc_id, n_assign, n_access, n_hex (plain findings), base_sha256
    (digest of the plain findings), spans (plain and decoded findings, as
    kind:start:end in code points).  Null and empty texts have none; repeated
    rows are reported each.
    """
    names = ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[], [], [], [], []]
            for text in batch.column(1):
                plain, hidden = find_secrets(text.as_py() or "")
                kinds = [f.kind for f in plain]
                spans = sorted(plain + hidden, key=lambda f: (f.start, f.kind.startswith("decoded"),
                                                              KINDS.index(f.kind) if f.kind in KINDS else 0, f))
                for column, value in zip(columns, (*map(kinds.count, KINDS),
                                                   sha256(_joined(plain).encode()).hexdigest(),
                                                   _joined(spans)), strict=True):
                    column.append(value)
            kinds_of = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, kinds_of)], names)

    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return source.mapInArrow(report, "doc_id long, n_assign long, n_access long, n_hex long, "
                                     "base_sha256 string, spans string")


def redact_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """All rows and columns of ``docs``, with the secrets in their texts replaced; null stays null."""
    def redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            i = batch.schema.get_field_index(text_column)
            texts = [None if t.as_py() is None else redact(t.as_py()) for t in batch.column(i)]
            yield batch.set_column(i, batch.schema.field(i), pa.array(texts, batch.schema.field(i).type))

    return docs.mapInArrow(redacted, docs.schema)
