"""Find secrets in texts, also inside encoded layers.

Each text is the first entry of a worklist. A layer is scanned, then its
URL-encoded, Unicode-escaped, base64 and compressed parts are decoded; every new
layer joins the worklist until none is left. A layer seen before is skipped, so
layers that decode to themselves or to each other end. Every layer knows which
characters of the original text each of its characters came from, so all spans
refer to the original.
"""

from __future__ import annotations

import base64
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import accumulate, chain
from typing import NamedTuple
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.tables import table_path

#: Kind, pattern, the group whose length counts, and its least length.
KINDS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 32),
)
#: Runs that may be long enough, found faster than by the patterns themselves.
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
KEYWORD = re.compile(r"passw(?:or)?d|secret|token|api_?key", re.ASCII | re.IGNORECASE)
URL_ESCAPE = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
UNICODE_ESCAPE = re.compile(r"\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|\\U([0-9A-Fa-f]{8})")
#: The shortest secret, ``token:`` and 8 characters, has 19 characters in base64.
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{18,}={0,2}")
#: Runs that go on over line ends.
WRAPPED_RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]++(?:\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++")
BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
SHORTEST_RUN = 18
SHORTEST_TEXT = 14
READABLE_BYTES = re.compile(rb"(?:[\t\n\r\x20-\x7e]++|[\xc2-\xdf][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}"
                            rb"|\xf0[\x90-\xbf][\x80-\xbf]{2})++")
PRINTABLE = re.compile(r"[^\x00-\x08\x0B\x0C\x0E-\x1F\x7F-\x9F]*")
COMPRESSED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")
PACKED_START = re.compile(rb"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]")
#: A compressed layer that unpacks to more than this is scanned in blocks.
LARGEST_LAYER = 1 << 26
BLOCK = 1 << 22
#: Blocks share at least so many bytes, and any encoded run of up to LARGEST_LAYER that the first one's end would cut.
OVERLAP = 1 << 10
ENCODED = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-=%\\\r\n"
#: The URL-safe letters of base64 as standard ones, and all bytes that stand for nothing.
STANDARD_BASE64 = bytes.maketrans(b"-_", b"+/")
NOT_BASE64 = b"=%\\\r\n"

FOUND = "base string, spans string, n_assign long, n_access long, n_hex long"
Span = tuple[int, int, str]
#: Starts a stream of bytes anew at each call.
Stream = Callable[[], Iterator[bytes]]


class Layer(NamedTuple):
    """Decoded text; ``starts`` and ``ends`` give each character's place in the original, None if it is the original."""

    text: str
    starts: list[int] | None
    ends: list[int] | None

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return (start, end) if self.starts is None else (self.starts[start], self.ends[end - 1])


def scanned(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret that stands in ``text`` as it is."""
    found = []
    if KEYWORD.search(text):
        kind, pattern, group, least = KINDS[0]
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    if "AKIA" in text:
        kind, pattern, group, least = KINDS[1]
        found += [(kind, m.start(), m.end()) for m in pattern.finditer(text) if m.end() - m.start() >= least]
    found += [(KINDS[2][0], m.start(), m.end()) for m in HEX_RUN.finditer(text)]
    return found


def unpacked(data: bytes | memoryview) -> tuple[bytes | None, int]:
    """Gzip or zlib data unpacked, and its packed length; None if it is too large, length 0 if damaged or no such data."""
    try:
        unpacker = zlib.decompressobj(zlib.MAX_WBITS | 32)
        result = unpacker.decompress(data, LARGEST_LAYER)
        if unpacker.eof:
            return result, len(data) - len(unpacker.unused_data)
        return None, len(data) if len(result) == LARGEST_LAYER else 0
    except zlib.error:
        return None, 0


def unpacked_blocks(packed: Iterator[bytes]) -> Iterator[bytes]:
    """Packed data of any size unpacked bit by bit, up to its end or first damage."""
    unpacker = zlib.decompressobj(zlib.MAX_WBITS | 32)
    try:
        for data in packed:
            block = unpacker.decompress(data, BLOCK)
            while block:
                yield block
                block = unpacker.decompress(unpacker.unconsumed_tail, BLOCK)
            if unpacker.eof:
                return
    except zlib.error:
        return


def between(blocks: Iterator[bytes], start: int, end: int | None) -> Iterator[bytes]:
    """The bytes of a stream from ``start`` to ``end``, or to its last."""
    place = 0
    for block in blocks:
        if end is not None and place >= end:
            return
        if part := block[max(0, start - place) : None if end is None else end - place]:
            yield part
        place += len(block)


def base64_blocks(blocks: Iterator[bytes], shift: int) -> Iterator[bytes]:
    """A base64 run of any length decoded from its character ``shift`` on; line ends don't count."""
    rest = b""
    for block in blocks:
        body = rest + block.translate(STANDARD_BASE64, NOT_BASE64)
        skipped = min(shift, len(body))
        shift -= skipped
        cut = skipped + (len(body) - skipped) // 4 * 4
        yield base64.b64decode(body[skipped:cut])
        rest = body[cut:]
    yield decoded(rest.decode())


def run_texts(source: Stream) -> Iterator[str]:
    """Text in a base64 run that is too long to hold, plain or packed, wherever it starts."""
    for shift in range(4):
        data = partial(lambda shift: base64_blocks(source(), shift), shift)
        yield from large_texts(data)
        rest, place = b"", 0
        for block in chain(data(), [b""]):
            last, block = not block, rest + block
            # A start needs some bytes behind it to tell packed data from chance.
            ready = len(block) if last else max(0, len(block) - OVERLAP)
            at = 0
            while (match := PACKED_START.search(block, at)) and match.start() < ready:
                at = match.start() + 1
                unpacker = zlib.decompressobj(zlib.MAX_WBITS | 32)
                try:
                    unpacker.decompress(memoryview(block)[match.start():], BLOCK)
                except zlib.error:
                    continue
                yield from packed_texts(partial(between_anew, data, place + match.start()))
            rest, place = block[ready:], place + ready


def between_anew(source: Stream, start: int) -> Iterator[bytes]:
    return between(source(), start, None)


def packed_texts(source: Stream) -> Iterator[str]:
    """Text in packed data that is too large to hold, unpacked as often as needed."""
    def inner() -> Iterator[bytes]:
        return unpacked_blocks(source())

    yield from (packed_texts if next(inner(), b"").startswith(COMPRESSED) else large_texts)(inner)


def large_texts(source: Stream) -> Iterator[str]:
    """Text in a stream that is too large to hold, in overlapping blocks.

    An encoded run stays whole in one block. A run too long for that is read
    from the stream again once its end is known, and decoded bit by bit.
    """
    rest, place, run = b"", 0, None
    for new in source():
        block = rest + new
        yield from (m[0].decode() for m in READABLE_BYTES.finditer(block) if len(m[0]) >= SHORTEST_TEXT)
        cut = len(block.rstrip(ENCODED))
        if run is not None and cut > len(rest):
            yield from run_texts(partial(lambda a, b: between(source(), a, b), run,
                                         place + len(block) - len(new.lstrip(ENCODED))))
            run = None
        kept = max(0, min(cut, len(block) - OVERLAP))
        if run is not None or len(block) - kept > LARGEST_LAYER:
            run = place + cut if run is None else run
            kept = max(0, len(block) - OVERLAP)
        rest, place = block[kept:], place + kept
    if run is not None:
        yield from run_texts(partial(between_anew, source, run))


def readable(data: bytes) -> Iterator[str]:
    """Bytes as text, unpacked as often as needed; nothing if they aren't text."""
    seen = set()
    while data not in seen and data.startswith(COMPRESSED):
        inner, length = unpacked(data)
        if inner is None:
            if length:
                yield from packed_texts(lambda: iter([data]))
                return
            break
        seen.add(data)
        data = inner
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return
    if text and PRINTABLE.fullmatch(text):
        yield text


def decoded(body: str) -> bytes:
    body = body[: len(body) - (len(body) % 4 == 1)]
    return base64.b64decode(body + "=" * (-len(body) % 4))


def parts(run: str) -> Iterator[tuple[int, int, str, bool]]:
    """Start, end, text, and whether it was compressed, of every readable or compressed part of a base64 run, wherever it starts.

    Base64 has no mark for its start, so a run may begin with a piece of a path,
    and each of the four alignments is tried.
    """
    body = run.replace("-", "+").replace("_", "/")
    for shift in range(4):
        data = decoded(body[shift:])
        place = 0
        while match := PACKED_START.search(data, place):
            place = match.start() + 1
            inner, length = unpacked(memoryview(data)[match.start():])
            if length:
                place = match.start() + length
                start, end = shift + match.start() * 4 // 3, min(len(run), shift - (-place * 4 // 3))
                yield from ((start, end, text, True) for text in readable(data[match.start() : place]))
        for match in READABLE_BYTES.finditer(data):
            if len(match[0]) >= SHORTEST_TEXT:
                # A byte of the path before it may be readable by chance.
                first = next((i for i in range(match.start(), min(match.start() + 6, match.end()))
                              if i % 3 == 0 and shift + i and run[shift + i // 3 * 4 - 1] in "/-_"), match.start())
                yield (shift + first * 4 // 3, min(len(run), shift - (-match.end() * 4 // 3)),
                       data[first : match.end()].decode(errors="replace"), False)


def wrapped_layers(layer: Layer, lines: list[tuple[int, int]]) -> Iterator[Layer]:
    """Decoded base64 that goes on over several lines. Each character comes from the whole lines that it lies in."""
    pieces = [layer.text[start:end].rstrip("=") for start, end in lines]
    firsts = list(accumulate(map(len, pieces), initial=0))[:-1]
    for start, end, text, packed in parts("".join(pieces)):
        def origin(first: int, last: int, start: int = start) -> tuple[int, int]:
            line = bisect_right(firsts, first) - 1
            return layer.origin(lines[line][0] + max(0, start - firsts[line]), lines[bisect_right(firsts, last) - 1][1])

        if packed:
            places = [origin(start, end - 1)] * len(text)
        else:
            offsets = accumulate((len(c.encode()) for c in text), initial=0)
            places = [origin(start + at * 4 // 3, min(end - 1, start + at * 4 // 3 + 1)) for at, _ in zip(offsets, text)]
        yield Layer(text, [place[0] for place in places], [place[1] for place in places])


def base64_layers(layer: Layer) -> Iterator[Layer]:
    """Decoded base64 of a layer: single runs, and runs wrapped over several lines."""
    def part(start: int, end: int, text: str) -> Layer:
        start, end = layer.origin(start, end)
        return Layer(text, [start] * len(text), [end] * len(text))

    joined_ends = [0]
    joined_starts = [0]
    for match in WRAPPED_RUN.finditer(layer.text) if "\n" in layer.text else ():
        if match.end() - match.start() > SHORTEST_RUN:
            joined_starts.append(match.start())
            joined_ends.append(match.end())
            yield from wrapped_layers(layer, [m.span() for m in BASE64_LINE.finditer(layer.text, match.start(), match.end() + 2)
                                              if m.start() < match.end()])
    for match in BASE64_RUN.finditer(layer.text):
        run = match[0].rstrip("=")
        whole = [] if len(run) % 4 == 1 else readable(decoded(run.replace("-", "+").replace("_", "/")))
        text = None
        for text in whole:
            yield part(match.start(), match.end(), text)
        # Lines of a wrapped run have been searched at all alignments.
        if text is None and match.start() >= joined_ends[bisect_right(joined_starts, match.start()) - 1]:
            for start, end, text, _ in parts(run):
                yield part(match.start() + start, match.end() if end == len(run) else match.start() + end, text)


def unescaped(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with all escapes of one sort decoded in place; None if it has none."""
    parts, starts, ends, last = [], [], [], 0

    def keep(start: int, end: int) -> None:
        parts.append(layer.text[start:end])
        starts.extend(range(start, end) if layer.starts is None else layer.starts[start:end])
        ends.extend(range(start + 1, end + 1) if layer.ends is None else layer.ends[start:end])

    for match in pattern.finditer(layer.text):
        decoded = decode(match)
        if decoded is None:
            continue
        keep(last, match.start())
        last = match.end()
        width = (match.end() - match.start()) / len(decoded)
        for place, character in enumerate(decoded):
            start = match.start() + int(place * width)
            origin = layer.origin(start, max(start + 1, match.start() + int((place + 1) * width)))
            parts.append(character)
            starts.append(origin[0])
            ends.append(origin[1])
    if not last:
        return None
    keep(last, len(layer.text))
    return Layer("".join(parts), starts, ends)


def url_text(match: re.Match) -> str | None:
    return unquote_to_bytes(match[0]).decode(errors="replace")


def unicode_text(match: re.Match) -> str | None:
    code = int(match[1] or match[2] or match[3], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else None


def inner_layers(layer: Layer) -> Iterator[Layer]:
    """Everything that one decoding step finds in a layer."""
    if "%" in layer.text and (inner := unescaped(layer, URL_ESCAPE, url_text)):
        yield inner
    if "\\" in layer.text and (inner := unescaped(layer, UNICODE_ESCAPE, unicode_text)):
        yield inner
    yield from base64_layers(layer)


def secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Spans found in the text itself, and spans found in its decoded layers only.

    Spans are (start, end, kind) in code points of ``text``, each once. A
    secret inside a base64 or compressed part has that whole part as its span.
    """
    own = [(start, end, kind) for kind, start, end in scanned(text)]
    hidden, seen = set(), set()
    work = [inner_layers(Layer(text, None, None))]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        key = (blake2b(layer.text.encode(errors="replace"), digest_size=16).digest(), layer.starts[0], layer.ends[-1])
        if key in seen:
            continue
        seen.add(key)
        hidden.update((*layer.origin(start, end), kind) for kind, start, end in scanned(layer.text))
        work.append(inner_layers(layer))
    return own, sorted(hidden - set(own))


def joined(spans: list[Span]) -> str:
    order = [kind for kind, *_ in KINDS]
    return ",".join(f"{kind}:{start}:{end}"
                    for start, end, kind in sorted(spans, key=lambda s: (s[0], order.index(s[2]), s[1])))


def secret_spans(texts: pd.Series) -> pd.DataFrame:
    """Spans in each text itself, all spans, and counts by kind of the former; a null text is empty."""
    rows = []
    for text in texts:
        own, hidden = secrets(text or "")
        kinds = [kind for *_, kind in own]
        rows.append((joined(own), joined(own + hidden), *(kinds.count(kind) for kind, *_ in KINDS)))
    return pd.DataFrame(rows, columns=["base", "spans", "n_assign", "n_access", "n_hex"])


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of those in plain sight, and all spans."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = docs.select("doc_id", F.pandas_udf(secret_spans, FOUND)("text").alias("found"))
    return found.select("doc_id", "found.n_assign", "found.n_access", "found.n_hex",
                        F.sha2("found.base", 256).alias("base_sha256"), "found.spans")
