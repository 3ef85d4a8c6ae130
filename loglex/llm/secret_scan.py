"""Secrets in texts, also under layers of URL, Unicode, base64 and compressed encoding.

A text is the first layer. A worklist decodes each layer in every way that changes it and
scans what comes out, until no new layer appears; a layer that was seen before at the
same place of the text is not opened again. Every layer remembers where its parts stood in the text, so a secret found
under several encodings is reported by its place in the original.
"""

from __future__ import annotations

import base64
import bz2
import codecs
import hashlib
import re
import string
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

#: Kind, pattern, the group whose length counts, and its smallest length.
KINDS = (
    ("assign", re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
#: Every assignment holds one of these in lower case; looking for them first is cheap.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
#: Compressed data is inflated and scanned in pieces of this many bytes.
PIECE = 1 << 24
#: Pieces overlap by this many characters, and further back to where an encoded run begins.
OVERLAP = 1 << 16
#: Compressed data that holds compressed data is opened this often where each layer exceeds a piece.
LARGE_LAYERS = 100

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"\\u\{([0-9A-Fa-f]{1,6})\}|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})|&#[xX]([0-9A-Fa-f]{1,6});|&#([0-9]{1,7});")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_WRAPPED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++)++={0,2}")
#: Base64 of the first bytes of gzip, bzip2 and zlib data, after a character that also separates the parts of a path.
_PACKED_START = re.compile(r"(?<=[+/])(?:H4sI|Qlpo|eA[E-H]|eF[4-7]|eJ[w-z]|eN[o-r])")
_UTF16 = re.compile(r"(?:[\x01-\x7F]\0){8,}|(?:\0[\x01-\x7F]){8,}")
_LINE = re.compile(r"[A-Za-z0-9+/_=-]+")
_ENCODED = string.ascii_letters + string.digits + "+/_-=%\\{}&#;\r\n"


@dataclass
class Layer:
    """A decoded text. Part k begins at ``starts[k]`` and stood at ``sources[k]`` (start, end)."""

    text: str
    starts: list[int]
    sources: list[tuple[int, int]]

    def place(self, start: int, end: int) -> tuple[int, int]:
        """Where [start, end) of this layer stood in the original text."""
        return self._at(start)[0], self._at(end - 1)[1]

    def _at(self, i: int) -> tuple[int, int]:
        k = bisect_right(self.starts, i) - 1
        first, last = self.sources[k]
        length = (self.starts[k + 1] if k + 1 < len(self.starts) else len(self.text)) - self.starts[k]
        if last - first != length:  # a part that was decoded as a whole
            return first, last
        return first + i - self.starts[k], first + i - self.starts[k] + 1


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of the secrets that stand openly in ``text``."""
    lowered = text.lower()
    for kind, pattern, group, least in KINDS:
        if kind == "assign" and not any(x in lowered for x in ASSIGN_HINTS):
            continue
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                yield kind, m.start(), m.end()


def _percent_run(run: str) -> str:
    return bytes.fromhex(run.replace("%", "")).decode("utf-8", "replace")


def _escaped(m: re.Match) -> str:
    code = int(m[5]) if m[5] else int(m[1] or m[2] or m[3] or m[4], 16)
    return chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else m[0]


def _replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer with all matches decoded in place; None if that changes nothing."""
    out, starts, sources, length, last = [], [], [], 0, 0

    def add(text: str, start: int, end: int) -> None:
        nonlocal length
        if text:
            out.append(text)
            starts.append(length)
            sources.append(layer.place(start, end))
            length += len(text)

    for m in pattern.finditer(layer.text):
        decoded = decode(m)
        if decoded == m[0]:
            continue
        k = last
        while k < m.start():  # untouched text goes on part by part
            part = bisect_right(layer.starts, k)
            end = min(m.start(), layer.starts[part] if part < len(layer.starts) else m.start())
            add(layer.text[k:end], k, end)
            k = end
        if len(decoded) * 3 == len(m[0]) and m[0][0] == "%":
            for i, c in enumerate(decoded):
                add(c, m.start() + 3 * i, m.start() + 3 * i + 3)
        else:
            add(decoded, m.start(), m.end())
        last = m.end()
    if not last:
        return None
    k = last
    while k < len(layer.text):
        part = bisect_right(layer.starts, k)
        end = layer.starts[part] if part < len(layer.starts) else len(layer.text)
        add(layer.text[k:end], k, end)
        k = end
    return Layer("".join(out), starts, sources)


def _opener(data: bytes):
    """A decompressor for gzip, zlib or bzip2 data; None for other data."""
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78":
        return zlib.decompressobj(zlib.MAX_WBITS | 32)
    return bz2.BZ2Decompressor() if data[:3] == b"BZh" else None


def _members(data: bytes, parts: Iterator[bytes], broken: list[bool]) -> Iterator[bytes]:
    """The content of all joined members of compressed data, and what follows them.

    ``data`` is the first part. Data that breaks off or is damaged adds to ``broken``.
    """
    opener, fresh = _opener(data), True
    while opener:
        try:
            out = opener.decompress(data, PIECE)
        except (zlib.error, OSError):
            if not fresh:
                broken.append(True)
                return
            break  # it only looked compressed
        if out:
            fresh = False
            yield out
        if opener.eof:
            data = opener.unused_data.lstrip(b"\0") or next(parts, b"")
            opener, fresh = _opener(data), True
            continue
        data = getattr(opener, "unconsumed_tail", b"")
        if not out and not data and not (data := next(parts, b"")):
            broken.append(not fresh)
            return
    if data:
        yield data
    yield from parts


def _first_piece(parts: Iterator[bytes]) -> tuple[bytes, Iterator[bytes]]:
    """The parts joined up to the size of a piece, and what follows."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part)
        if size >= PIECE:
            return b"".join(held), parts
    return b"".join(held), iter(())


def _inflated(data: bytes, broken: list[bool]) -> Iterator[bytes]:
    """The data in parts with all compression opened, also where it was compressed several times."""
    parts, outer, large = iter(()), set(), 0
    while _opener(data) and (key := hashlib.blake2b(data).digest()) not in outer:  # an archive can hold itself
        outer.add(key)
        rest = next(parts, None)
        large += rest is not None
        if large > LARGE_LAYERS:
            broken.append(True)
            return
        data, parts = _first_piece(_members(data, iter(()) if rest is None else chain([rest], parts), broken))
    yield data
    yield from parts


def _pieces(parts: Iterator[bytes], broken: list[bool]) -> Iterator[str]:
    """The parts as overlapping texts. Bytes that are no text stay as replacement characters."""
    decoder, kept = codecs.getincrementaldecoder("utf-8")("replace"), ""
    for part in parts:
        text = kept + decoder.decode(part)
        yield text
        kept = text[len(text[:-OVERLAP].rstrip(_ENCODED)) :]
        if len(kept) > PIECE:  # an encoded run that memory may not hold
            broken.append(True)
            kept = kept[-OVERLAP:]
    if rest := decoder.decode(b"", True):
        yield kept + rest


def _runs(text: str) -> Iterator[tuple[int, int, str]]:
    """Start, end and characters of the base64 runs, and of those wrapped into several lines.

    All lines of a wrapped run but the last have one length. What stands before the run in
    its first line can make that line shorter, so a shorter line before it is tried as well.
    """
    for m in _BASE64.finditer(text):
        yield m.start(), m.end(), m[0]
    for m in _WRAPPED.finditer(text):
        lines = [x.span() for x in _LINE.finditer(text, m.start(), m.end())]
        widths = [end - start for start, end in lines]
        k = 0
        while k < len(lines):
            last = k
            while last + 1 < len(lines) and widths[last] == widths[k] >= widths[last + 1]:
                last += 1
            for first in (k, k - 1) if k and widths[k - 1] < widths[k] else (k,):
                if first < last:
                    yield lines[first][0], lines[last][1], "".join(text[a:b] for a, b in lines[first : last + 1])
            k = last if last > k and widths[last] < widths[k] and last + 1 < len(lines) else last + 1


def _blobs(layer: Layer, broken: dict[tuple[int, int], bool]) -> Iterator[Layer]:
    """A layer for each piece of what the base64 runs hold, compressed or not.

    Letters or a path may stand right before the encoded part, so each run is decoded from
    its first four characters on, and from where compressed data seems to begin.
    ``broken`` tells by start and end in the original which compressed runs were not read to their end.
    """
    for start, end, run in _runs(layer.text):
        run = run.rstrip("=").translate({45: 43, 95: 47})
        for skip in sorted({0, 1, 2, 3, *(m.start() for m in _PACKED_START.finditer(run))}):
            part = run[skip : len(run) - ((len(run) - skip) % 4 == 1)]  # no byte ends after one character
            data = base64.b64decode(part + "=" * (-len(part) % 4))
            place, breaks = layer.place(min(start + skip, end - 1), end), []
            for text in _pieces(_inflated(data, breaks), breaks):
                if text:
                    yield Layer(text, [0], [place])
            if _opener(data):
                broken[place] = any(breaks)


def _decoded(layer: Layer, broken: dict[tuple[int, int], bool]) -> Iterator[Layer]:
    """The layers right under a layer."""
    if "%" in layer.text and (inner := _replaced(layer, _PERCENT, lambda m: _percent_run(m[0]))):
        yield inner
    if ("\\" in layer.text or "&#" in layer.text) and (inner := _replaced(layer, _ESCAPE, _escaped)):
        yield inner
    if "\0" in layer.text and (inner := _replaced(layer, _UTF16, lambda m: m[0].replace("\0", ""))):
        yield inner
    yield from _blobs(layer, broken)


def _key(layer: Layer) -> tuple[bytes, int, int]:
    """What tells a layer from others: a digest of its text, and its place in the original."""
    return hashlib.blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest(), *layer.place(0, len(layer.text))


def find_secrets(text: str) -> tuple[list[tuple[str, int, int, bool]], int]:
    """All secrets of a text by start, kind and end, and how many layers were cut.

    Each is (kind, start, end, is_open): is_open if it stands in the text itself.
    """
    if not text:
        return [], 0
    found = {(kind, start, end): True for kind, start, end in scan(text)}
    whole, broken = Layer(text, [0], [(0, len(text))]), {}
    seen, work = {_key(whole)}, [_decoded(whole, broken)]
    while work:
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
        elif (key := _key(layer)) not in seen:
            seen.add(key)
            for kind, start, end in scan(layer.text):
                found.setdefault((kind, *layer.place(start, end)), False)
            work.append(_decoded(layer, broken))
    ends = {(start, end) for (start, end), is_broken in broken.items() if not is_broken}
    cuts = sum(is_broken and not any(a <= start and end <= b for a, b in ends) for (start, end), is_broken in broken.items())
    order = {kind: k for k, (kind, *_) in enumerate(KINDS)}
    return sorted(((*k, v) for k, v in found.items()), key=lambda x: (x[1], order[x[0]], x[2])), cuts


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Add the secrets of each whole text to ``documents`` (text, any others).

    ``secrets`` is an array of (kind, start, end, is_open) by start, in code points with
    the end exclusive; is_open tells secrets of the text itself from those that decoding
    brought out. Compressed data is scanned to its end, whatever its size. ``cut_layers``
    counts compressed layers that break off or are damaged, which are scanned up to there,
    and those with an encoded run above ``PIECE`` characters. Null and empty texts have none.
    """

    @pandas_udf("secrets array<struct<kind:string,start:int,end:int,is_open:boolean>>, cut_layers int")
    def search(texts: pd.Series) -> pd.DataFrame:
        found = [find_secrets(x or "") for x in texts]
        return pd.DataFrame(
            {
                "secrets": [[dict(zip(("kind", "start", "end", "is_open"), x, strict=True)) for x in secrets] for secrets, _ in found],
                "cut_layers": [cuts for _, cuts in found],
            }
        )

    documents = documents.drop("secrets", "cut_layers")
    return documents.withColumn("_found", search("text")).select(*documents.columns, "_found.secrets", "_found.cut_layers")
