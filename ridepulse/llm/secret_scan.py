"""Finding secrets in documents: keywords first, then patterns, then checksums.

One pass of an Aho-Corasick automaton over a text finds the keywords that every
secret begins with. Only there is a pattern tried, anchored at the keyword.
Access tokens that end in a checksum count only if it is right.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans with the same start are listed. Those after
# the first three are tokens that carry a checksum.
ASSIGN, ACCESS, HEX, TOKEN = KINDS = ("assign", "access", "hex", "token")
BASE_KINDS = KINDS[:3]

# A word that announces a secret, a sign that assigns it, and the secret itself.
_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
_HEX_RUN = re.compile(r"[0-9a-f]+")
# A prefix that names the issuer, 30 random characters and 6 of checksum.
_ISSUED = re.compile(r"(?:gh[oprsu]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_LEAST = {ASSIGN: 8, ACCESS: 16, HEX: 32}

_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ISSUERS = ("gho_", "ghp_", "ghr_", "ghs_", "ghu_", "npm_")
_DIGITS = string.digits + string.ascii_uppercase + string.ascii_lowercase

_SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def token_checksum(body: str) -> str:
    """The CRC-32 of a token's random part as six base-62 digits."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    """Lower-case keywords with their kind and length; a run of hex digits begins with any four of them."""
    automaton = ahocorasick.Automaton()
    for kind, words in (
        (ASSIGN, _ASSIGN_WORDS),
        (ACCESS, ("akia",)),
        (HEX, map("".join, product("0123456789abcdef", repeat=4))),
        (TOKEN, _ISSUERS),
    ):
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def _accepted(kind: str, match: re.Match) -> bool:
    if kind == TOKEN:
        return token_checksum(match[1]) == match[2]
    return len(match[2] if kind == ASSIGN else match[0]) >= _LEAST[kind]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret in ``text``, by start, then kind.

    Positions count code points. Matches of one kind don't overlap: the search
    goes on behind each, also behind those too short to count.
    """
    patterns = {ASSIGN: _ASSIGNED, ACCESS: _ACCESS_KEY, HEX: _HEX_RUN, TOKEN: _ISSUED}
    # Only A-Z change case, so positions stay those of the text.
    lowered = text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    searched = dict.fromkeys(KINDS, 0)
    found = []
    for last, (kind, length) in _keywords().iter(lowered):
        start = last - length + 1
        if start < searched[kind]:
            continue
        match = patterns[kind].match(text, start)
        if match:
            searched[kind] = match.end()
            if _accepted(kind, match):
                found.append((start, KINDS.index(kind), match.end()))
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(text.as_py() or "")] for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, _SPAN_TYPE)], ["doc_id", "spans"])


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, spans``: where each document's whole text holds secrets.

    One row per row of ``docs`` (``doc_id, text``; other columns are ignored),
    repeated rows included; an empty table gives none. Spans are ``kind, start,
    end`` in code points, the end exclusive, by start and then in the order of
    ``KINDS``. Null and empty texts have no spans.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_scan, f"doc_id long, spans {_SPANS}")


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, the number of secrets of each base kind and all spans as text.

    ``base_sha256`` identifies the spans of the base kinds, so two scans can be
    compared without keeping the positions.
    """
    spans = F.col("spans")

    def of(*kinds: str) -> Column:
        return F.filter(spans, lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return scan_secrets(docs).select(
        "doc_id", *counts, F.sha2(span_text(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"), span_text(spans).alias("spans")
    )
