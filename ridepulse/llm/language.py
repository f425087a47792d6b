"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language
has a raw-content dictionary of sample text; a text is encoded with each of
them, and the smallest result wins.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.labelled import sample_by_label

# Documents of each language, at most about, that dictionaries are made from.
SAMPLE_DOCS = 400
# Bytes of a dictionary, and of text that is encoded at a time, so that the
# dictionary rather than the text before decides the size throughout.
DICTIONARY, CHUNK = 96 << 10, 4 << 10
LEVEL = 9
# Least difference of the two smallest sizes, in parts of the smallest.
MARGIN = 0.01
UNKNOWN = "und"

_LETTER = re.compile(r"[^\W\d_]")
# Case, digits and punctuation say nothing about the language.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_GAPS = re.compile(rb"  +")


def _plain(text: str) -> bytes:
    return _GAPS.sub(b" ", text.lower().encode("utf-8", "replace").translate(_LETTERS))


def language_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """Sample text of every language in ``docs`` (``doc_id, text, lang``).

    Rows without text or language teach nothing. Each sampled document gives an
    equal part, so one long text doesn't make a dictionary.
    """
    known = docs.where("lang is not null and text is not null")
    sample = sample_by_label(docs, known.select("doc_id", "lang"), "lang", SAMPLE_DOCS)
    texts: dict[str, list[bytes]] = {}
    for text, lang in zip(sample["text"].to_pylist(), sample["lang"].to_pylist(), strict=True):
        texts.setdefault(lang, []).append(_plain(text))
    return {lang: b" ".join(t[: DICTIONARY // len(own) + 1] for t in own)[:DICTIONARY] for lang, own in sorted(texts.items())}


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``doc_id, lang_pred, score, clear`` of every document.

    The whole text counts. ``score`` is the smallest size's lead over the next,
    turned into a share from 0.5 to 1; ``clear`` is false where the lead is
    under ``MARGIN`` and the language should be rejected. Texts that are null or
    have no letter are ``und`` with score 0. Of equal sizes the first language
    in alphabetical order wins.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = []
        for content in dictionaries.values():
            own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            own.precompute_compress(level=LEVEL)
            coders.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=own, write_content_size=False, write_dict_id=False))
        names = list(dictionaries)
        for batch in batches:
            found = []
            for text in batch.column(1):
                text = text.as_py() or ""
                if not names or not _LETTER.search(text):
                    found.append((UNKNOWN, 0.0, False))
                    continue
                raw = _plain(text)
                parts = [raw[i : i + CHUNK] for i in range(0, len(raw), CHUNK)]
                sizes = sorted((sum(len(coder.compress(p)) for p in parts), name) for name, coder in zip(names, coders, strict=True))
                lead = sizes[1][0] / sizes[0][0] - 1 if len(sizes) > 1 else 1.0
                found.append((sizes[0][1], 1 - 0.5 / (1 + 10 * lead), lead >= MARGIN))
            columns = list(zip(*found, strict=True)) or [[], [], []]
            kinds = (pa.string(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))], ["doc_id", "lang_pred", "score", "clear"]
            )

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, "doc_id long, lang_pred string, score double, clear boolean")
