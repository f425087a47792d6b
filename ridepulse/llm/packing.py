"""Packing token sequences: exact complements first, then the best fit.

Only the lengths decide how pieces are combined, and there are at most as many
different lengths as tokens in a sequence. So the plan is made from the count
of pieces of each length, and pieces are then numbered within their length and
look up their place.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm.stored import stored

CAPACITY = 2048
END_ID = 0
# Rows numbered together in one task.
BLOCK_ROWS = 50_000

# How the vocabulary's tokenizer splits a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# White space, as that pattern understands it, of a length that is encoded apart.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder`` (default: ``TOKENIZER_DIR``)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file.

    Visible Latin-1 characters stand for themselves, all other bytes for the
    characters from U+0100 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """An encoder with the ids of the vocabulary file at ``path``."""
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    letters = _byte_letters()
    special = {x["content"]: x["id"] for x in described["added_tokens"]}
    ranks = {bytes(letters[c] for c in t): i for t, i in described["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(encoder: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text; added tokens of the vocabulary that stand in it count as such.

    The pattern can't cope with very long white space. All of a run but its
    last character is one unit for it anyway, so that unit is encoded apart.
    """
    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoder.encode_to_numpy(text[at : run.start()], allowed_special="all"), encoder._encode_single_piece(text[run.start() : end])]
        at = end
    return np.concatenate([*parts, encoder.encode_to_numpy(text[at:], allowed_special="all")]).astype("<u4")


def _pieces(path: str, capacity: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(path)
        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(token_ids(encoder, text.as_py() or ""), END_ID).astype("<u4")
                first = len(ids) % capacity or capacity
                cuts = [0, *range(first, len(ids) + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                    raw = ids[a:b].tobytes()
                    rows.append((doc, k, a, b - a, zlib.crc32(raw), *([raw] if with_ids else [])))
                size += len(ids)
                if size > 1 << 20:
                    yield _batch(rows, with_ids)
                    rows, size = [], 0
            yield _batch(rows, with_ids)

    return run


def _batch(rows: list[tuple], with_ids: bool) -> pa.RecordBatch:
    kinds = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
    kinds += [("ids", pa.binary())] * with_ids
    columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, kinds, strict=True)], [n for n, _ in kinds])


def token_pieces(docs: DataFrame, path: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Tokenize documents (null text: empty) and cut those longer than ``capacity``.

    Each document's ids end with id 0. The first piece takes what is left over
    by the full pieces after it. Returns ``doc_id, piece, start, length,
    ids_crc32`` and, unless ``with_ids`` is false, ``ids`` (unsigned
    little-endian 32-bit).
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(_pieces(path, capacity, with_ids), schema)


def _exact(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths whose sum is ``gap``; longest first."""
    have = left[: gap + 1] > 0
    if have[gap]:
        return [gap]
    for third in [0, *np.flatnonzero(have[: gap // 3 + 1])]:
        rest = gap - third
        fits = have[: rest + 1] & have[rest::-1]
        for small in np.flatnonzero(fits[: rest // 2 + 1])[:4]:
            found = [int(rest - small), int(small)] + [int(third)] * bool(third)
            if all(left[x] >= found.count(x) for x in found):
                return found
    return None


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where pieces go, by length and number within the length.

    Rows of ``length, from_number, first_sequence, offset``: piece number n of
    a length, from ``from_number`` up to the next row's, goes to sequence
    ``first_sequence + n - from_number`` at ``offset``. The longest remaining
    pieces are taken first, each time as many as the availability of their
    complement allows. Where no combination fills the gap, the longest piece
    that fits is added and the search goes on with the smaller gap.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used, plan, sequence = np.zeros(capacity + 1, np.int64), [], 0
    while left.any():
        combined = [int(np.flatnonzero(left)[-1])]
        left[combined[0]] -= 1
        while gap := capacity - sum(combined):
            more = _exact(left, gap)
            if more is None:
                fits = np.flatnonzero(left[: gap + 1])
                if not len(fits):
                    break
                more = [int(fits[-1])]
            combined += more
            for x in more:
                left[x] -= 1
        times = 1 + min(int(left[x]) // combined.count(x) for x in combined)
        offset = 0
        for x in combined:
            plan.append((x, used[x], sequence, offset))
            used[x] += times
            left[x] -= times - 1
            offset += x
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 4)


def _placed(plan: np.ndarray, names: list[str]):
    key = plan[:, 0] << 48 | plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("_number").to_numpy()
            row = np.searchsorted(key, batch.column("length").to_numpy() << 48 | number, "right") - 1
            sequence, offset = plan[row, 2] + number - plan[row, 1], plan[row, 3]
            kept = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], [*names, "sequence_id", "offset"])

    return run


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a long column ``length``.

    No sequence exceeds ``capacity``, and its pieces lie without gaps from 0.
    Other columns are carried along. Lengths must be from 1 to ``capacity``.
    Equal rows are packed one by one; no rows give no rows.
    """
    pieces = stored(pieces)
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    blocks = sum(counts.values()) // BLOCK_ROWS + 1
    names = pieces.columns
    dealt = pieces.withColumn("_block", F.pmod(F.xxhash64(*[c for c in names if c != "ids"]), F.lit(blocks)))
    by_block = dealt.groupBy("length", "_block").agg(F.count("*").alias("_here"))
    before = F.sum("_here").over(Window.partitionBy("length").orderBy("_block")) - F.col("_here")
    within = F.row_number().over(Window.partitionBy("length", "_block").orderBy(*[c for c in ("doc_id", "piece") if c in names] or [F.lit(0)]))
    numbered = (
        dealt.join(by_block.select("length", "_block", before.alias("_before")), ["length", "_block"])
        .withColumn("_number", F.col("_before") + within - 1)
        .select(*names, "_number")
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return numbered.mapInArrow(_placed(packing_plan(counts, capacity), names), schema)


def pack_documents(docs: DataFrame, path: str, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """Tokenize ``docs`` and pack them into as few sequences as the plan finds."""
    return pack(token_pieces(docs, path, capacity, with_ids), capacity)
