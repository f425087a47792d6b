"""Document fingerprints: bottom-k sketches of shingle hashes.

A sketch holds the ``SIZE`` smallest hashes of a text's character shingles.
Sketches of parts merge into the sketch of the whole, and two sketches
estimate resemblance, containment and the number of distinct shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.shingles import mixed

SIZE = 128
SHINGLE = 8
_PIECE = 1 << 18
_FACTORS = mixed(np.arange(1, SHINGLE + 1, dtype=np.uint64)) | np.uint64(1)


def sketch(text: str) -> np.ndarray:
    """The smallest distinct shingle hashes of a text, in order.

    Shingles are ``SHINGLE`` code points long; a shorter text is one shingle,
    and an empty one has none.
    """
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    if 0 < len(points) < SHINGLE:
        return mixed((points * _FACTORS[: len(points)]).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(points)))
    found = np.zeros(0, np.uint64)
    for at in range(0, len(points) - SHINGLE + 1, _PIECE):
        piece = points[at : at + _PIECE + SHINGLE - 1].astype(np.uint64)
        count = len(piece) - SHINGLE + 1
        hashes = np.zeros(count, np.uint64)
        for i, factor in enumerate(_FACTORS):
            hashes += piece[i : i + count] * factor
        found = merge(found, smallest(mixed(hashes)))
    return found


def smallest(hashes: np.ndarray) -> np.ndarray:
    """The ``SIZE`` smallest distinct values, in order."""
    take = 4 * SIZE
    while len(hashes) > take:
        low = np.unique(np.partition(hashes, take)[:take])
        if len(low) > SIZE:
            return low[:SIZE]
        take *= 4
    return np.unique(hashes)[:SIZE]


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sketch of two parts together."""
    return np.union1d(a, b)[:SIZE]


def distinct_shingles(a: np.ndarray) -> float:
    """Estimated number of distinct shingles; exact below ``SIZE``."""
    return float(len(a)) if len(a) < SIZE else (SIZE - 1) / (float(a[-1]) / 2.0**64)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles in the union; 1 for two empty texts."""
    both = merge(a, b)
    if not len(both):
        return 1.0
    return float(np.isin(both, a, assume_unique=True)[np.isin(both, b, assume_unique=True)].sum() / len(both))


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has; 1 if it has none."""
    own = distinct_shingles(a)
    return min(1.0, resemblance(a, b) * distinct_shingles(merge(a, b)) / own) if own else 1.0


def as_text(a: np.ndarray) -> str:
    return a.astype(">u8").tobytes().hex()


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(text), ">u8").astype(np.uint64)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, fingerprint, n_shingles`` of every text (null: empty)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or "" for t in batch.column(1)]
            marks = [sketch(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(t) for t in texts], pa.int64()),
                    pa.array([as_text(m) for m in marks], pa.string()),
                    pa.array([distinct_shingles(m) for m in marks], pa.float64()),
                ],
                ["doc_id", "n_chars", "fingerprint", "n_shingles"],
            )

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return ids.mapInArrow(run, "doc_id long, n_chars long, fingerprint string, n_shingles double")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with the row after it in its block; the last row of a block is only a neighbour."""
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    last = None
    for batch in batches:
        rows = []
        for block, doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2), strict=True):
            text = text.as_py() or ""
            own = sketch(text)
            if last and last[0] == block:
                _, before_id, before, mark = last
                cut = len(before) // 3
                edited = before[: len(before) - cut] + text[:cut]
                changed = sketch(edited)
                digest = hashlib.sha256(edited.encode()).hexdigest()
                rows.append((before_id, len(before), digest, as_text(mark), as_text(changed), resemblance(mark, changed), resemblance(mark, own)))
            last = (block, doc_id, text, own)
        columns = list(zip(*rows, strict=True)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)


def compare_with_edited(docs: DataFrame, block_rows: int = 2000) -> DataFrame:
    """Fingerprints of each text, of its edited text and of the next document's.

    Documents follow each other by descending ``doc_id``, the first after the
    last. In the edited text the last third of the code points gives way to as
    many from the start of the next document. Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``.

    The order is cut into blocks of about ``block_rows`` documents; the first
    document of a block is also put at the end of the block before it, so no
    task needs more than its own blocks. A null text is empty, and rows that
    share an id follow each other in any order.
    """
    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"))
    count, top = ids.agg(F.count("*"), F.max("doc_id")).first()
    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    if not count:
        return docs.sparkSession.createDataFrame([], schema)
    parts = count // block_rows
    cuts = sorted({int(x) for x in ids.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts)} - {top}) if parts > 1 else []
    starts = np.array([*cuts, top])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A block for each row, and block starts once more in the block before."""
        for batch in batches:
            own = batch.column(0).to_numpy()
            block = np.searchsorted(starts, own)
            first = np.flatnonzero(starts[block] == own)
            rows = np.concatenate([np.arange(len(own)), first])
            again = np.concatenate([block, (block[first] + 1) % len(starts)])
            after = pa.array([0] * len(own) + [1] * len(first), pa.int32())
            taken = batch.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(again, pa.int64()), taken.column(0), taken.column(1), after], ["block", "doc_id", "text", "after"])

    blocks = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(placed, "block long, doc_id long, text string, after int")
    ordered = blocks.repartition(len(starts), "block").sortWithinPartitions("block", "after", F.desc("doc_id"))
    return ordered.select("block", "doc_id", "text").mapInArrow(_edited, schema)
