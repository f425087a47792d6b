"""Near-duplicate vectors through a pivot-permutation index.

Each vector is described by its nearest pivots, in order. Inverted lists hold,
for each pivot, the vectors that have it among their nearest; two vectors that
share enough pivots are compared exactly. Vectors of different lengths have
pivots of their own and never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.components import components, local_components
from ridepulse.llm.stored import stored

# Vectors that serve as pivots, at most; the index is fitted on these alone.
PIVOTS = 1024
# Vectors that pivots are chosen from, at most.
CANDIDATES = 4 * PIVOTS
# Nearest pivots that describe a vector, and how many two vectors must share.
# With two, about one in a thousand links of a cosine just over 0.9 is lost.
NEAREST, SHARED = 10, 1
# Rows of one inverted list that a task compares with as many others.
BLOCK = 1024

_POSTINGS = "pivot int, id long, weight long, vector binary, nearest binary"
_LINKS = "id long, linked long, hub long"


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors, in double precision, of equally long binary float32 values."""
    flat = np.frombuffer(b"".join(column.to_pylist()), np.float32).astype(float).reshape(len(column), -1)
    flat /= np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as binary float32 values; null where one has no direction."""
    for batch in batches:
        vectors = []
        for values in batch.column(1).to_pylist():
            v = np.array([np.nan if x is None else x for x in values or [np.nan]], np.float32) + np.float32(0)
            vectors.append(v.tobytes() if np.isfinite(v).all() and v.any() else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(vectors, pa.binary())], ["id", "vector"])


def _spread(candidates: np.ndarray, limit: float) -> np.ndarray:
    """The first ``PIVOTS`` candidates whose cosine with all chosen before is below ``limit``.

    A large group of near copies thus holds few pivots. With many of its own,
    its members would each have different ones nearest and share too few.
    """
    chosen, closest = [], np.full(len(candidates), -np.inf)
    for i in range(len(candidates)):
        if closest[i] < limit and len(chosen) < PIVOTS:
            chosen.append(i)
            np.maximum(closest, candidates @ candidates[i], out=closest)
    return candidates[chosen]


def _pivots(candidates: pa.Array, limit: float) -> dict[int, tuple[int, np.ndarray]]:
    """For each length of vectors in bytes, the number of its first pivot and its pivots."""
    sizes, pivots, first = pc.binary_length(candidates), {}, 0
    for size in sorted(set(sizes.to_pylist())):
        own = _spread(_matrix(candidates.filter(pc.equal(sizes, size))), limit)
        pivots[size] = first, own
        first += len(own)
    return pivots


def _postings(pivots: dict[int, tuple[int, np.ndarray]]):
    """Rows of the inverted lists; a length too rare to have a pivot has one list for all its vectors."""

    def describe(batch: pa.RecordBatch, size: int) -> pa.RecordBatch:
        if size in pivots:
            first, own = pivots[size]
            closeness = _matrix(batch.column(2)) @ own.T
            count = min(NEAREST, len(own))
            near = np.argpartition(-closeness, count - 1, axis=1)[:, :count]
            order = np.argsort(-np.take_along_axis(closeness, near, 1), axis=1)
            near = (np.take_along_axis(near, order, 1) + first).astype(np.int32)
        else:
            near = np.full((batch.num_rows, 1), -size, np.int32)
        rows = pa.array(np.repeat(np.arange(len(near)), near.shape[1]))
        described = pa.array([x.tobytes() for x in near], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array(near.ravel())] + [c.take(rows) for c in (*batch.columns, described)],
            ["pivot", "id", "weight", "vector", "nearest"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column(2))
            for size in pc.unique(sizes).to_pylist():
                yield describe(batch.filter(pc.equal(sizes, size)), size)

    return run


def _compare(limit: float):
    """Links between the two blocks of a list, each pair only under the lowest pivot it shares."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, weight, side = (table.column(name).to_numpy() for name in ("id", "weight", "side"))
        pivot, alone = table.column("pivot")[0].as_py(), table.column("alone")[0].as_py()
        unit = _matrix(table.column("vector").combine_chunks())
        near = np.frombuffer(b"".join(table.column("nearest").to_pylist()), np.int32).reshape(len(ids), -1)
        left = np.arange(len(ids)) if alone else np.flatnonzero(side == 0)
        right = left if alone else np.flatnonzero(side == 1)
        links = [np.zeros((2, 0), int)]
        for at in range(0, len(left), 128):
            rows = left[at : at + 128]
            i, j = np.nonzero(unit[rows] @ unit[right].T >= limit)
            i, j = rows[i], right[j]
            if alone:
                i, j = i[i < j], j[i < j]
            same = near[i][:, :, None] == near[j][:, None, :]
            same = same.any(axis=2)
            lowest = np.where(same, near[i], np.iinfo(np.int32).max).min(axis=1, initial=np.iinfo(np.int32).max)
            own = (same.sum(axis=1) >= SHARED) & (lowest == pivot)
            links.append(np.stack([i[own], j[own]]))
        a, b = np.concatenate(links, axis=1)
        linked = np.bincount(a, weight[b], len(ids)) + np.bincount(b, weight[a], len(ids))
        label = local_components(len(ids), a, b)
        rows = np.flatnonzero(linked)
        return pa.table({"id": ids[rows], "linked": linked[rows].astype(np.int64), "hub": ids[label[rows]]})

    return run


def near_duplicate_vectors(
    vectors: DataFrame, similarity: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Link vectors whose cosine is at least ``similarity`` and group them.

    Returns one row per row of ``vectors``: its id, ``n_links`` (other vectors
    linked with it directly), ``component_id`` (smallest id reachable, itself
    included) and ``kept`` (whether it is that id).

    The pivots are up to ``PIVOTS`` vectors of the table, chosen by hash, with
    at least twice the squared distance of a link between them; every vector
    is indexed. A list of any length is compared in blocks of
    about ``BLOCK`` rows, spread over tasks. Equal vectors are indexed once and
    counted. Vectors that are null, empty, zero, or hold null or non-finite
    components have no links, and vectors of different lengths none with each
    other. Repeated rows count as vectors of their own; an empty table gives none.
    """
    source = vectors.select(F.col(id_column).cast("long").alias("id"), vector_column)
    read = stored(source.mapInArrow(_usable, "id long, vector binary"))
    classes = stored(
        read.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("weight")).select("id", "weight", "vector")
    )
    chosen = classes.orderBy(F.xxhash64("vector"), "id").limit(CANDIDATES).select("vector").toArrow()
    plain = read.select(
        F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept")
    )
    if not chosen.num_rows:
        return plain
    pivots = _pivots(chosen.column(0).combine_chunks(), 2 * similarity - 1)
    postings = stored(classes.mapInArrow(_postings(pivots), _POSTINGS))
    blocks = postings.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (
        postings.join(F.broadcast(blocks), "pivot")
        .withColumn("own", own)
        .select("*", other.alias("other"))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .withColumn("side", F.when(F.col("own") == F.col("low"), 0).otherwise(1))
        .withColumn("alone", F.col("low") == F.col("high"))
        .drop("own", "other", "blocks")
    )
    compare = _compare(similarity)
    links = stored(dealt.groupBy("pivot", "low", "high").applyInArrow(compare, _LINKS))
    counts = links.groupBy("id").agg(F.sum("linked").alias("linked"))
    groups = components(links.select("id", "hub"))
    found = (
        classes.join(counts, "id", "left")
        .join(groups, "id", "left")
        .select(
            "vector",
            (F.coalesce("linked", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
    return read.join(found, "vector", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )
