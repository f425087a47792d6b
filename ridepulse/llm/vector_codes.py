"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Codebooks are fitted by k-means, one for each part position. Most parts keep
their entry from round to round, and adaptive bounds prove it without computing
a distance. Every part carries its closest entries in order, an upper bound of
the distance to the first, a lower bound for each of the next, and an outer
bound for all the rest. When entries move, bounds move with them. Only where they
no longer decide are distances computed, and only to the entries in question.

Components and distances are integers, so results don't depend on the order of
adding; bounds are rounded away from the truth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.session import new_run_dir, remove_run_dir

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
# Components are held to this size, so that the error of a vector fits a long.
LARGEST = 1 << 26
# Entries, at most, that a part carries bounds for.
WIDTH = ENTRIES // 2
# Share of the doubtful parts that may need all distances after the width is cut.
SPARE = 0.01
# Each computed bound gives way by this share, which covers its rounding.
SLACK = 1e-6
# Vectors worked on at a time.
ROWS = 2048
# Labels up to this number are sent to all tasks; more are joined by a shuffle.
BROADCAST_LABELS = 1_000_000


def _integers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors in integers, without those that hold null or non-finite components."""
    for batch in batches:
        rows, vectors = [], []
        for row, values in enumerate(batch.column(2)):
            if values.is_valid and not values.values.null_count:
                vector = values.values.to_numpy(zero_copy_only=False).astype(float)
                if np.isfinite(vector).all():
                    rows.append(row)
                    vectors.append(np.clip(np.floor(vector * SCALE), -LARGEST, LARGEST).astype(np.int32))
        kept = batch.take(pa.array(rows, pa.int32()))
        yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), pa.array(vectors, pa.list_(pa.int32()))], ["vec_id", "label", "vector"])


def _padded(column: pa.Array, size: int) -> np.ndarray:
    """Vectors as ``(rows, parts, size of a part)``; zeros stand for components a vector lacks."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    if len(flat) != len(column) * size:
        lengths = np.diff(column.offsets.to_numpy())
        own = np.zeros((len(column), size), np.int64)
        own[np.arange(size) < lengths[:, None]] = flat
        flat = own
    return flat.reshape(len(column), PARTS, size // PARTS).astype(np.int64)


def _squared(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    difference = parts - entries
    return np.einsum("...i,...i->...", difference, difference)


def _nearest_first(parts: np.ndarray, books: np.ndarray, own: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``ids`` of entries by exact distance, ties to the lower one, and the distances."""
    ids = np.sort(ids, axis=1)
    squares = _squared(parts[:, None], books[own[:, None], ids])
    order = np.argsort(squares, axis=1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.sqrt(np.take_along_axis(squares, order, 1))


def assign(
    parts: np.ndarray, books: np.ndarray, moves: np.ndarray, near: np.ndarray | None, bounds: np.ndarray | None, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nearest entries of ``parts`` after the entries of ``books`` moved by ``moves``.

    ``parts`` is ``(rows, components)`` with the part positions taking turns.
    ``near`` holds the closest entries of each, ``bounds`` the upper bound of the
    first and then, at place i, a lower bound for all but the first i. Returns
    both anew, and how many parts needed 0, 1, ... lower bounds to decide.
    """
    own = np.resize(np.arange(PARTS), len(parts))
    if near is None:
        near, bounds = np.zeros((len(parts), width), np.int64), np.full((len(parts), width + 1), np.inf)
        used, unsettled = np.zeros(width + 1, np.int64), np.arange(len(parts))
    else:
        near, bounds = near[:, :width].astype(np.int64), bounds[:, : width + 1].astype(float)
        bounds[:, 0] += moves[own, near[:, 0]]
        bounds[:, 1:-1] -= moves[own[:, None], near[:, 1:]]
        bounds[:, -1] -= moves.max(axis=1)[own]
        # A bound also holds for all that come after it.
        bounds[:, 1:] = np.maximum(np.minimum.accumulate(bounds[:, :0:-1], axis=1)[:, ::-1], 0) * (1 - SLACK)
        bounds[:, 0] *= 1 + SLACK
        doubtful = np.flatnonzero(bounds[:, 0] >= bounds[:, 1])
        bounds[doubtful, 0] = np.sqrt(_squared(parts[doubtful], books[own[doubtful], near[doubtful, 0]])) * (1 + SLACK)
        reach = (bounds[doubtful, 1:] <= bounds[doubtful, :1]).sum(axis=1)
        used = np.bincount(reach, minlength=width + 1)
        for count in range(1, width):
            rows = doubtful[reach == count]
            if len(rows):
                ids, distances = _nearest_first(parts[rows], books, own[rows], near[rows, : count + 1])
                near[rows, : count + 1] = ids
                bounds[rows, 0] = distances[:, 0] * (1 + SLACK)
                bounds[rows, 1 : count + 1] = np.minimum(distances[:, 1:] * (1 - SLACK), bounds[rows, count + 1][:, None])
        unsettled = doubtful[reach == width]
    if len(unsettled):
        every = np.broadcast_to(np.arange(books.shape[1]), (len(unsettled), books.shape[1]))
        ids, distances = _nearest_first(parts[unsettled], books, own[unsettled], every)
        near[unsettled] = ids[:, :width]
        bounds[unsettled, 0] = distances[:, 0] * (1 + SLACK)
        known = distances[:, 1 : width + 1] * (1 - SLACK)
        bounds[unsettled, 1 : known.shape[1] + 1] = known
    return near, bounds, used


def _round(size: int, books: np.ndarray, moves: np.ndarray, width: int):
    """One round over the vectors of a task: new state of each, then one row of sums of the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, places = books.shape[1], np.arange(PARTS) * books.shape[1]
        sums, counts = np.zeros((PARTS * entries, size // PARTS), np.int64), np.zeros(PARTS * entries, np.int64)
        used = np.zeros(width + 1, np.int64)
        names = ["vec_id", "label", "vector", "near", "bounds", "sums"]
        kinds = [pa.list_(pa.int8()), pa.list_(pa.float32()), pa.list_(pa.int64())]
        label = pa.null()
        for whole in batches:
            label = whole.column(1).type
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                parts = _padded(batch.column(2), size).reshape(-1, size // PARTS)
                state = [None, None]
                if batch.num_columns > 3:
                    state = [batch.column(i).flatten().to_numpy().reshape(len(parts), -1) for i in (3, 4)]
                near, bounds, now = assign(parts, books, moves, *state, width)
                used[: len(now)] += now
                entry = near[:, 0] + np.resize(places, len(parts))
                counts += np.bincount(entry, minlength=len(counts))
                for i in range(size // PARTS):
                    # Below 2 ** 53, so exact in doubles.
                    sums[:, i] += np.bincount(entry, parts[:, i], len(counts)).astype(np.int64)
                lists = (near.reshape(batch.num_rows, -1).astype(np.int8), bounds.reshape(batch.num_rows, -1).astype(np.float32))
                columns = [
                    pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1) * v.shape[1], pa.int32()), pa.array(v.ravel()))
                    for v in lists
                ]
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(3)), *columns, pa.nulls(batch.num_rows, kinds[2])], names)
        if counts.any():
            total = np.concatenate([sums.ravel(), counts, used])
            empty = [pa.nulls(1, pa.int64()), pa.nulls(1, label), pa.nulls(1, pa.list_(pa.int32())), pa.nulls(1, kinds[0]), pa.nulls(1, kinds[1])]
            yield pa.RecordBatch.from_arrays([*empty, pa.array([total], kinds[2])], names)

    return run


def _codes(size: int, books: np.ndarray, moves: np.ndarray, width: int):
    """The last assignment: code and exact error of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS):
                batch = whole.slice(start, ROWS)
                parts = _padded(batch.column(2), size).reshape(-1, size // PARTS)
                state = (batch.column(i).flatten().to_numpy().reshape(len(parts), -1) for i in (3, 4))
                nearest = assign(parts, books, moves, *state, width)[0][:, 0]
                errors = _squared(parts, books[np.resize(np.arange(PARTS), len(parts)), nearest]).reshape(-1, PARTS).sum(axis=1)
                digits = nearest.astype(np.uint8).tobytes().hex()
                codes = [digits[i : i + 2 * PARTS] for i in range(0, len(digits), 2 * PARTS)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array(codes, pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"]
                )

    return run


def _moved(books: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Every entry at the floored mean of its parts; unused entries stay."""
    sums, counts = totals[: books.size].reshape(books.shape), totals[books.size :][: PARTS * books.shape[1]].reshape(books.shape[:2])
    return np.where(counts[..., None] > 0, sums // np.maximum(counts, 1)[..., None], books).astype(np.int64)


def compress_vectors(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """``vec_id, label, code, error`` of every usable vector, and the codebooks.

    ``vectors`` has ``vec_id``, the vectors and, if there is one, a ``label``;
    other columns are ignored. Rows whose vector is null or holds a null or
    non-finite component are dropped; repeated rows are each coded. A component
    becomes the integer ``floor(4096 * x)``, held within 2 ** 26. Vectors shorter
    than the longest, or than a multiple of ``PARTS``, count as ending in zeros.
    ``code`` has two hex digits for each part, ``error`` is the squared distance
    to the vector that the code stands for. Codebooks, ``(part, entry,
    component)``, start from the vectors with the smallest ids; with fewer than
    ``ENTRIES`` vectors they have fewer entries, and none for an empty table.

    Every round reads the vectors with their bounds, writes them anew to the
    shared folder and drops the former ones. Sums for the new entries are added
    up on the executors; the driver receives one codebook.
    """
    spark = vectors.sparkSession
    label = F.col("label") if "label" in vectors.columns else F.lit(None).cast("int").alias("label")
    chosen = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), label, column)
    kind = chosen.schema["label"].dataType.simpleString()
    identity = f"vec_id long, label {kind}"
    folder = new_run_dir(spark, "vector-codes")
    chosen.mapInArrow(_integers, f"{identity}, vector array<int>").write.parquet(f"{folder}/integers")
    state = spark.read.parquet(f"{folder}/integers")
    longest = state.agg(F.max(F.size("vector"))).first()[0] or 0
    size = max(-(-longest // PARTS), 1) * PARTS
    first = state.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").toArrow()
    books = _padded(first.column(0).combine_chunks(), size).transpose(1, 0, 2)
    width, moves = min(WIDTH, books.shape[1]), np.zeros(books.shape[:2])
    if not first.num_rows:
        return spark.createDataFrame([], f"{identity}, code string, error long"), books

    previous = f"{folder}/integers"
    for number in range(ROUNDS):
        path = f"{folder}/round-{number}"
        run = _round(size, books, moves, width)
        state.mapInArrow(run, f"{identity}, vector array<int>, near array<tinyint>, bounds array<float>, sums array<long>").write.parquet(path)
        written = spark.read.parquet(path)
        # One row for each number of the codebooks, whatever the number of vectors.
        added = written.where("sums is not null").select(F.posexplode("sums").alias("place", "value"))
        totals = added.groupBy("place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("total")).orderBy("place").collect()
        totals = np.array([int(row.total) for row in totals], dtype=object)
        new = _moved(books, totals)
        moves, books = np.sqrt(_squared(new, books)) * (1 + SLACK), new
        settled = totals[-width - 1 : -1].astype(float)
        if settled[1:].sum():
            width = int(np.searchsorted(np.cumsum(settled[1:]), (1 - SPARE) * settled[1:].sum())) + 2
        state = written.where("sums is null").drop("sums")
        remove_run_dir(spark, previous)
        previous = path
    state.mapInArrow(_codes(size, books, moves, width), f"{identity}, code string, error long").write.parquet(f"{folder}/codes")
    remove_run_dir(spark, previous)
    return spark.read.parquet(f"{folder}/codes"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and position, as decimal text."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def coded_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """The codes of :func:`compress_vectors` with the error of each label and the codebooks' digest.

    ``label_error`` adds up ``error`` over equal labels, vectors without one
    together; it is null where the sum exceeds a long.
    """
    codes, books = compress_vectors(vectors, column)
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    if sums.count() <= BROADCAST_LABELS:
        sums = F.broadcast(sums)
    joined = codes.join(sums, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256"))
