"""Near-duplicate documents by MinHash bands, odd sketches and exact set comparison.

Each document's word shingles are sampled by MinHash. Bands of samples find
candidates; the samples are also folded into a parity bitmap (an odd sketch),
in which two documents differ in about as many bits as samples differ, so a
bit count rejects dissimilar candidates before their sets are fetched. Links
are confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.components import components
from ridepulse.llm.shingles import mixed, shingle_sets
from ridepulse.llm.stored import stored

# The first samples make the bands; all of them go into the sketch.
BANDS, ROWS = 25, 5
_SAMPLES, SKETCH_BITS = 512, 1024
PIVOT_ROUNDS = 3
# Shingles on each side of a tile of comparisons, and how many a set counts as at least.
TILE, SMALL_SET = 1 << 19, 1 << 11

_SEEDS = mixed(np.arange(1, _SAMPLES + 1, dtype=np.uint64))
_FACTORS = (_SEEDS >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SIGNATURE = "id long, n_shingles long, digest binary, sketch array<long>, bands array<long>"


def _samples(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash samples of non-empty sets, one row for each set."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    low = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((_SAMPLES, len(sets)), np.uint32)
    for i in range(_SAMPLES):
        np.minimum.reduceat(low * _FACTORS[i], starts, out=out[i])
    return out.T


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps of the samples as signed 64-bit words."""
    n = len(samples)
    bit = (mixed(samples.astype(np.uint64) + _SEEDS) % np.uint64(SKETCH_BITS)).astype(np.int64)
    hits = np.bincount((bit + np.arange(n)[:, None] * SKETCH_BITS).ravel(), minlength=n * SKETCH_BITS)
    return np.packbits((hits & 1).astype(bool).reshape(n, SKETCH_BITS), axis=1).view(np.int64)


def _band_keys(samples: np.ndarray) -> np.ndarray:
    parts = samples[:, : BANDS * ROWS].astype(np.uint64).reshape(len(samples), BANDS, ROWS)
    key = np.broadcast_to(_SEEDS[:BANDS], parts.shape[:2])
    for i in range(ROWS):
        key = mixed(key * np.uint64(31) + parts[:, :, i])
    return key.view(np.int64)


def _signatures(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, ids = 0, batch.column(0)
            for sets in shingle_sets(batch.column(1).to_pylist(), words):
                own, at = ids.slice(at, len(sets)), at + len(sets)
                full = np.flatnonzero([len(s) for s in sets])
                sketch, bands = [None] * len(sets), [None] * len(sets)
                if len(full):
                    samples = _samples([sets[i] for i in full])
                    for i, s, b in zip(full, _odd_sketches(samples), _band_keys(samples), strict=True):
                        sketch[i], bands[i] = s, b
                yield pa.RecordBatch.from_arrays(
                    [
                        own,
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                        pa.array(sketch, pa.list_(pa.int64())),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["id", "n_shingles", "digest", "sketch", "bands"],
                )

    return run


def _full_sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, ids = 0, batch.column(0)
            for sets in shingle_sets(batch.column(1).to_pylist(), words):
                own, at = ids.slice(at, len(sets)), at + len(sets)
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array([s.tobytes() for s in sets], pa.binary())], ["id", "shingles"]
                )

    return run


def _confirmed(percent: int):
    """Pairs whose sets share at least ``percent`` hundredths of their union, from rows of ``pairs, sets``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, sets in zip(batch.column(0), batch.column(1), strict=True):
                ids, shingles = sets.values.flatten()
                held = {i: np.frombuffer(x.as_buffer(), np.uint64) for i, x in zip(ids.to_pylist(), shingles, strict=True)}
                a, b = pairs.values.flatten()
                keep = []
                for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True):
                    both = len(np.intersect1d(held[x], held[y], assume_unique=True))
                    keep.append(100 * both >= percent * (len(held[x]) + len(held[y]) - both))
                yield pa.RecordBatch.from_arrays([a, b], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _sketch_limit(percent: int) -> int:
    """Differing bits beyond which a pair is below ``percent`` for all but a vanishing chance.

    The differing samples of a pair at the threshold vary, and so does the
    number of them that meet in one bit; four joint deviations are allowed.
    """
    share = 1 - percent / 100
    differing, spread = 2 * _SAMPLES * share, 2 * np.sqrt(_SAMPLES * share * (1 - share))
    odd = np.exp(-2 * differing / SKETCH_BITS)
    met = 2 * differing**2 / SKETCH_BITS
    return int(SKETCH_BITS * (1 - odd) / 2 + 4 * np.sqrt((spread * odd) ** 2 + met))


def _alike(a: str, b: str, percent: int):
    apart = sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(SKETCH_BITS // 64))
    return apart <= _sketch_limit(percent)


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` hundredths.

    Returns one row per row of ``docs``: the id, ``n_shingles`` (size of its
    set of ``words``-word shingles), ``component_id`` (smallest id reachable
    over links, itself included) and ``kept`` (whether it is that id).

    Documents with equal sets are one vertex, so exact copies cost one row
    each. Within a bucket of candidates, members are compared with a pivot
    first; only members that are then still in different groups are compared
    with each other. Null and blank texts have no shingles and link with
    nothing; repeated ids give repeated rows; an empty input gives no rows.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(_signatures(words), _SIGNATURE))
    classes = stored(
        signed.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min(F.struct("id", "n_shingles", "sketch", "bands")).alias("m"))
        .select("digest", "m.*")
    )
    members = classes.select("id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    shared = stored(shared)
    tiles = _tiles(members.join(shared, "band"), classes)
    members = stored(members.join(shared.select("band"), "band").join(classes.select("id", "sketch", "bands"), "id"))
    single = texts.join(tiles, "id", "left_semi").dropDuplicates(["id"]).select("id", "text")
    sets = stored(single.mapInArrow(_full_sets(words), "id long, shingles binary"))
    links = None
    for turn in range(PIVOT_ROUNDS + 1):
        now = members if links is None else _in_several_groups(members, links)
        if turn < PIVOT_ROUNDS:
            # The lowest id first, then members of the largest group, another in each band.
            now = now if turn else now.select("*", F.col("id").alias("component"), F.lit(1).alias("size"))
            turned = F.xxhash64("id", "band", F.lit(turn)) if turn else F.col("id")
            order = F.struct((-F.col("size")).alias("size"), turned.alias("order"), "id", "sketch", "component")
            pivots = now.groupBy("band").agg(F.min(order).alias("p")).select(
                "band", F.col("p.id").alias("pivot"), F.col("p.sketch").alias("other"), F.col("p.component").alias("theirs")
            )
            pairs = now.join(pivots, "band").where((F.col("component") != F.col("theirs")) & _alike("sketch", "other", percent))
        else:
            other = now.select(
                F.col("band").alias("met"), F.col("id").alias("pivot"), F.col("sketch").alias("other"), F.col("component").alias("theirs"), F.col("bands").alias("others")
            )
            several = (F.col("id") < F.col("pivot")) & (F.col("component") != F.col("theirs"))
            # Two members of different groups meet in every band they share; only the first makes the pair.
            first = F.coalesce(*[F.when(F.col("bands")[i] == F.col("others")[i], F.col("bands")[i]) for i in range(BANDS)])
            pairs = now.join(other, (F.col("band") == F.col("met")) & several & _alike("sketch", "other", percent) & (first == F.col("band")))
        pairs = stored(pairs.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")).distinct())
        found = _verified(sets, tiles, pairs, percent)
        links = stored(found if links is None else links.union(found))
    groups = components(links)
    grouped = classes.join(groups, "id", "left").select("digest", F.coalesce("component_id", "id").alias("component_id"))
    return signed.join(grouped, "digest", "left").select(
        F.col("id").alias(id_column),
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )


def _in_several_groups(members: DataFrame, links: DataFrame) -> DataFrame:
    """Bucket members, with their groups, of buckets that hold more than one group."""
    groups = stored(components(links).withColumnRenamed("component_id", "component"))
    groups = groups.join(groups.groupBy("component").agg(F.count("*").alias("size")), "component")
    now = members.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")).fillna(1, ["size"])
    open_bands = now.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    return stored(now.join(open_bands.select("band"), "band"))


def _tiles(members: DataFrame, classes: DataFrame) -> DataFrame:
    """``id, tile`` of bucket members: likely partners share a tile, or a few where they are many."""
    homes = members.groupBy("id").agg(F.min("low").alias("home")).join(classes.select("id", "n_shingles"), "id")
    load = F.sum(F.greatest("n_shingles", F.lit(SMALL_SET)))
    parts = homes.groupBy("home").agg(F.ceil(load / TILE).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    return stored(homes.join(parts, "home").select("id", F.struct("home", part.alias("part")).alias("tile")))


def _verified(sets: DataFrame, tiles: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs that are links; a set is sent once to each two tiles compared, not once for each pair."""
    first = tiles.select(F.col("id").alias("a"), F.col("tile").alias("x"))
    second = tiles.select(F.col("id").alias("b"), F.col("tile").alias("y"))
    both = F.struct(F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")).alias("tiles")
    placed = pairs.join(first, "a").join(second, "b").select("a", "b", both)
    asked = stored(placed.groupBy("tiles").agg(F.collect_list(F.struct("a", "b")).alias("pairs")))
    needed = asked.select("tiles", F.explode(F.array_union("pairs.a", "pairs.b")).alias("id")).join(sets, "id")
    needed = needed.groupBy("tiles").agg(F.collect_list(F.struct("id", "shingles")).alias("sets"))
    return asked.join(needed, "tiles").select("pairs", "sets").mapInArrow(_confirmed(percent), "a long, b long")
