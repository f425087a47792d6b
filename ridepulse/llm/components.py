"""Connected components of a link graph, on Spark and within one block of rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.llm.stored import stored


def _summary(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each vertex to the smallest vertex around it.

    ``larger_only`` moves the larger neighbours (the large star); otherwise a
    vertex and its smaller neighbours move (the small star).
    """
    if larger_only:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = around.join(least, "a")
    if larger_only:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return (
        moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
        .union(least.select("a", F.col("m").alias("b")))
        .where("a != b")
        .distinct()
    )


def components(edges: DataFrame) -> DataFrame:
    """``id, component_id`` of every vertex of ``edges`` (two long columns).

    ``component_id`` is the smallest vertex reachable. Alternating star
    contraction: each pass moves links towards the smallest vertex until every
    vertex is linked with it directly; the number of passes grows with the
    logarithm of the graph's size. Edges with a null end are ignored, and an
    empty input gives an empty result.
    """
    first, second = edges.columns[:2]
    edges = edges.select(F.col(first).cast("long").alias("a"), F.col(second).cast("long").alias("b"))
    edges = stored(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _summary(edges)
    while before[0]:
        edges = stored(_star(_star(edges, True), False))
        after = _summary(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()
    )


def local_components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable position for each of ``size`` positions linked by pairs ``a, b``."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new
