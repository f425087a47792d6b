"""Mixing sources to target weights by weighted fair queueing.

Every source's documents wait in a shuffled queue, which starts over when it
is used up. A document's virtual finish time is the number of the source's
words up to its end, divided by the source's target. Documents are taken in
order of that time until the total is reached, so all sources advance towards
their targets at the same pace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridepulse.llm.stored import stored

WEIGHTS = (5.0, 2.0, 1.0)
# Times that a document may be taken.
REPEATS = 3
# Rows put in order in one task.
BLOCK_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Number of words (runs other than ASCII white space); 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in order of code points, null last, take the weights in turn and
    share the total of all sizes. A target stops at ``repeats`` times its
    source's size; what is left over is shared among the others by weight.
    """
    sums = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    # A source is full when the common level (target for each unit of weight)
    # reaches its limit. In order of that level, the sources before the first
    # one that can't be filled are full, and the rest share what remains.
    level = F.col("source_size") * repeats / F.col("weight")
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    ranked = (
        sums.withColumn("weight", weight)
        .withColumn("full_at", level)
        .withColumn("total", F.sum("source_size").over(whole))
        .withColumn("filled", F.sum(F.col("source_size") * repeats).over(order) - F.col("source_size") * repeats)
        .withColumn("waiting", F.sum("weight").over(whole) - F.sum("weight").over(order) + F.col("weight"))
        .withColumn("share", (F.col("total") - F.col("filled")) / F.col("waiting"))
    )
    common = F.max(F.when(F.col("share") <= F.col("full_at"), F.col("share"))).over(whole)
    target = F.least(F.col("source_size") * F.lit(float(repeats)), F.coalesce(common, F.col("full_at")) * F.col("weight"))
    return ranked.select("source", "source_size", target.cast("double").alias("target"))


def _running(rows: DataFrame, group: list[str], block: str, order: list, size: str) -> DataFrame:
    """Add ``upto``: the sum of ``size`` through each row, in blocks that tasks share."""
    sums = rows.groupBy(*group, block).agg(F.sum(size).alias("here"))
    blocks = Window.partitionBy(*group).orderBy(block)
    before = sums.withColumn("before", F.sum("here").over(blocks) - F.col("here")).drop("here")
    joined = rows.join(before, [*group, block])
    inside = Window.partitionBy(*group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return joined.withColumn("upto", F.col("before") + F.sum(size).over(inside)).drop("before")


def mix(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS, seed: int = 0
) -> DataFrame:
    """How often each document is taken, to bring the sources to their targets.

    Returns one row per row of ``docs``: ``doc_id, size`` (words),
    ``source_size, target`` (of its source), ``times`` (0 to ``repeats``) and
    ``taken`` (words taken, repeats counted).

    The order is a hash of the id and ``seed``, so reruns agree. Null sources
    are one source, null and blank texts have size 0 and are never taken, and
    equal rows queue one by one. Neither a large source nor the whole mix is
    put in order by one task.
    """
    queue = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sizes = stored(docs.select("doc_id", "source", queue.alias("queue"), word_count(F.col("text")).alias("size")))
    blocks = sizes.count() // BLOCK_ROWS + 1
    key = F.xxhash64("doc_id", F.lit(seed))
    # The high bits cut each queue into ranges of the shuffled order.
    span = F.shiftrightunsigned(key, 33) * F.lit(blocks)
    queued = sizes.drop("source").withColumn("key", key).withColumn("block", F.shiftright(span, 31))
    order = ["key", "doc_id", "size"]
    queued = _running(queued, ["queue"], "block", order, "size")
    queued = queued.withColumn("number", F.row_number().over(Window.partitionBy("queue", "block").orderBy(*order)))
    targets = source_targets(sizes, weights, repeats).withColumn("queue", queue).drop("source")
    queued = stored(queued.join(targets, "queue"))
    turns = (
        queued.where("size > 0")
        .withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
        .withColumn("finish", (F.col("turn") * F.col("source_size") + F.col("upto")) / F.col("target"))
        .withColumn("span", F.floor(F.col("finish") * blocks))
        .select("queue", "block", "number", "turn", "size", "finish", "span")
    )
    total = sizes.agg(F.sum("size")).first()[0] or 0
    ordered = _running(turns, [], "span", ["finish", "queue", "number", "turn"], "size")
    taken = ordered.where(F.col("upto") <= total).groupBy("queue", "block", "number").agg(F.count("*").alias("times"))
    times = F.coalesce("times", F.lit(0))
    return queued.join(taken, ["queue", "block", "number"], "left").select(
        "doc_id", "size", "source_size", "target", times.alias("times"), (times * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, as often as it takes them.

    Documents without words, which the mix has no use for either way, stay
    once. Rows that share an id are taken as often as the one taken most.
    """
    times = mix(docs, weights, repeats, seed).groupBy("doc_id").agg(F.max(F.when(F.col("size") == 0, 1).otherwise(F.col("times"))).alias("_times"))
    taken = docs.join(times.where("_times > 0"), "doc_id")
    return taken.withColumn("_turn", F.explode(F.sequence(F.lit(1), F.col("_times").cast("int")))).select(*docs.columns)
