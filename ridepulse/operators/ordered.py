"""Scans in arrival order that stay parallel.

Several results depend on the order rides arrive in (``seq``): the watermark
is the latest drop-off seen so far, and running totals add tips in arrival
order. A window ordered by ``seq`` without a partition would run in a single
task, so rows are scanned in blocks of neighbouring ``seq`` values:

* A block spans a fixed number of ``seq`` values, chosen from how far apart
  neighbours usually are. It holds about as many rows however large the table is.
* The aggregates of all blocks form a much smaller table, which is scanned the
  same way, in blocks of blocks, until one block holds everything.
* Every block then finishes its own scan from what came before it.
* Large tables are dealt to more tasks than usual, so that none has to sort more
  rows as the table grows.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

# A block holds about 2 ** ROW_BITS rows, and a block of blocks at most 2 ** BLOCK_BITS of them.
ROW_BITS, BLOCK_BITS = 15, 12
# Tables of blocks up to this many rows are sent to all tasks.
BROADCAST_BLOCKS = 1 << 16
# A task scans about as many rows at most.
TASK_ROWS = 1 << 19


class Span(NamedTuple):
    """The lowest and highest ``seq`` of some rows, the bits of it that make up a block, and the number of rows."""

    low: int
    high: int
    bits: int = ROW_BITS
    rows: int = 0


def span_metrics(seq: str = "seq") -> list[Column]:
    """Aggregates that :func:`span_of` needs, to take along in any pass over the rows."""
    half = F.percentile_approx(seq, [0.25, 0.75])
    return [F.min(seq).alias("low"), F.max(seq).alias("high"), F.count(seq).alias("many"), half.alias("half")]


def span_of(metrics: Row) -> Span:
    """The span of rows with the given :func:`span_metrics`; that of one block if there are none.

    The middle half of the rows tells how far apart neighbours are, so a single
    ``seq`` far off doesn't matter.
    """
    if not metrics.many:
        return Span(0, 0)
    apart = 2 * (metrics.half[1] - metrics.half[0]) // metrics.many
    return Span(metrics.low, metrics.high, ROW_BITS + max(apart, 1).bit_length() - 1, metrics.many)


def seq_span(df: DataFrame, seq: str = "seq") -> Span:
    """The span of ``df``; one aggregate over the ``seq`` column."""
    return span_of(df.agg(*span_metrics(seq)).first())


def _dealt(df: DataFrame, keys: list[str], span: Span) -> DataFrame:
    """``df`` dealt by ``keys`` to enough tasks for its rows, where Spark's usual number is too low."""
    tasks = span.rows // TASK_ROWS
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, *keys) if keys and tasks > usual else df


def _scan(
    df: DataFrame,
    keys: list[str],
    values: dict[str, str],
    span: Span,
    order: str,
    last: int,
    total: Callable[[Column], Column],
    merge: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add a column per entry of ``values`` (new column: old one) with ``total`` over earlier rows.

    Earlier rows have the same ``keys`` and a lower ``order``; with ``last`` 0
    the row itself counts too. ``merge`` puts the totals of two stretches together.
    """
    kinds = {old: df.schema[old].dataType for old in values.values()}

    def running(*partition: str) -> dict[str, Column]:
        earlier = Window.partitionBy(*partition).orderBy(order).rowsBetween(Window.unboundedPreceding, last)
        # Sums of decimals widen; at the next level they would do so again.
        return {new: total(F.col(old)).over(earlier).cast(kinds[old]) for new, old in values.items()}

    low, high = span.low >> span.bits, span.high >> span.bits
    if low == high:
        return _dealt(df, keys, span).withColumns(running(*keys))
    block = f"_{order.strip('_')}_block"
    blocked = df.withColumn(block, F.shiftright(order, span.bits))
    per_block = blocked.groupBy(*keys, block).agg(*[total(F.col(old)).cast(kinds[old]).alias(old) for old in kinds])
    earlier = {f"_before{new}": old for new, old in values.items()}
    before = _scan(per_block, keys, earlier, Span(low, high, BLOCK_BITS, span.rows), block, -1, total, merge)
    before = before.select(*keys, block, *[f"_before{new}" for new in values])
    if not keys and high - low < BROADCAST_BLOCKS:
        before = F.broadcast(before)
    # Scanned before the join, the rows are already in its order and are sorted only once.
    within = {f"_within{new}": column for new, column in running(*keys, block).items()}
    scanned = _dealt(blocked, [*keys, block], span).withColumns(within)
    merged = {new: merge(F.col(f"_before{new}"), F.col(f"_within{new}")).cast(kinds[old]) for new, old in values.items()}
    return scanned.join(before, [*keys, block]).withColumns(merged).drop(block, *within, *[f"_before{new}" for new in values])


def prior_max(df: DataFrame, value: str, out: str, span: Span, seq: str = "seq") -> DataFrame:
    """Add ``out`` = max(``value``) over all rows with a smaller ``seq``.

    Null for the first row, and nulls in ``value`` never count.
    """
    return _scan(df, [], {out: value}, span, seq, -1, F.max, F.greatest)


def running_sums(df: DataFrame, keys: list[str], sums: dict[str, str], span: Span, seq: str = "seq") -> DataFrame:
    """Add a running sum per entry of ``sums`` (new column: summed column).

    Each adds up the rows with the same ``keys`` and ``seq`` up to this row. A
    hot key (one zone and window holding a large share of rides) is split
    across its blocks, so no task sorts more than one block of it.
    """

    def added(before: Column, within: Column) -> Column:
        return F.coalesce(before + within, before, within)

    return _scan(df, keys, sums, span, seq, 0, F.sum, added)
