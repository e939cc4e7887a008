"""Ordered per-key scans that stay parallel when one key is very hot.

A plain ``Window.partitionBy(key).orderBy(time)`` sends all rows of a key to
one task. Here rows are split into time blocks: each (key, block) is scanned
by its own window, a one-row-per-block summary carries the state across
blocks with a second, tiny window, and a join on (key, block) applies that
carry to every block. Only associative carries are supported: the previous
row's value (``lag``), a running sum over earlier rows (``sum_before``) and a
running maximum over earlier rows (``max_before``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carewatch.session import materialize


@dataclass(frozen=True)
class Carry:
    name: str
    kind: str  # "lag", "sum_before" or "max_before"
    expr: Column


def ordered_scan(df: DataFrame, keys: list[str], order: list[str], block: Column,
                 carries: list[Carry], input_is_stored: bool = False) -> DataFrame:
    """Add one column per carry, computed over rows of each key in ``order``.

    ``block`` must be monotone in ``order`` within a key (for example a time
    bucket of the ordering timestamp). The rows feed both the per-block
    windows and the block summary, so they are written once first, unless
    ``input_is_stored`` says ``df`` already reads a written table cheaply.
    """
    ordering = F.struct(*[F.col(c) for c in order])
    blocked = df.withColumn("_blk", block)
    if not input_is_stored:
        blocked = materialize(blocked, "scan_input")
    w = Window.partitionBy(*keys, "_blk").orderBy(*order)
    inside = blocked.withColumn("_pos", F.row_number().over(w))
    summary_aggs = []
    for c in carries:
        if c.kind == "lag":
            inside = inside.withColumn(f"_in_{c.name}", F.lag(c.expr).over(w))
            summary_aggs.append(F.max_by(c.expr, ordering).alias(f"_tail_{c.name}"))
        elif c.kind == "max_before":
            inside = inside.withColumn(f"_in_{c.name}",
                                       F.max(c.expr).over(w.rowsBetween(Window.unboundedPreceding, -1)))
            summary_aggs.append(F.max(c.expr).alias(f"_tail_{c.name}"))
        elif c.kind == "sum_before":
            inside = inside.withColumn(
                f"_in_{c.name}",
                F.coalesce(F.sum(c.expr).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            summary_aggs.append(F.sum(c.expr).alias(f"_tail_{c.name}"))
        else:
            raise ValueError(f"unknown carry kind {c.kind!r}")

    summary = blocked.groupBy(*keys, "_blk").agg(*summary_aggs)
    wb = Window.partitionBy(*keys).orderBy("_blk")
    carry_cols = []
    for c in carries:
        if c.kind == "lag":
            carry_cols.append(F.lag(f"_tail_{c.name}").over(wb).alias(f"_cin_{c.name}"))
        elif c.kind == "max_before":
            carry_cols.append(F.max(f"_tail_{c.name}").over(
                wb.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_cin_{c.name}"))
        else:
            carry_cols.append(F.coalesce(F.sum(f"_tail_{c.name}").over(
                wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(f"_cin_{c.name}"))
    carry_in = summary.select(*keys, "_blk", *carry_cols)

    joined = inside.join(carry_in, [*keys, "_blk"], "left")
    for c in carries:
        if c.kind == "lag":
            value = F.when(F.col("_pos") == 1, F.col(f"_cin_{c.name}")).otherwise(F.col(f"_in_{c.name}"))
        elif c.kind == "max_before":
            value = F.greatest(F.col(f"_in_{c.name}"), F.col(f"_cin_{c.name}"))
        else:
            value = F.col(f"_in_{c.name}") + F.col(f"_cin_{c.name}")
        joined = joined.withColumn(c.name, value)
    drop = ["_blk", "_pos"] + [f"_in_{c.name}" for c in carries] + [f"_cin_{c.name}" for c in carries]
    return joined.drop(*drop)
