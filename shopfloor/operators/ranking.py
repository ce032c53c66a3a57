"""Winners, top-k and row numbers.

A *winner* is the candidate with the best measure inside a group, with an
explicit tie rule.  It is a single aggregate (``min_by`` / ``max_by`` over a
struct), which Spark computes partially on the map side, so a hot group never
gathers its rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import cut_lineage


def winner_expr(candidate: str, measure: Column | str, prefer: str = "high", ties: str = "low") -> Column:
    """Aggregate expression selecting ``candidate`` by ``measure``.

    ``prefer`` picks the highest or lowest measure; ``ties`` picks the lowest
    or highest candidate among equal measures.  Null measures count as 0.
    """
    m = F.coalesce(F.col(measure) if isinstance(measure, str) else measure, F.lit(0))
    c = F.col(candidate)
    if prefer == "high" and ties == "low":
        return F.min_by(c, F.struct(-m, c))
    if prefer == "high" and ties == "high":
        return F.max_by(c, F.struct(m, c))
    if prefer == "low" and ties == "low":
        return F.min_by(c, F.struct(m, c))
    if prefer == "low" and ties == "high":
        return F.max_by(c, F.struct(-m, c))
    raise ValueError(f"prefer={prefer!r}, ties={ties!r}")


def winner(
    df: DataFrame,
    by: Sequence[str],
    candidate: str,
    measure: str,
    name: str | None = None,
    prefer: str = "high",
    ties: str = "low",
    keep_measure: str | None = None,
) -> DataFrame:
    """One row per group of ``by``: the winning candidate (and optionally its measure)."""
    aggs = [winner_expr(candidate, measure, prefer, ties).alias(name or candidate)]
    if keep_measure:
        m = F.coalesce(F.col(measure), F.lit(0))
        best = F.max(m) if prefer == "high" else F.min(m)
        aggs.append(best.alias(keep_measure))
    return df.groupBy(*by).agg(*aggs)


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int | None = None, name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... inside each group; keep ranks up to ``n``.

    Spark plans the ``rank <= n`` filter as a per-partition group limit before
    the shuffle, so only n rows per group travel.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    out = df.withColumn(name, F.row_number().over(w))
    if n is not None:
        out = out.filter(F.col(name) <= n)
    return out


def top_n(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order`` (a distributed take-ordered, not a global sort)."""
    return df.orderBy(*order).limit(n)


def numbered(df: DataFrame, order: Sequence[Column], name: str = "row_number", kind: str = "bigint") -> DataFrame:
    """Global row numbers 1, 2, ... of type ``kind`` in ``order`` without gathering rows in one task.

    Rows are range-partitioned and sorted by the order keys; inside a sorted
    partition ``monotonically_increasing_id`` counts rows in order, and each
    partition is shifted by the row counts of the partitions before it (a
    per-partition table, broadcast).  ``order`` must break every tie.  The
    numbered rows are materialized once (checkpointed to the shared checkpoint
    folder when one is configured), so the numbers are stable however often the
    result is read.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id())
    # The ids depend on how the range exchange was split into partitions, which
    # adaptive execution may decide differently for each consumer of the plan;
    # materializing once makes every consumer see the same ids.
    ordered = cut_lineage(ordered)
    ordered = ordered.withColumn("_part", F.shiftright(F.col("_mid"), 33))
    ordered = ordered.withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_part"), 33) + 1)
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    out = ordered.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.col("_offset") + F.col("_local")).cast(kind)
    )
    return out.drop("_mid", "_part", "_local", "_offset")


def numbered_within(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "row_number"
) -> DataFrame:
    """Row numbers 1, 2, ... restarting in every group of ``by``, without a
    per-group window.

    Rows are numbered globally in (by, order) order with range partitioning,
    and each group's first number is subtracted; a group holding a third of
    all rows is therefore spread over many tasks instead of sorted in one.
    ``order`` must break every tie inside a group.
    """
    keys = [F.col(c) for c in by]
    glob = numbered(df, [*keys, *order], "_g")
    firsts = glob.groupBy(*by).agg(F.min("_g").alias("_g0"))
    return glob.join(firsts, list(by)).withColumn(name, F.col("_g") - F.col("_g0") + 1).drop(
        "_g", "_g0"
    )
