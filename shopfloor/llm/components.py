"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.storage import materialized


def component_roots(links: DataFrame) -> DataFrame:
    """For links ``a``-``b`` (long), each node that isn't the smallest of its
    component as ``node``, with that smallest one as ``root``.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are.  The table
    never has more rows than it had links, and the number of rounds grows with
    the logarithm of the component size.
    """
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    pairs = materialized(pairs)
    state = _state(pairs)
    while state[0]:
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        pairs = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
        rest = pairs.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        pairs = materialized(lowest.select("u", F.col("low").alias("v")).union(rest).distinct())
        before, state = state, _state(pairs)
        if state == before:
            break
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _state(pairs: DataFrame) -> tuple:
    """Row count and an order-free checksum of the table."""
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
