"""Shards along a Hilbert curve through several metadata dimensions.

Rows near one another on the curve are near in every dimension, so that a
shard covers a small box and readers skip shards by any of the dimensions.
"""

from __future__ import annotations

import os
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shopfloor.llm.storage import materialized

SHARDS = 16
#: Each dimension is cut into 2 ** BITS steps that hold about equally many rows.
BITS = 5


def curve_steps(dimensions: int) -> tuple[list[int], list[int]]:
    """The Hilbert curve as a state machine.

    A state is an entry corner and a direction.  For state s and the next bit
    of every coordinate, taken together as a number c, position
    s * 2 ** dimensions + c holds the next digit of the curve index and the next state.
    """
    n, cells = dimensions, 1 << dimensions

    def turn(x: int, by: int) -> int:
        by %= n
        return (x << by | x >> (n - by)) & (cells - 1)

    gray = [i ^ i >> 1 for i in range(cells)]
    place = {g: i for i, g in enumerate(gray)}
    entry = [0 if i == 0 else gray[2 * ((i - 1) // 2)] for i in range(cells)]
    ones = [(~i & i + 1).bit_length() - 1 for i in range(cells)]  # trailing ones
    direction = [0 if i == 0 else ones[i - 1 if i % 2 == 0 else i] % n for i in range(cells)]
    digits, states = [], []
    for corner, way, cell in product(range(cells), range(n), range(cells)):
        digit = place[turn(cell ^ corner, -(way + 1))]
        digits.append(digit)
        states.append((corner ^ turn(entry[digit], way + 1)) * n + (way + direction[digit] + 1) % n)
    return digits, states


def curve_index(coordinates: list[Column], bits: int = BITS) -> Column:
    """The position on the curve of a cell given by one integer below 2 ** bits for each dimension."""
    n = len(coordinates)
    digits, states = (F.array(*map(F.lit, table)) for table in curve_steps(n))
    levels = [
        sum((F.shiftright(c, bit).bitwiseAND(1) * (1 << i) for i, c in enumerate(coordinates)), F.lit(0))
        for bit in reversed(range(bits))
    ]

    def step(at: Column, cell: Column) -> Column:
        k = at["state"] * (1 << n) + cell
        return F.struct((at["index"] * (1 << n) + digits[k]).alias("index"), states[k].alias("state"))

    start = F.struct(F.lit(0).cast("long").alias("index"), F.lit(0).alias("state"))
    return F.aggregate(F.array(*levels), start, step, lambda at: at["index"])


def quantised(docs: DataFrame, dimensions: list[str], bits: int = BITS) -> list[Column]:
    """For each column its step, from 0 to 2 ** bits - 1; nulls come first.

    Steps end at quantiles of the values.  Strings are ordered by the seven
    bytes after what all their values begin with.
    """
    ends = docs.agg(*[f(F.col(f"`{c}`")).alias(f"{f.__name__}{i}") for i, c in enumerate(dimensions) for f in (F.min, F.max)]).first()
    numbers = []
    for i, c in enumerate(dimensions):
        value = F.col(f"`{c}`")
        if isinstance(docs.schema[c].dataType, StringType):
            begin = len(os.path.commonprefix([ends[2 * i] or "", ends[2 * i + 1] or ""]))
            code = F.rpad(F.hex(F.substring(F.encode(F.substr(value, F.lit(begin + 1)), "UTF-8"), 1, 7)), 14, "0")
            value = F.conv(code, 16, 10)
        numbers.append(value.cast("double"))
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    cuts = docs.agg(*[F.percentile_approx(x, shares, 10_000).alias(f"c{i}") for i, x in enumerate(numbers)]).first()
    steps = []
    for i, x in enumerate(numbers):
        inner = sorted(set(cuts[i] or []))
        below = sum(((x > cut).cast("int") for cut in inner), F.lit(0))
        steps.append(F.coalesce(below, F.lit(0)))
    return steps


def shard_rows(docs: DataFrame, dimensions: list[str], ties: list[str], shards: int = SHARDS, bits: int = BITS) -> DataFrame:
    """``docs`` with ``curve``, ``shard`` and ``slot``, the place in the shard from 0.

    Rows are ordered along the curve and by ``ties`` inside a cell, then cut into
    ``shards`` runs whose row counts differ by one at most.  Only equal rows may
    swap places.  The order is made by a range exchange that also divides a
    cell holding many rows.
    """
    order = ["curve", *ties]
    # Written once: the range exchange reads its input twice, first for the bounds.
    rows = materialized(docs.withColumn("curve", curve_index(quantised(docs, dimensions, bits), bits)))
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    rows = materialized(rows).withColumn("part", F.shiftright("at", 33))
    parts = rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"))  # one row for each partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("all"))
    place = F.col("before") + F.col("at") - F.shiftleft("part", 33)
    rows = rows.join(F.broadcast(parts), "part").withColumn("place", place)
    # Run k holds the places from ceil(k * all / shards) on.
    rows = rows.withColumn("shard", F.expr(f"cast(place * {shards} div all as int)"))
    rows = rows.withColumn("slot", F.expr(f"place - (shard * all + {shards - 1}) div {shards}"))
    return rows.drop("part", "at", "before", "all", "place")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, ordered by language, source and length."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    rows = shard_rows(docs, ["lang", "source", "size"], ["doc_id", "text_crc32"])
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return rows.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown, "curve")
