"""Near-duplicate documents by SimHash fingerprints.

Every text becomes 64 bits; texts whose fingerprints differ in few bits are
linked, and documents are grouped by what is reachable over links.  Distinct
fingerprints are compared exactly, tile against tile: a tile holds fingerprints
with the same number of set bits, and two tiles whose numbers differ by more
than the allowed distance can't hold a link and never meet.  The comparisons
grow with the square of the distinct fingerprints, at about a nanosecond each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopfloor.llm.components import component_roots
from shopfloor.llm.storage import materialized
from shopfloor.llm.texts import map_texts, only, text_key

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints in a tile, about; two tiles meet in one task.
TILE_ROWS = 32_768


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> bytes:
    """The text's SimHash, 8 bytes, highest bit first.

    Letters A-Z are lower-cased and words are what white space separates.  A
    bit is set if more than half of the shingles' XXH64 values (seed 42) have
    it.  A text of fewer words is one shingle; one without words gives zero.
    """
    found = text.lower().split()
    if not found:
        return bytes(8)
    size = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[i:] for i in range(size)), strict=False))
    n = len(found) - size + 1
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), np.uint64, n).astype(">u8").view(np.uint8)
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 18):
        counts += np.unpackbits(hashes[at : at + (1 << 18)].reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * counts > n).tobytes()


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key`` and the fingerprint ``print`` as a long."""
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text_key(text).alias("text_key"), F.col(f"`{text}`").alias("text"))
    return map_texts(rows, "text", "print long", lambda t: (int.from_bytes(fingerprint(t, words), "big", signed=True),))


def links(prints: DataFrame, bits: int = MAX_BITS, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Links ``a``-``b`` that connect all distinct values of ``print`` within ``bits`` of each other.

    Two fingerprints are within reach of one another over these links exactly
    if they are over all pairs within ``bits``; a task leaves out pairs that
    its other links already connect, so a large group gives few rows.
    """
    distinct = materialized(prints.select("print").distinct().withColumn("ones", F.bit_count("print")))
    sizes = dict(distinct.groupBy("ones").count().collect())  # at most 65 rows
    tiles = F.array(*[F.lit(-(-sizes.get(ones, 0) // tile_rows)) for ones in range(65)])
    rows = distinct.withColumn("tile", F.pmod(F.xxhash64("print"), tiles[F.col("ones")]).cast("int"))
    rows = rows.withColumn("other_ones", F.explode(F.sequence(F.greatest(F.lit(0), F.col("ones") - bits), F.least(F.lit(64), F.col("ones") + bits))))
    rows = rows.where(tiles[F.col("other_ones")] > 0).withColumn("other_tile", F.explode(F.sequence(F.lit(0), tiles[F.col("other_ones")] - 1)))
    own, other = F.struct("ones", "tile"), F.struct(F.col("other_ones").alias("ones"), F.col("other_tile").alias("tile"))
    rows = rows.select("print", (own > other).alias("second"), F.least(own, other).alias("low"), F.greatest(own, other).alias("high"))
    rows = rows.select("print", "second", F.concat_ws("-", "low.ones", "low.tile", "high.ones", "high.tile").alias("tiles"))

    def compare(table: pa.Table) -> pa.Table:
        values = table["print"].to_numpy()
        second = table["second"].to_numpy(zero_copy_only=False)
        nodes, parent = _forest(values[~second].view(np.uint64), values[second].view(np.uint64), bits)
        linked = np.flatnonzero(parent != np.arange(len(parent)))
        return pa.table({"a": nodes[linked].view(np.int64), "b": nodes[parent[linked]].view(np.int64)})

    return rows.groupBy("tiles").applyInArrow(compare, "a long, b long")


def _forest(first: np.ndarray, second: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All fingerprints and, for each, the position of one that it's connected to."""
    first, second = _by_half(first), _by_half(second)
    shift = len(first) if len(second) else 0
    right = second if shift else first
    parent = np.arange(len(first) + len(second))
    for i, j in _pairs(first, right, bits):
        _join(parent, i, j + shift)
    return np.concatenate([first, second]), _roots(parent, parent)


def _half(values: np.ndarray) -> np.ndarray:
    return np.bitwise_count(values >> np.uint64(32)).astype(np.int64)


def _by_half(values: np.ndarray) -> np.ndarray:
    return values[np.argsort(_half(values), kind="stable")]


def _pairs(left: np.ndarray, right: np.ndarray, bits: int, rows: int = 128, columns: int = 1024) -> Iterator[tuple]:
    """Positions of values within ``bits``, from blocks whose set bits in the upper half are near enough."""
    upper, other = _half(left), _half(right)
    for i in range(0, len(left), rows):
        a = left[i : i + rows, None]
        start = np.searchsorted(other, upper[i] - bits)
        end = np.searchsorted(other, upper[min(i + rows, len(left)) - 1] + bits, side="right")
        for j in range(start, end, columns):
            near = np.bitwise_count(a ^ right[j : min(j + columns, end)]) <= bits
            if near.any():
                x, y = np.nonzero(near)
                yield x + i, y + j


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while True:
        up = parent[nodes]
        if np.array_equal(up, nodes):
            return nodes
        nodes = up


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Connect a[k] with b[k] for each k; parents never have larger positions than their children."""
    while True:
        x, y = _roots(parent, a), _roots(parent, b)
        parent[a], parent[b] = x, y
        apart = x != y
        if not apart.any():
            return
        a, b = x[apart], y[apart]
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, bits: int = MAX_BITS
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``text_key``, ``print``, ``component_id`` and ``chosen``.

    ``component_id`` is the smallest id in the row's group, null if the group has
    none.  ``chosen`` holds the id and text key of the group's first row by id,
    rows without id last.  Rows without text or words share fingerprint zero.
    """
    prints = materialized(fingerprints(docs, id_col, text, words))
    roots = component_roots(links(prints, bits))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("chosen")
    groups = prints.groupBy("print").agg(first)
    groups = groups.join(roots, groups["print"] == roots["node"], "left").select("print", "chosen", F.coalesce("root", "print").alias("root"))
    chosen = groups.groupBy("root").agg(F.min("chosen").alias("chosen"))
    groups = groups.select("print", "root").join(chosen, "root").select("print", "chosen")
    return prints.join(groups, "print").select("doc_id", "text_key", "print", F.col("chosen.doc_id").alias("component_id"), "chosen")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest id."""
    chosen = near_duplicates(docs, id_col, text).select("chosen.doc_id", "chosen.text_key").distinct()
    return only(docs, materialized(chosen), id_col, text).dropDuplicates([id_col, text])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its near-duplicate group."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
