"""A Merkle manifest of a dataset: proof that a copy of a document is unchanged.

Every document is a leaf.  The leaves of a source, in order of id, form a hash
tree with 16 children a node, and the roots of the sources form another one.
Trees are stored in blocks of up to four levels.  In a block the nodes lie in
van Emde Boas order: the tree is split at half its height, the upper half comes
first, then the lower subtrees one after the other, each laid out in the same
way.  A node and its relatives are thus close together at every scale, and
their places follow from arithmetic alone.  The roots of blocks are the leaves
of the next layer of blocks, so no task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.llm.storage import bounded, materialized
from shopfloor.operators.ranking import numbered

#: Children of a node.
FAN = 16
#: Hash steps from the leaves of a full block to its root, and those leaves.
STEPS = 3
BLOCK = FAN**STEPS

#: What a document's leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest_of(*values: Column) -> Column:
    """SHA-256 (binary) of the values' texts, each with its length in front; ``-`` stands for null."""
    parts = [F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in (v.cast("string") for v in values)]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def tree_size(levels: int) -> int:
    """Nodes of a full tree with this many levels of nodes."""
    return (FAN**levels - 1) // (FAN - 1)


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of the level ``depth`` (0 for the root) lie in a tree of ``levels``."""
    start = np.zeros_like(index)
    while levels > 1:
        upper = levels // 2
        if depth < upper:
            levels = upper
            continue
        levels, depth = levels - upper, depth - upper
        start = start + tree_size(upper) + index // FAN**depth * tree_size(levels)
        index = index % FAN**depth
    return start


def steps_to_root(size: int) -> int:
    """Hash steps in the lowest block of a tree with ``size`` leaves."""
    steps = 0
    while size > 1 and steps < STEPS:
        size, steps = -(-size // FAN), steps + 1
    return steps


def build_block(leaves: np.ndarray, steps: int) -> np.ndarray:
    """All nodes over ``leaves`` (a row of 32 bytes each), in van Emde Boas order up to the last one there is."""
    level, levels = leaves, []
    for depth in range(steps, -1, -1):
        levels.append((address(steps + 1, depth, np.arange(len(level))), level))
        if depth:
            runs = [level[i : i + FAN].tobytes().hex().encode() for i in range(0, len(level), FAN)]
            level = np.frombuffer(b"".join(sha256(run).digest() for run in runs), np.uint8).reshape(-1, 32)
    nodes = np.zeros((1 + max(int(places.max()) for places, _ in levels), 32), np.uint8)
    for places, level in levels:
        nodes[places] = level
    return nodes


def siblings(nodes: np.ndarray, leaves: int, steps: int, above: Sequence[bytes] = ()) -> list[tuple[bytes, ...]]:
    """For each leaf of a block, the digests left and right of it as text, then those of its parent, and so on.

    ``above`` holds those of the block's root.
    """
    paths = [tuple(above)]
    for depth in range(1, steps + 1):
        count = -(-leaves // FAN ** (steps - depth))
        level = nodes[address(steps + 1, depth, np.arange(count))]
        texts = [level[i : i + FAN].tobytes().hex().encode() for i in range(0, count, FAN)]
        paths = [(texts[i // FAN][: 64 * (i % FAN)], texts[i // FAN][64 * (i % FAN + 1) :], *paths[i // FAN]) for i in range(count)]
    return paths


def fold(leaf: bytes, path: Sequence[bytes]) -> bytes:
    """The root that follows from a leaf and its siblings."""
    for left, right in zip(path[::2], path[1::2], strict=True):
        leaf = sha256(left + leaf.hex().encode() + right).digest()
    return leaf


def _layers(rows: DataFrame) -> list[DataFrame]:
    """Blocks over the leaves ``rows``, layer by layer from below.

    ``rows`` has ``tree``, ``size`` (leaves of the tree), ``place`` (from 0) and
    ``digest``; further columns are kept as lists in the lowest blocks.  A tree
    is complete in the first layer where it fits into one block.
    """
    layers = []
    while True:
        more = {f.name: f.dataType.simpleString() for f in rows.schema if f.name not in ("tree", "size", "place", "digest")}

        def build(table: pa.Table) -> pa.Table:
            table = table.sort_by("place")
            size = table["size"][0].as_py()
            leaves = np.frombuffer(b"".join(table["digest"].to_pylist()), np.uint8).reshape(-1, 32)
            nodes = build_block(leaves, steps_to_root(size))
            row = {
                "tree": [table["tree"][0].as_py()], "size": [size], "block": [table["block"][0].as_py()],
                "leaves": [len(leaves)], "nodes": [nodes.tobytes()], "root": [nodes[0].tobytes()],
            }
            lists = {f.name: [table[f.name].to_pylist()] for f in table.schema if f.name not in (*row, "place", "digest")}
            return pa.table({n: pa.array(v, pa.list_(table.schema.field(n).type)) if n in lists else v for n, v in (row | lists).items()})

        lists = "".join(f", {name} array<{kind}>" for name, kind in more.items())
        blocks = rows.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("tree", "block")
        layers.append(materialized(blocks.applyInArrow(build, f"tree long, size long, block long, leaves long, nodes binary, root binary{lists}")))
        large = layers[-1].where(F.col("size") > BLOCK)
        if large.isEmpty():
            return layers
        rows = large.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), F.col("root").alias("digest"))


def _paths_below(blocks: DataFrame) -> DataFrame:
    """``tree``, ``place`` and ``path`` of all leaves of ``blocks``, which have the ``path`` of their root."""

    def expand(batches):
        for batch in batches:
            for row in batch.to_pylist():
                nodes = np.frombuffer(row["nodes"], np.uint8).reshape(-1, 32)
                paths = siblings(nodes, row["leaves"], steps_to_root(row["size"]), row["path"])
                places = np.arange(len(paths)) + row["block"] * BLOCK
                yield pa.RecordBatch.from_pydict(
                    {"tree": pa.array([row["tree"]] * len(paths), pa.int64()), "place": places, "path": pa.array(paths, pa.list_(pa.binary()))}
                )

    return blocks.select("tree", "size", "block", "leaves", "nodes", "path").mapInArrow(expand, "tree long, place long, path array<binary>")


def _with_paths(layers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest of ``layers`` with each block's ``path``; ``tops`` has that of each tree's root."""
    lower = None
    for blocks in reversed(layers):
        whole = blocks.where(F.col("size") <= BLOCK).join(tops, "tree")
        if lower is None:
            found = whole
        else:
            paths = lower.withColumnRenamed("place", "block")
            found = whole.unionByName(blocks.where(F.col("size") > BLOCK).join(paths, ["tree", "block"]))
        if blocks is layers[0]:
            return found
        lower = _paths_below(found)


def check_copies(docs: DataFrame, found: str, fields: Sequence[str] = FIELDS, id_col: str = "doc_id", source: str = "source") -> DataFrame:
    """Build the manifest of ``docs`` and check a copy of each document against it.

    The column ``found`` holds the text that the copy has for the document; the
    last of ``fields`` is the text in ``docs``.  Returns per row ``doc_id``,
    its ``leaf``, its source's ``subroot``, the ``root`` of all, the digest
    ``proof_sha256`` of its siblings up to the root, ``folded_root``, which
    follows from the copy and those siblings, and ``verified``, whether that is
    the root.

    Rows without source form a source of their own, before the others.  Rows
    without id come first in their source; rows with the same id are ordered by
    digest, so that repeated rows get the same results in any order.  Without
    rows there is no manifest, and the result is empty.
    """
    columns = [docs[f"`{name}`"] for name in fields]
    leaf, copied = digest_of(*columns), digest_of(*columns[:-1], docs[f"`{found}`"])
    changed = F.when(~columns[-1].eqNullSafe(docs[f"`{found}`"]), copied)
    rows = docs.select(docs[f"`{id_col}`"].alias("doc_id"), docs[f"`{source}`"].alias("source"), leaf.alias("digest"), changed.alias("changed"))
    rows = numbered(materialized(rows), [F.col(c) for c in ("source", "doc_id", "digest", "changed")], "number")
    sources = rows.groupBy("source").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    sources = bounded(numbered(sources, [F.col("source")], "tree").withColumnRenamed("source", "of"))
    leaves = rows.join(sources, rows["source"].eqNullSafe(sources["of"]))
    layers = _layers(leaves.select("tree", "size", (F.col("number") - F.col("first")).alias("place"), "digest", "doc_id", "changed"))

    whole = [blocks.where(F.col("size") <= BLOCK).select("tree", F.col("root").alias("subroot")) for blocks in layers]
    subroots = whole[0]
    for more in whole[1:]:
        subroots = subroots.union(more)
    subroots = materialized(subroots)
    count = F.lit(subroots.count())
    upper = _layers(subroots.select(F.lit(0).cast("long").alias("tree"), count.alias("size"), (F.col("tree") - 1).alias("place"), F.col("subroot").alias("digest")))
    top = upper[-1].select("tree", F.expr("cast(array() as array<binary>)").alias("path"), "root")
    first = top.first()
    root = first["root"] if first else b""

    tops = _paths_below(_with_paths(upper, top.drop("root"))).select((F.col("place") + 1).alias("tree"), "path")
    blocks = _with_paths(layers, tops).join(subroots, "tree")
    # Few rows with much work in each: they are dealt out by number, as their size would put them into one task.
    blocks = blocks.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def check(batches):
        for batch in batches:
            for row in batch.to_pylist():
                nodes = np.frombuffer(row["nodes"], np.uint8).reshape(-1, 32)
                steps, count = steps_to_root(row["size"]), row["leaves"]
                digests = [d.tobytes() for d in nodes[address(steps + 1, steps, np.arange(count))]]
                paths = siblings(nodes, count, steps, row["path"])
                folded = [fold(new or old, path) for old, new, path in zip(digests, row["changed"], paths, strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(row["doc_id"], batch.schema.field("doc_id").type.value_type),
                        "leaf": [d.hex() for d in digests],
                        "subroot": [row["subroot"].hex()] * count,
                        "root": [root.hex()] * count,
                        "proof_sha256": [sha256(b"".join(path)).hexdigest() for path in paths],
                        "folded_root": [f.hex() for f in folded],
                        "verified": [f == root for f in folded],
                    }
                )

    id_type = docs.schema[id_col].dataType.simpleString()
    result = f"doc_id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return blocks.mapInArrow(check, result)
