"""Packing: bounds and places on small rows, and ids against the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopfloor.llm import packing

TEXTS = [
    "Hello WORLD, it's 12 o'clock.", "", None, " two  blanks\n\n lines \t end ", "a\x1cb !\x1c\x1d x \x85y　z  \xa0  é Σ ΑΣ. İ",
    "<|endoftext|> stays text 漢字 🙂", "word, " * 3000 + "end", "a" * 500 + "?" * 30, "x " * 2047, "x " * 2048, "x " * 4095, "\n" * 10_000,
]


def fewest(lengths: list[int], room: int) -> int:
    """The fewest sequences, by trying all ways."""
    best = len(lengths)

    def place(i: int, free: list[int]) -> None:
        nonlocal best
        if len(free) >= best:
            return
        if i == len(lengths):
            best = len(free)
            return
        for at in range(len(free)):
            if free[at] >= lengths[i] and free[at] not in free[:at]:
                place(i + 1, [*free[:at], free[at] - lengths[i], *free[at + 1 :]])
        place(i + 1, [*free, room - lengths[i]])

    place(0, [])
    return best


@settings(max_examples=200, deadline=None)
@given(st.integers(2, 12).flatmap(lambda room: st.tuples(st.just(room), st.lists(st.integers(1, room), min_size=1, max_size=8))))
def test_bound_and_best_fit(case):
    room, lengths = case
    least = packing.least_sequences(np.bincount(lengths, minlength=room + 1))
    sequence, offset = packing.best_fit(sorted(lengths, reverse=True), room)
    assert least <= fewest(lengths, room) <= len(set(sequence))
    for one in set(sequence):
        inside = sorted((o, n) for s, o, n in zip(sequence, offset, sorted(lengths, reverse=True), strict=True) if s == one)
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:i]) for i in range(len(inside))]
        assert sum(n for _, n in inside) <= room


def test_bound_sees_pieces_that_cannot_share():
    assert packing.least_sequences(np.bincount([60] * 10, minlength=101)) == 10
    assert packing.least_sequences(np.bincount([40] * 10, minlength=101)) == 5


def places(rows: list, room: int) -> int:
    """Check that sequences are gapless, and count them."""
    inside = defaultdict(list)
    for r in rows:
        inside[r["sequence_id"]].append((r["offset"], r["length"]))
    for found in inside.values():
        found.sort()
        ends = np.cumsum([n for _, n in found])
        assert [o for o, _ in found] == [0, *ends[:-1].tolist()] and ends[-1] <= room
    return len(inside)


def test_documents(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    tokenizer.encode_special_tokens = True
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, piece int").repartition(3)
    rows = packing.pack(packing.encoded_pieces(docs)).collect()
    places(rows, packing.ROOM)
    found = {(r["doc_id"], r["piece"]): (r["start"], r["length"], r["ids_crc32"]) for r in rows}
    wanted = {}
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            wanted[i, piece] = (start, len(part), zlib.crc32(part.tobytes()))
    assert found == wanted
    assert packing.pack(packing.encoded_pieces(docs.limit(0))).count() == 0


def test_groups_exchange_what_does_not_fit(spark):
    draw = random.Random(5)
    rows = [(None if i % 2 else 1, draw.choice([draw.randrange(1, 30), draw.randrange(30, 101)])) for i in range(4000)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long").repartition(4)
    one = places(packing.pack(pieces, room=100, group=10_000).collect(), 100)
    packed = packing.pack(pieces, room=100, group=100)
    assert sorted(packed.groupBy("doc_id", "length").count().collect(), key=str) == sorted(pieces.groupBy("doc_id", "length").count().collect(), key=str)
    many = places(packed.collect(), 100)
    least = packing.least_sequences(np.bincount([n for _, n in rows], minlength=101))
    assert least <= one <= many <= 1.01 * one
    alike = spark.range(50).select(F.col("id").alias("doc_id"), F.lit(60).cast("long").alias("length"))
    assert places(packing.pack(alike, room=100, group=7).collect(), 100) == 50
