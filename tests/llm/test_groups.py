"""Near duplicates, quality rules, token lengths and shards on small rows."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopfloor.llm import components, curve_shards, quality, simhash, token_lengths


def plain_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)]
    hashes = [xxh64_intdigest(s, seed=42) for s in shingles] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(values: list[int], bits: int = 3) -> list[int]:
    group = list(range(len(values)))
    for i, j in product(range(len(values)), repeat=2):
        if (values[i] ^ values[j]).bit_count() <= bits and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return group


def test_fingerprints():
    for text in ["One two THREE four five", "a b", "", None, "É é\x0bx\x1cy z", "w " * 100_000 + "end"]:
        assert int.from_bytes(simhash.fingerprint((text or "").encode()), "big") == plain_print(text)


def test_links_connect_what_all_pairs_connect(spark):
    draw = random.Random(3)
    values = [draw.getrandbits(64) for _ in range(40)]
    for _ in range(160):  # chains of neighbours
        values.append(draw.choice(values) ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64) ^ 1 << draw.randrange(64))
    values = sorted(set(values), key=lambda v: v - (v >> 63 << 64))
    prints = spark.createDataFrame([(v - (v >> 63 << 64),) for v in values], "print long")
    for tile_rows in (1 << 15, 3):
        found = {r["node"]: r["root"] for r in components.component_roots(simhash.links(prints, tile_rows=tile_rows)).collect()}
        signed = [v - (v >> 63 << 64) for v in values]
        assert [found.get(v, v) for v in signed] == [signed[g] for g in plain_groups(values)]


def test_one_document_of_each_group_stays(spark):
    draw = random.Random(1)
    text = " ".join(str(draw.random()) for _ in range(800))
    rows = [(5, text, "x"), (3, text + " one more", "y"), (3, text + " one more", "y"), (None, text, "z")]
    rows += [(9, " ".join(str(draw.random()) for _ in range(50)), "x"), (8, "", "x"), (7, None, "x"), (None, "alone here now", "x"), (None, "alone here now", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    found = simhash.near_duplicates(docs)
    assert sorted((r["doc_id"] or 0, r["component_id"]) for r in found.where("component_id is not null").collect()) == [
        (0, 3), (3, 3), (3, 3), (5, 3), (7, 7), (8, 7), (9, 9)
    ]
    kept = simhash.keep_one(docs)
    assert kept.schema == docs.schema
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 7, 9]
    assert simhash.keep_one(docs.limit(0)).count() == 0


def test_repeated_words():
    draw = random.Random(2)
    for length, values in ((0, 1), (4, 1), (6, 1), (200, 3), (3000, 5), (20_000, 9_000)):
        words = [str(draw.randrange(values)).encode() for _ in range(length)]
        words += words[:7] if length > 7 else []
        windows: dict[tuple, list[int]] = {}
        for i in range(len(words) - 4):
            windows.setdefault(tuple(words[i : i + 5]), []).append(i)
        inside = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(5)}
        assert quality.repeated_words(words) == len(inside)


def test_statistics():
    text = "Äb c#\n \n c#\n c#\nÄb c#\x1c"
    assert quality.statistics(text.encode())[:4] == (6, 13, 4, 1)
    assert quality.statistics(b"") == (0,) * 8


def test_odd_documents_are_rejected_and_usual_ones_kept(spark):
    draw = random.Random(4)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(draw.choice(words) for _ in range(n)).capitalize() + "."
    rows = [(i, prose(draw.randrange(12, 400)), "en", "a" if i % 3 else "b") for i in range(700)]
    bad = [(1000 + i, prose(100).upper().replace(" ", "!! "), "en", "a") for i in range(60)]
    bad += [(1100 + i, prose(100).replace(" ", "### "), None, None) for i in range(3)]
    bad += [(1200, "few words", "en", "a"), (1201, "again and again it goes " * 30, "en", "b"), (1202, None, "en", "a")]
    docs = spark.createDataFrame([*rows, *bad], "doc_id long, text string, lang string, source string")
    kept = quality.keep_good(docs)
    assert kept.schema == docs.schema
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows}
    assert quality.keep_good(docs.limit(0)).count() == 0


def test_small_sources_are_judged_by_their_own_kind(spark):
    draw = random.Random(6)
    words = ["".join(draw.choice("abcdefgh") for _ in range(draw.randrange(2, 9))) for _ in range(3000)]
    text = lambda between: between.join(draw.choice(words) for _ in range(draw.randrange(50, 400)))
    rows = [(i, text(" "), "en", "prose") for i in range(600)] + [(1000 + i, text(" | "), "en", "tables") for i in range(120)]
    stray = [(2000 + i, text(" | "), "en", "prose") for i in range(5)] + [(2100 + i, text("!! ").upper(), "en", "tables") for i in range(5)]
    docs = spark.createDataFrame([*rows, *stray], "doc_id long, text string, lang string, source string")
    assert {r["doc_id"] for r in quality.keep_good(docs).collect()} == {r[0] for r in rows}


def test_core_estimates_ignore_the_rest(spark):
    rng = np.random.default_rng(0)
    core = rng.multivariate_normal([3, -1], [[1, 0.6], [0.6, 1]], 4000)
    rest = rng.normal(12, 0.5, (800, 2))
    rows = spark.createDataFrame([("p", x.tolist()) for x in np.concatenate([core, rest])], "part string, x array<double>")
    found = quality.core_estimates(rows, [0.01, 0.01]).first()
    assert np.abs(np.array(found["centre"]) - [3, -1]).max() < 0.1
    spread = np.linalg.inv(np.reshape(found["inverse"], (2, 2))) * found["scale"]
    assert 0.5 < spread[0, 1] / spread[0, 0] < 0.7
    assert 0.8 < spread[0, 0] < 2
    assert abs(quality.chi_square(0.95, 6) - 12.592) < 0.05


def test_context_limits(spark):
    lengths = [0, 1, 1, 5, 5, 5, 9, 5000, 70_000]
    histogram = spark.createDataFrame([(n,) for n in lengths], "length long").groupBy("length").agg(F.count(F.lit(1)).alias("documents"))
    for r in token_lengths.context_limits(histogram).collect():
        limit = r["context_limit"]
        assert r["documents"] == lengths.count(limit)
        assert r["longer_documents"] == sum(n > limit for n in lengths)
        assert r["kept_tokens"] == sum(min(n, limit) for n in lengths)
        assert r["lost_tokens"] == sum(lengths) - r["kept_tokens"]
        assert abs(r["quantile"] - sum(n <= limit for n in lengths) / len(lengths)) < 1e-12
    assert token_lengths.context_limits(histogram.limit(0)).count() == 0


def test_the_curve_moves_one_cell_at_a_time(spark):
    for n, bits in ((2, 3), (3, 2)):
        cells = spark.createDataFrame(list(product(range(1 << bits), repeat=n)), [f"x{i}" for i in range(n)])
        rows = cells.withColumn("at", curve_shards.curve_index([F.col(c) for c in cells.columns], bits)).orderBy("at").collect()
        assert [r["at"] for r in rows] == list(range(1 << bits * n))
        assert all(sum(abs(a[i] - b[i]) for i in range(n)) == 1 for a, b in zip(rows, rows[1:], strict=False))


def test_shards(spark):
    rows = [(i, f"src{i % 9}", None if i % 11 == 0 else i * i % 101) for i in range(250)] + [(None, None, None), (7, "src7", 49)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size int")
    found = curve_shards.shard_rows(docs, ["source", "size"], ["doc_id"]).collect()
    assert len(found) == len(rows)
    for shard in range(16):
        own = sorted((r for r in found if r["shard"] == shard), key=lambda r: r["slot"])
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert len(own) in (15, 16)
        assert [r["curve"] for r in own] == sorted(r["curve"] for r in own)
    assert curve_shards.shard_rows(docs.limit(0), ["source", "size"], ["doc_id"]).count() == 0
