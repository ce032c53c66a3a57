"""Manifests against plain hash trees, on small rows."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from shopfloor.llm import manifest


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def plain_leaf(*values) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf the siblings' digests of every level."""
    proofs = [[] for _ in leaves]
    below = [[i] for i in range(len(leaves))]  # leaves under each node
    while len(leaves) > 1:
        runs = [range(i, min(i + 16, len(leaves))) for i in range(0, len(leaves), 16)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    proofs[leaf].append("".join(leaves[i] for i in run if i != node))
        below = [[leaf for node in run for leaf in below[node]] for run in runs]
        leaves = [digest("".join(leaves[i] for i in run)) for run in runs]
    return leaves[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_every_node_has_its_own_place(levels):
    places = [a for depth in range(levels) for a in manifest.address(levels, depth, np.arange(manifest.FAN**depth))]
    assert sorted(places) == list(range(manifest.tree_size(levels)))


def test_subtrees_lie_together():
    low = manifest.address(4, 2, np.arange(1))[0]  # a root of a lower half, followed by its children
    assert manifest.address(4, 3, np.arange(16)).tolist() == list(range(low + 1, low + 17))


def test_copies(spark):
    sizes = {None: 1, "a": manifest.BLOCK + 900, "b": 17, "é": 16, "zz": 256, "": 2}
    rows = [(i, s, "en" if i % 3 else None, i, None if i % 7 == 0 else f"Text é {i}") for s, n in sizes.items() for i in range(n)]
    rows += [(5, "b", None, 1, "again"), (None, "b", None, None, "x"), (None, "b", None, None, "x")]
    found = [(*r, r[4] if r[0] != 3 else "changed") for r in rows]
    docs = spark.createDataFrame(found, "doc_id long, source string, lang string, n_chars long, text string, found string")
    result = manifest.check_copies(docs.repartition(5), "found").collect()
    assert len(result) == len(rows)
    wanted, subroots = {}, []
    for source in sorted(sizes, key=lambda s: (s is not None, (s or "").encode())):
        own = [(r[0], plain_leaf(*r), r[0] == 3) for r in rows if r[1] == source]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
        subroot, proofs = plain_tree([leaf for _, leaf, _ in own])
        wanted[subroot] = [(*row, "".join(proof)) for row, proof in zip(own, proofs, strict=True)]
        subroots.append(subroot)
    root, above = plain_tree(subroots)
    expected = {
        (doc_id, leaf, subroot, root, digest(proof + "".join(path)), not changed)
        for subroot, path in zip(subroots, above, strict=True)
        for doc_id, leaf, changed, proof in wanted[subroot]
    }
    assert {(r["doc_id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in result} == expected
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in result)


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "s", "en", 4, "Text", "Text")], "doc_id long, source string, lang string, n_chars long, text string, found string")
    row = manifest.check_copies(docs, "found").first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"]
    assert row["proof_sha256"] == digest("") and row["verified"]
    assert manifest.check_copies(docs.limit(0), "found").count() == 0
