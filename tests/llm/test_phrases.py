"""Phrase counts and scores against a plain count, on small rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from shopfloor.llm import phrases


def plain(rows: list[tuple], least: int, longest: int = 5) -> dict:
    count, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", low):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            count.update((lang, *words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    found = {}
    for (lang, *words), a in frequent.items():
        score, k = min((1000 * a * total[lang] // (count[lang, *words[:k]] * count[lang, *words[k:]]), k) for k in range(1, len(words)))
        inside = any(
            other[0] == lang and len(other) - 1 > len(words) and b >= a and any(list(other[i : i + len(words)]) == words for i in range(1, len(other)))
            for other, b in frequent.items()
        )
        if not inside:
            found[lang, " ".join(words)] = (a, count[lang, *words[:k]], count[lang, *words[k:]], total[lang], score)
    return found


def corpus(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    words = ["one", "Two", "é", "x\x1cy", "z\xa0", "four", "Five", "six", "'s", "1"]
    rows = []
    for _ in range(150):
        text = " ".join(draw.choices(words, range(10, 0, -1), k=draw.randrange(1, 90)))
        rows.append((draw.choice(["en", "de", None]), "".join(draw.choice(". ,\n\t") if c == " " and draw.random() < 0.1 else c for c in text)))
    rows += [("en", "one fixed phrase of five words and more, " * 40), ("en", None), ("en", ""), ("en", " \t . "), ("fr", "a " * 3000)] + rows[:5] * 3
    return rows


@pytest.mark.parametrize("least", [3, 12])
def test_collocations(spark, least):
    rows = corpus(least)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "lang string, text string, n int").repartition(3)
    found = {(r["lang"], r["phrase"]): (r["a"], r["l"], r["r"], r["n"], r["score"]) for r in phrases.collocations(docs, least=least).collect()}
    assert found == plain(rows, least)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_every_phrase_is_in_one_chunk():
    draw = random.Random(1)
    text = " ".join(f"w{draw.randrange(300)}" for _ in range(5000))
    words, found = text.split(), Counter()
    for lead, chunk in phrases.chunks(text.encode()):
        part = chunk.decode().split()
        found.update(tuple(part[i : i + k]) for k in range(1, 6) for i in range(len(part) - k + 1) if i + k > lead)
    assert found == Counter(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))


def test_equal_passages_give_equal_chunks():
    draw = random.Random(2)
    passage = " ".join(f"w{draw.randrange(300)}" for _ in range(400))
    parts = [{c for _, c in phrases.chunks(f"{start} {passage} end".encode())} for start in ("a b c", "quite another start with more words")]
    assert len(parts[0] & parts[1]) >= len(parts[0]) - 3
