"""Secrets in documents, found through a trigram index.

Each rule is a regular expression.  From it follow trigrams that every match
must hold; documents whose postings can't satisfy them are not searched with
that rule.  Rules without such trigrams search every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.storage import bounded, materialized
from shopfloor.llm.texts import once


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("github", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)
BASE_KINDS = ("assign", "access", "hex")

SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"

#: Matches that are gathered, or cut out, together.
BLOCK = 200

#: Texts that a part of a pattern may stand for, at most; beyond, its trigrams aren't used.
_MOST_TEXTS = 64


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; every match of ``pattern`` holds one trigram of each set.

    An empty list says that no trigram is certain.
    """
    needed: list[frozenset[str]] = []

    def close(texts: set[str]) -> None:
        shortest = min(map(len, texts))
        needed.extend(frozenset(t[i : i + 3] for t in texts) for i in range(shortest - 2))

    def read(parts) -> None:
        texts = {""}
        for part in parts:
            more = _texts(part)
            if more and len(texts) * len(more) <= _MOST_TEXTS:
                texts = {a + b for a in texts for b in more}
                continue
            close(texts)
            texts = {""}
            name, value = str(part[0]), part[1]
            if name == "SUBPATTERN":
                read(value[-1])
            elif name == "MAX_REPEAT" and value[0] > 0:
                read(value[-1])
        close(texts)

    read(re._parser.parse(pattern))
    return [q for q in dict.fromkeys(needed) if all(t.isascii() for t in q)]


def _texts(part) -> set[str] | None:
    """All lower-case texts that a part of a parsed pattern matches, if they are few and certain."""
    name, value = str(part[0]), part[1]
    if name == "LITERAL":
        return {chr(value).lower()}
    if name == "IN" and all(str(x[0]) == "LITERAL" for x in value):
        return {chr(x[1]).lower() for x in value}
    if name == "SUBPATTERN":
        return _sequence(value[-1])
    if name == "BRANCH":
        branches = [_sequence(b) for b in value[1]]
        return set().union(*branches) if all(branches) else None
    if name == "MAX_REPEAT" and value[:2] == (0, 1):
        once = _sequence(value[2])
        return once and once | {""}
    return None


def _sequence(parts) -> set[str] | None:
    texts = {""}
    for part in parts:
        more = _texts(part)
        if not more or len(texts) * len(more) > _MOST_TEXTS:
            return None
        texts = {a + b for a in texts for b in more}
    return texts


def trigram_index(docs: DataFrame, trigrams: list[str], id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Postings ``trigram``, ``doc_id`` of the given lower-case trigrams, which any case of the text matches."""
    low = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.lower(F.col(f"`{text}`")).alias("low"))
    held = F.array_compact(F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams]))
    return low.select("doc_id", F.explode(held).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Per ``doc_id`` the ``kinds`` whose trigram query its postings satisfy."""
    met = {
        kind: [F.max(F.col("trigram").isin(sorted(one_of))) for one_of in query]  # a posting list for each set
        for kind, query in queries.items()
    }
    both = [F.when(_all(sets), F.lit(kind)) for kind, sets in met.items()]
    return index.groupBy("doc_id").agg(F.array_compact(F.array(*both)).alias("kinds")).where(F.size("kinds") > 0)


def _all(conditions: list[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def scan(size: Column, start: Column, none: Column, step: Callable[[Column, Column], Column]) -> Column:
    """What ``step(end, at)`` gives for ``at`` from 0 to ``size`` - 1, at least 1, as the list ``found``, with the last ``end``.

    A step returns a struct of the next ``end`` and ``item``, which is left out if
    null.  ``none`` is the empty list.  Growing a list copies it, so it grows in
    blocks, and the time stays in proportion to its length.
    """

    def grow(so_far: Column, at: Column) -> Column:
        def add(found: Column) -> Column:
            longer = F.when(found["item"].isNull(), so_far["found"]).otherwise(F.array_append(so_far["found"], found["item"]))
            return F.struct(found["end"].alias("end"), longer.alias("found"))

        return once(step(so_far["end"], at), add)

    def block(so_far: Column, number: Column) -> Column:
        places = F.sequence(number * BLOCK, F.least(number * BLOCK + BLOCK, size) - 1)
        part = F.aggregate(places, F.struct(so_far["end"].alias("end"), none.alias("found")), grow)
        return once(part, lambda p: F.struct(p["end"].alias("end"), F.array_append(so_far["blocks"], p["found"]).alias("blocks")))

    first = F.struct(start.alias("end"), F.slice(F.array(none), 1, 0).alias("blocks"))
    blocks = F.sequence(F.lit(0), F.floor((size - 1) / BLOCK).cast("int"))
    return F.aggregate(blocks, first, block, lambda all_: F.struct(all_["end"].alias("end"), F.flatten(all_["blocks"]).alias("found")))


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches in ``text`` as structs ``start``, ``order``, ``end``, ``kind``, in code points."""
    pattern = F.lit(rule.pattern)
    none = F.expr(f"cast(array() as {SPANS})")
    parts = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("checked"),
        F.split(text, rule.pattern, -1).alias("between"),
    )

    def spans(parts: Column) -> Column:
        def step(end: Column, at: Column) -> Column:
            start = end + F.char_length(F.get(parts["between"], at))
            end = start + F.char_length(F.get(parts["matches"], at))
            span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
            long_enough = F.char_length(F.get(parts["checked"], at)) >= rule.least
            return F.struct(end.alias("end"), F.when(long_enough, span).alias("item"))

        return scan(F.size(parts["matches"]), F.lit(0), none, step)["found"]

    return F.when(text.rlike(rule.pattern), once(parts, spans)).otherwise(none)


def with_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with the column ``into``: all matches by start, then by the order of ``rules``.

    Matches of one rule don't overlap.  Null texts have none.  Rows that share
    an id, or have none, share their candidate rules; the search itself is
    always in the row's own text.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    queries = {kind: query for kind, query in queries.items() if query}
    trigrams = sorted({t for query in queries.values() for one_of in query for t in one_of})
    found = materialized(candidates(trigram_index(docs, trigrams, id_col, text), queries))
    found = bounded(found.withColumnsRenamed({"doc_id": "_candidate_id", "kinds": "_candidate_kinds"}))
    rows = docs.join(found, docs[f"`{id_col}`"].eqNullSafe(found["_candidate_id"]), "left")
    body = F.coalesce(docs[f"`{text}`"], F.lit(""))
    none = F.expr(f"cast(array() as {SPANS})")
    spans = []
    for order, rule in enumerate(rules):
        own = rule_spans(body, rule, order)
        if rule.kind in queries:
            own = F.when(F.array_contains(found["_candidate_kinds"], rule.kind), own).otherwise(none)
        spans.append(own)
    return rows.withColumn(into, F.array_sort(F.concat(*spans))).drop("_candidate_id", "_candidate_kinds")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def spelled(spans: Column) -> Column:
    """``spans`` as kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, id_col: str = "doc_id", text: str = "text", mark: str = "[removed]") -> DataFrame:
    """``docs`` with the same rows and columns, every secret in the texts replaced by ``mark``."""
    into = "_secrets"
    while into in docs.columns:
        into += "_"
    body, spans = F.col(f"`{text}`"), F.col(into)

    def step(end: Column, at: Column) -> Column:
        s = F.get(spans, at)
        kept = F.struct(end.alias("start"), s["start"].alias("end"))
        return F.struct(F.greatest(end, s["end"]).alias("end"), F.when(s["start"] >= end, kept).alias("item"))

    def cut(found: Column) -> Column:
        """The text between the secrets, joined by marks.  Places are counted from the start of a
        block's own text, as counting from the start of the whole text each time takes too long."""
        kept = F.concat(found["found"], F.array(F.struct(found["end"].alias("start"), F.char_length(body).alias("end"))))

        def block(number: Column) -> Column:
            places = F.slice(kept, number * BLOCK + 1, F.lit(BLOCK))
            first, last = places[0]["start"], F.element_at(places, -1)["end"]
            own = F.struct(F.substr(body, first + 1, last - first).alias("text"), first.alias("first"), places.alias("places"))
            return once(own, lambda b: F.transform(b["places"], lambda p: F.substr(b["text"], p["start"] - b["first"] + 1, p["end"] - p["start"])))

        numbers = F.sequence(F.lit(0), F.floor((F.size(kept) - 1) / BLOCK).cast("int"))
        return F.array_join(F.flatten(F.transform(numbers, block)), mark)

    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    rows = with_secrets(docs, id_col=id_col, text=text, into=into)
    changed = once(scan(F.size(spans), F.lit(0), none, step), cut)
    return rows.withColumn(text, F.when(F.size(spans) > 0, changed).otherwise(body)).drop(into)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of secrets of each base kind and the places of all secrets."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    spans = F.col("secrets")
    base = of_kinds(spans, *BASE_KINDS)
    count = [F.size(of_kinds(spans, kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return with_secrets(docs).select("doc_id", *count, F.sha2(spelled(base), 256).alias("base_sha256"), spelled(spans).alias("spans"))
