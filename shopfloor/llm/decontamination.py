"""Removal of benchmark passages from training documents.

The benchmark's words form a generalised suffix automaton.  Reading a document
word by word, it gives the longest passage ending at each word that also stands
in some benchmark item.  A passage counts as leaked when it reaches the length
limit or covers a whole, shorter item.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.storage import materialized
from shopfloor.llm.texts import map_texts, replace_texts

WINDOW = 10
#: Words of benchmark text in one automaton (up to about 150 MB in each Python
#: worker); larger benchmarks are taken in several passes.
AUTOMATON_WORDS = 200_000

#: Stands for a removed passage.  It counts as a word, so what is left doesn't join to another leak.
CUT = " … ".encode()

#: Bytes of words as they are, A-Z in lower case, all else blank.
_FOLD = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).lower()
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


@dataclass
class Automaton:
    """A suffix automaton of several word sequences; state 0 is the start."""

    window: int = WINDOW
    step: list[dict] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    #: By state: the items that hold the window of ``window`` words ending there.
    items: dict[int, set] = field(default_factory=dict)
    #: By state: short items that are its text as a whole, as (words, item).
    whole: dict[int, set] = field(default_factory=dict)
    #: By state: the state among itself and its links that stands for the last ``window`` words.
    last_window: list[int] = field(default_factory=list)
    #: By state: the nearest state among itself and its links that has an entry in ``whole``, or -1.
    last_whole: list[int] = field(default_factory=list)

    def add(self, words: list[bytes]) -> None:
        last = 0
        for word in words:
            last = self._extend(last, word)

    def _state(self, length: int, link: int, step: dict) -> int:
        self.length.append(length)
        self.link.append(link)
        self.step.append(step)
        return len(self.link) - 1

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.step[last]:  # an earlier item has this text too
            return self._split(last, word)
        new, at = self._state(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word)
        return new

    def _split(self, at: int, word: bytes) -> int:
        """The state after ``word`` from ``at`` whose longest text is one word longer than that of ``at``."""
        after = self.step[at][word]
        if self.length[after] == self.length[at] + 1:
            return after
        copy = self._state(self.length[at] + 1, self.link[after], dict(self.step[after]))
        self.link[after] = copy
        while at >= 0 and self.step[at].get(word) == after:
            self.step[at][word] = copy
            at = self.link[at]
        return copy

    def finish(self, items: list[tuple[str, list[bytes]]]) -> None:
        """Note which items each window belongs to, once all are added."""
        self.last_window = [-1] * len(self.link)
        self.last_whole = [-1] * len(self.link)
        order = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for state in order:
            up = self.link[state]
            if self.length[state] >= self.window:
                self.last_window[state] = state if self.length[up] < self.window else self.last_window[up]
        for item, words in items:
            state = 0
            for i, word in enumerate(words, 1):
                state = self.step[state][word]
                if i >= self.window:
                    self.items.setdefault(self.last_window[state], set()).add(item)
            if 0 < len(words) < self.window:
                while self.length[self.link[state]] >= len(words):
                    state = self.link[state]
                self.whole.setdefault(state, set()).add((len(words), item))
        for state in order:
            self.last_whole[state] = state if state in self.whole else self.last_whole[self.link[state]]

    def leaks(self, words: list[bytes]) -> tuple[list[list[int]], set]:
        """Leaked spans of ``words`` as [first, end], in order and apart, and the items they come from."""
        step, link, length = self.step, self.link, self.length
        spans: list[list[int]] = []
        found: set = set()
        state = size = 0
        for end, word in enumerate(words, 1):
            after = step[state].get(word)
            while after is None and state:
                state = link[state]
                size = length[state]
                after = step[state].get(word)
            if after is None:
                continue
            state, size = after, size + 1
            leaked = 0
            if size >= self.window:
                leaked = self.window
                found |= self.items[self.last_window[state]]
            short = self.last_whole[state]
            while short > 0:
                for count, item in self.whole[short]:
                    if count <= size:
                        leaked = max(leaked, count)
                        found.add(item)
                short = self.last_whole[link[short]] if link[short] > 0 else -1
            if leaked:
                first = end - leaked
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append([first, end])
        return spans, found


def build_automaton(items: list[tuple[str, list[bytes]]], window: int = WINDOW) -> Automaton:
    automaton = Automaton(window)
    for _, words in items:
        automaton.add(words)
    automaton.finish(items)
    return automaton


def automata(benchmark: DataFrame, window: int = WINDOW, id_col: str = "item_id", text: str = "text"):
    """Broadcast automata that together hold the whole ``benchmark``, one at a time.

    Items are dealt to automata by hash, about ``AUTOMATON_WORDS`` words each.
    Items without words are left out; those without id have the id "".
    """
    items = benchmark.select(F.coalesce(F.col(f"`{id_col}`").cast("string"), F.lit("")).alias("item"), F.col(f"`{text}`").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // (6 * AUTOMATON_WORDS) + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).distinct().collect()
        found = [(r["item"], words) for r in sorted(rows, key=str) if (words := words_of((r["text"] or "").encode()))]
        yield benchmark.sparkSession.sparkContext.broadcast(build_automaton(found, window))


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``spans`` (first word and end of each leak) and the leaked ``items``."""
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    found = None
    for automaton in automata(benchmark, window):

        def leaks(t: bytes, automaton=automaton) -> tuple:
            words = words_of(t)
            spans, items = automaton.value.leaks(words)
            return len(words), spans, sorted(items)

        result = "n_words long, spans array<array<int>>, items array<string>"
        if found is None:
            found = map_texts(rows.withColumn("body", F.col("text")), "body", result, leaks)
        else:  # a further part of a large benchmark
            before = materialized(found).withColumnsRenamed({"spans": "spans_before", "items": "items_before"})
            found = map_texts(before.drop("n_words").withColumn("body", F.col("text")), "body", result, leaks)
            found = found.withColumn("spans", F.concat("spans_before", "spans"))
            found = found.withColumn("items", F.array_union("items_before", "items")).drop("spans_before", "items_before")
    return found.drop("text")


def without(text: bytes, spans: list[list[int]]) -> bytes:
    """``text`` with ``CUT`` in place of the words in ``spans``, which may overlap."""
    apart: list[list[int]] = []
    for first, end in sorted(spans):
        if apart and first <= apart[-1][1]:
            apart[-1][1] = max(end, apart[-1][1])
        else:
            apart.append([first, end])
    if not apart:
        return text
    places = [m.span() for m in _WORD.finditer(text)]
    starts = [0, *[places[end - 1][1] for _, end in apart]]
    ends = [*[places[first][0] for first, _ in apart], len(text)]
    return CUT.join(text[a:b] for a, b in zip(starts, ends, strict=True))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text: str = "text") -> DataFrame:
    """``docs`` with the same rows and columns, ``CUT`` in the texts where leaked passages were.

    All automata read the whole text; only the last one's pass cuts it, since a
    cut would break passages that overlap it.
    """
    *earlier, last = automata(benchmark, window)
    if not earlier:
        return replace_texts(docs, text, lambda t: without(t, last.value.leaks(words_of(t))[0]))
    spans = "spans"
    while spans in map(str.lower, docs.columns):
        spans += "_"
    marked = docs.withColumn(spans, F.expr("cast(array() as array<array<int>>)"))

    def found(batch: pa.RecordBatch, automaton) -> tuple[list, list]:
        texts = batch.column(text).cast(pa.binary()).to_pylist()
        before = batch.column(spans).to_pylist()
        return texts, [b + automaton.value.leaks(words_of(t or b""))[0] for t, b in zip(texts, before, strict=True)]

    for automaton in earlier:

        def mark(batches: Iterator[pa.RecordBatch], automaton=automaton) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.schema.get_field_index(spans)
                yield batch.set_column(at, spans, pa.array(found(batch, automaton)[1], batch.column(spans).type))

        marked = marked.mapInArrow(mark, marked.schema)
    columns = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = [None if t is None else without(t, s) for t, s in zip(*found(batch, last), strict=True)]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, text, pa.array(left, pa.binary()).cast(batch.column(text).type)).select(columns)

    return marked.mapInArrow(cut, docs.schema)


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the number of its words in benchmark passages and the items they come from."""
    read = spark.read.parquet
    found = find_leaks(read(f"{folder}/documents.parquet"), read(f"{folder}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        _covered(F.col("spans")).alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def _covered(spans: F.Column) -> F.Column:
    """Words in at least one of the ``spans``."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))

    def step(so_far: F.Column, span: F.Column) -> F.Column:
        new = F.greatest(F.lit(0), span[1] - F.greatest(span[0], so_far["end"]))
        return F.struct((so_far["n"] + new).alias("n"), F.greatest(so_far["end"], span[1]).alias("end"))

    return F.aggregate(F.array_sort(spans), start, step, lambda a: a["n"])
