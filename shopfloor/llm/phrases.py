"""Phrases whose words occur together far more often than by chance.

Texts are parsed into chunks that end where their content says so: at the end
of a piece between punctuation, or after a word whose checksum marks it.  Equal
passages thus give equal chunks wherever they stand, and each distinct chunk is
kept once with its frequency.  A chunk begins with the last words of the one
before it, so that every phrase lies inside a chunk; phrases that lie in those
words alone have been counted before.

Counting goes by growing length.  A phrase can only be frequent if all shorter
phrases in it are, so each pass marks the frequent ones in a bit table of fixed
size.  A few rare phrases may share a marked bit; the last pass counts the
phrases themselves, exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopfloor.llm.storage import materialized, stored

#: Phrases have up to this many words, and are frequent from this many occurrences on.
LONGEST, LEAST = 5, 100
#: In pieces of over MARK_FROM words, a chunk ends after each word whose checksum is 0 modulo MARK.
MARK_FROM, MARK = 32, 16
#: Bits of a phrase's hash.  Phrases that share one are counted together, so that none is missed.
KEY = 40
#: Bits of the table that marks frequent phrases of one length (16 MB), and the shift from a hash to its bit.
BITS = 1 << 27
SHIFT = KEY + 1 - BITS.bit_length()
#: Words that a task counts at once.
TOGETHER = 2_000_000

#: Ends of pieces become line ends, tabs blanks, and A-Z lower case.
_PIECES = bytes.maketrans(b".,;:!?\x0b\x0c\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 9 + b" abcdefghijklmnopqrstuvwxyz")


def chunks(text: bytes, longest: int = LONGEST) -> Iterator[tuple[int, bytes]]:
    """The chunks of a text, each with the number of its first words that belong to the one before."""
    for piece in text.translate(_PIECES).split(b"\n"):
        words = piece.split()
        if len(words) <= MARK_FROM:
            if words:
                yield 0, b" ".join(words)
            continue
        start = lead = 0
        for end, word in enumerate(words, 1):
            if end == len(words) or zlib.crc32(word) % MARK == 0:
                yield lead, b" ".join(words[start:end])
                start = max(0, end - longest + 1)
                lead = end - start


def chunk_table(docs: DataFrame, lang: str = "lang", text: str = "text", longest: int = LONGEST) -> DataFrame:
    """The distinct chunks of all texts: ``lang`` (null: ``und``), ``lead``, ``chunk`` and its frequency ``n``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, leads, found = [], [], []
            for lang, body in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), strict=True):
                for lead, chunk in chunks(body or b"", longest):
                    langs.append(lang)
                    leads.append(lead)
                    found.append(chunk)
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(leads, pa.int32()), pa.array(found, pa.binary()).cast(pa.string())], names=["lang", "lead", "chunk"])

    rows = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(parse, "lang string, lead int, chunk string").groupBy("lang", "lead", "chunk").agg(F.count(F.lit(1)).alias("n"))


class Words:
    """The words of many chunks in a row.  A window ends at each word; its place says where."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        lists = pc.split_pattern(table["chunk"].combine_chunks(), " ")
        words = lists.flatten().dictionary_encode()
        sizes = np.diff(lists.offsets.to_numpy())
        langs = table["lang"].combine_chunks().dictionary_encode()
        self.words, self.langs = words.dictionary.to_pylist(), langs.dictionary.to_pylist()
        self.word = words.indices.to_numpy().astype(np.int64)
        self.lang = np.repeat(langs.indices.to_numpy().astype(np.int64), sizes)
        self.n = np.repeat(table["n"].to_numpy(), sizes)
        self.place = np.arange(len(self.word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self.new = self.place >= np.repeat(table["lead"].to_numpy(), sizes)

    def hashes(self, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each number of words, hashes of the windows, and whether there is such a window at all."""
        words = np.array([xxh64_intdigest(w) for w in self.words], np.uint64)[self.word]
        found = np.array([xxh64_intdigest(x, seed=1) for x in self.langs], np.uint64)[self.lang]
        for size in range(1, longest + 1):
            if size > 1:
                found = np.concatenate([found[:1], found[:-1]])
            found = (found ^ found >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + words
            yield found >> np.uint64(64 - KEY), self.place >= size - 1


def _in_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The chunks of many batches at once, so that more of their phrases are added up before they travel."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.column("chunk").nbytes // 6
        if size >= TOGETHER:
            yield Words(pa.Table.from_batches(waiting))
            waiting, size = [], 0
    if size or any(batch.num_rows for batch in waiting):
        yield Words(pa.Table.from_batches(waiting))


def _possible(words: Words, marks: list[np.ndarray], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each number of words, the hashes of its windows and which of them may be frequent phrases:
    those whose shorter windows may be, and whose own bit is set if their length has a table."""
    possible = np.ones(len(words.word), bool)
    for size, (found, whole) in enumerate(words.hashes(longest), 1):
        if size > 1:
            possible = possible & np.concatenate([[False], possible[:-1]]) & whole
        if size <= len(marks):
            slot = found >> np.uint64(SHIFT)
            possible = possible & (marks[size - 1][slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        yield found, possible


def frequent_marks(chunks: DataFrame, marks: list[np.ndarray], least: int = LEAST) -> np.ndarray:
    """A bit table of the frequent phrases that are one word longer than those of the last of ``marks``."""
    size, shared = len(marks) + 1, chunks.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _in_tables(batches):
            *_, (hashes, possible) = _possible(words, shared.value, size)
            keys, at = np.unique(hashes[possible & words.new], return_inverse=True)
            sums = np.bincount(at, words.n[possible & words.new], len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sums)], names=["hash", "n"])

    slot = F.shiftrightunsigned("hash", SHIFT)
    found = chunks.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    # Bitmaps number their bits from 1; the table has BITS / 32768 of them at most.
    bitmaps = found.groupBy(F.bitmap_bucket_number(slot + 1).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot + 1)).alias("bits"))
    table = np.zeros(BITS // 8, np.uint8)
    for bucket, bits in bitmaps.collect():
        table[(bucket - 1) * 4096 : bucket * 4096] = np.frombuffer(bits, np.uint8)
    return table


def frequent_phrases(chunks: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang``, ``phrase``, its number of ``words`` and its occurrences ``a``, for all with at least ``least``."""
    marks: list[np.ndarray] = []
    for _ in range(min(2, longest)):  # frequent pairs leave few longer phrases
        marks.append(frequent_marks(chunks, marks, least))
    shared = chunks.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _in_tables(batches):
            group = words.lang  # numbers the distinct phrases that end at each word
            for size, (_, possible) in enumerate(_possible(words, shared.value, longest), 1):
                before = group if size == 1 else np.concatenate([group[:1], group[:-1]])
                ends = np.flatnonzero(possible)
                _, first, at = np.unique(before[ends] * len(words.words) + words.word[ends], return_index=True, return_inverse=True)
                group = np.zeros(len(possible), np.int64)
                group[ends] = at
                sums = np.bincount(at, words.n[ends] * words.new[ends], len(first)).astype(np.int64)
                texts = [" ".join([words.words[w] for w in words.word[end - size + 1 : end + 1]]) for end in ends[first].tolist()]
                langs = [words.langs[x] for x in words.lang[ends[first]].tolist()]
                yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(texts, pa.string()), pa.array([size] * len(texts), pa.int32()), pa.array(sums)], names=["lang", "phrase", "words", "n"])

    counted = chunks.mapInArrow(count, "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("a")).where(F.col("a") >= least)


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", longest: int = LONGEST, least: int = LEAST, covered: int = 100) -> DataFrame:
    """All phrases of 2 to ``longest`` words with ``least`` occurrences or more: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are lower-cased (A-Z) and cut into pieces at ``.,;:!?`` and line ends;
    phrases lie within a piece, and every occurrence counts.  ``n`` is the
    number of words in the language.  Of the cuts of a phrase in two, with ``l``
    and ``r`` occurrences of the parts, the one with the lowest
    ``score = floor(1000 * a * n / (l * r))`` counts, the first one among equals.
    Phrases that stand inside a longer one with at least ``covered`` percent of
    their occurrences are left out.

    Null texts are empty, and a null language is ``und``.  Repeated rows count
    as often as they occur; without frequent phrases the result is empty.
    """
    table = stored(chunk_table(docs, lang, text, longest), "chunks")
    own_words = F.size(F.split("chunk", " ")) - F.col("lead")
    totals = materialized(table.groupBy("lang").agg(F.sum(own_words * F.col("n")).alias("n")))
    found = materialized(frequent_phrases(table, longest, least))
    split = found.where("words > 1").withColumn("word", F.split("phrase", " "))

    def part(start, size) -> F.Column:
        return F.array_join(F.slice("word", start, size), " ")

    cuts = split.select("lang", "phrase", "a", "word", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("word") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("a").alias(name)), ["lang", side])
    wide = {name: F.col(name).cast("decimal(19,0)") for name in ("a", "n", "l", "r")}
    cuts = cuts.join(F.broadcast(totals), "lang").withColumn("above", (wide["a"] * wide["n"]).cast("decimal(34,0)") * 1000)
    cuts = cuts.withColumn("below", wide["l"] * wide["r"]).withColumn("score", F.expr("above div below"))
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = F.explode(F.expr("flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1), i -> array_join(slice(word, i, s), ' '))))"))
    longer = split.where("words > 2").select("lang", "a", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, folder: str, most: int = 2000) -> DataFrame:
    """The ``most`` strongest phrases of each language in the documents."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    found = collocations(spark.read.parquet(f"{folder}/documents.parquet")).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= most).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
