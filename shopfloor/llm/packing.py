"""Documents packed into training sequences of a fixed length, in as few as possible.

Groups of pieces are packed side by side, each by best-fit decreasing: the
longest piece first, always into the fullest sequence that still has room.
Dual feasible functions give the number of sequences that a set of pieces needs
at least.  A group that uses no more is certified; it passes on only its
emptiest sequence.  The others pass on all sequences with room left.  What is
passed on is dealt out anew and packed again, until the whole corpus is at its
bound or nothing is gained.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.llm.storage import materialized

TOKENIZER = "word_bpe_49k.json"
END = 0
#: Tokens of a sequence.
ROOM = 2048
#: Pieces that a task packs together, about.
GROUP = 100_000
#: Rounding functions tried for the bound; more of them rarely raise it.
FUNCTIONS = 20

#: Blanks and line ends, where no token of the tokenizer reaches across.
_WORD = re.compile(r"[^ \t\n\r]+")
#: Words whose ids a process remembers (about 300 MB), and their characters at most.
REMEMBERED, WORD = 1_500_000, 64


class WordIds:
    """Encodes texts with a tokenizer that drops white space, each distinct word once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """The text's ids as little-endian 32-bit integers."""
        words = _WORD.findall(text)
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new and len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(dict.fromkeys(words))
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        ids = b"".join(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > WORD:
                del self.known[word]
        return np.frombuffer(ids, "<u4")


@cache
def load_words(path: str) -> WordIds:
    """The encoder of a tokenizer file; each process has one."""
    return WordIds(path)


def encoded_pieces(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id", text: str = "text", room: int = ROOM, end: int = END) -> DataFrame:
    """The documents' ids, each followed by the id ``end``, cut only where they exceed ``room``.

    Per piece: ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids_crc32``.  Null texts count as empty.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_words(tokenizer)
        for batch in batches:
            rows = []
            for at, body in enumerate(batch.column("text")):
                ids = np.append(encoder.encode(body.as_py() or ""), np.uint32(end)).astype("<u4")
                rows += [(at, start // room, start, len(ids[start : start + room]), zlib.crc32(ids[start : start + room])) for start in range(0, len(ids), room)]
            at, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(at)), pa.array(piece.astype(np.int32)), *map(pa.array, (start, length, crc))], names=names)

    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(encode, f"doc_id {docs.schema[id_col].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long")


def least_sequences(counts: np.ndarray) -> int:
    """How many sequences any packing needs for ``counts[n]`` pieces of each length n; the last n is the room.

    A dual feasible function changes lengths so that pieces which fit together
    still do.  The changed lengths thus never need more sequences than the true
    ones, but may show better that these can't share one.
    """
    room = len(counts) - 1
    length = np.arange(room + 1)
    counts = counts.astype(np.int64)
    number, total = np.append(np.cumsum(counts), 0), np.append(np.cumsum(counts * length), 0)
    # Pieces that leave less than e take all the room, and those shorter than e none.
    e = np.arange(1, room // 2 + 1)
    whole = number[room] - number[room - e]
    best = int(np.max(whole - (total[e - 1] - total[room - e]) // room, initial=-(-int(total[room]) // room)))
    for k in range(1, FUNCTIONS + 1):  # lengths rounded to multiples of room / k, unless they are of room / (k + 1)
        parts = (k + 1) * length
        changed = np.where(parts % room == 0, k * length, parts // room * room)
        best = max(best, -(-int(counts @ changed) // (room * k)))
    return best


def best_fit(lengths: list[int], room: int = ROOM) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, taken in the given order."""
    waiting: list[list[int]] = [[] for _ in range(room + 1)]  # sequences by the room they have left
    left = 0  # the bit r says that some sequence has room r
    used = 0
    places = np.empty((len(lengths), 2), np.int64)
    for i, length in enumerate(lengths):
        fitting = left >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = waiting[space].pop()
            if not waiting[space]:
                left ^= 1 << space
        else:
            space, sequence = room, used
            used += 1
        places[i] = sequence, room - space
        if space > length:
            waiting[space - length].append(sequence)
            left |= 1 << (space - length)
    return places[:, 0], places[:, 1]


def _packed(pieces: DataFrame, room: int, turn: int, groups: int) -> DataFrame:
    """``pieces`` with ``sequence_id``, ``offset``, and ``open`` where their sequence is passed on."""

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("row", "ascending")])
        lengths = table["length"].to_numpy()
        sequence, offset = best_fit(lengths.tolist(), room)
        free = room - np.bincount(sequence, lengths).astype(np.int64)
        if len(free) > least_sequences(np.bincount(lengths, minlength=room + 1)):
            passed = free > 0
        else:
            passed = (free > 0) & (np.arange(len(free)) == np.argmax(free))
        first = (turn << 58) + (table["packed_in"][0].as_py() << 28)
        added = {"sequence_id": first + sequence, "offset": offset, "open": passed[sequence]}
        table = table.drop_columns(["packed_in"])
        for name, values in added.items():
            table = table.append_column(name, pa.array(values))
        return table

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("packed_in", F.pmod(F.xxhash64("row", F.lit(turn)), F.lit(groups)))
    return materialized(dealt.groupBy("packed_in").applyInArrow(pack, f"{schema}, sequence_id long, offset long, open boolean"))


def pack(pieces: DataFrame, room: int = ROOM, group: int = GROUP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of at most ``room``.

    ``length`` is between 1 and ``room``; other columns stay as they are.  Every
    row gets one place, repeated rows too, and sequences have no gaps.  Rows are
    dealt to groups by number, so no id can overfill one.
    """
    pieces = materialized(pieces.withColumn("row", F.monotonically_increasing_id()))
    counts = np.zeros(room + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # a row for each length at most
        counts[length] = n
    least, rows = least_sequences(counts), int(counts.sum())
    done, turn = [], 0
    packed = _packed(pieces, room, turn, max(1, -(-rows // group)))
    used = packed.select("sequence_id").distinct().count()
    while used > least:
        passed = packed.where("open")
        rows, sequences = passed.agg(F.count(F.lit(1)), F.count_distinct("sequence_id")).first()
        if turn and sequences < 2:
            break
        turn += 1
        again = _packed(passed.select(pieces.columns), room, turn, max(1, -(-rows // group)))
        fewer = sequences - again.select("sequence_id").distinct().count()
        if fewer <= 0:
            break
        done.append(packed.where("not open"))
        packed, used = again, used - fewer
    for rest in done:
        packed = packed.unionByName(rest)
    return packed.drop("row", "open")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return pack(encoded_pieces(spark.read.parquet(f"{folder}/documents.parquet")))
