"""Token ids of documents in binary files that can be read document by document.

A file is a row of Zstandard frames, one for each document in ascending order
of id.  Two skippable frames follow: the document ids, and the seek table of
the Zstandard seekable format with a checksum for each frame.  A reader takes
the table from the file's end and decompresses only the documents it wants.
"""

from __future__ import annotations

import json
import os
import re
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from shopfloor.llm.storage import materialized, new_folder, open_file, write_file

TOKENIZER = "byte_bpe_50k.json"
END = 2

#: Frame types and the end mark of the seekable format; ids get a frame type that readers skip.
SEEK_TABLE_FRAME = 0x184D2A5E
SEEKABLE = 0x8F92EAB1
IDS_FRAME = 0x184D2A50
#: The table's descriptor: its entries have checksums.
CHECKSUMS = 0x80

#: White space as the tokenizer's split pattern knows it.
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Words with the blanks before them: no token reaches from a word into blanks.
_PIECE = re.compile(f"[{_BLANK}]*[^{_BLANK}]+|[{_BLANK}]+")
#: Words whose ids a process remembers (about 300 MB), and their characters at most.
REMEMBERED, WORD = 1_500_000, 64


class WordEncoder:
    """Encodes texts with a tokenizer that treats words apart, each distinct word once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses all cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()  # a character for each byte
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian integers of ``width`` bytes."""
        words = _PIECE.findall(text)
        new = [w for w in dict.fromkeys(words) if w not in self.known]
        if new and len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
            new = list(dict.fromkeys(words))
        if new:
            # In their order, new words still stand apart: all but the text's first begin with a blank.
            found = self.tokenizer.encode_batch_fast(["".join(new)], add_special_tokens=False)[0].ids
            ids = np.array(found, f"<u{self.width}")
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) for w in new])) + 1
            data, start = ids.tobytes(), 0
            for word, end in zip(new, (ends * self.width).tolist(), strict=True):
                self.known[word] = data[start:end]
                start = end
        ids = b"".join(map(self.known.__getitem__, words))
        for word in new:
            if len(word) > WORD:
                del self.known[word]
        return ids


@cache
def load_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file; each process has one."""
    return WordEncoder(path)


def seekable(documents: Iterable[tuple], width: int) -> Iterator[bytes]:
    """The parts of a file of ``documents``, pairs of id and token bytes."""
    compressor = zstandard.ZstdCompressor(level=3)
    ids, table = [], bytearray()

    def entry(frame: bytes, size: int, checksum: int) -> bytes:
        table.extend(struct.pack("<III", len(frame), size, checksum & 0xFFFFFFFF))
        return frame

    for name, data in documents:
        ids.append(name)
        yield entry(compressor.compress(data), len(data), xxh64_intdigest(data))
    index = compressor.compress(json.dumps({"width": width, "ids": ids}).encode())
    yield entry(struct.pack("<II", IDS_FRAME, len(index)) + index, 0, xxh64_intdigest(b""))
    footer = struct.pack("<IBI", len(table) // 12, CHECKSUMS, SEEKABLE)
    yield struct.pack("<II", SEEK_TABLE_FRAME, len(table) + len(footer)) + table + footer


class TokenFile:
    """A token file opened for reading; ``ids`` lists its documents."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - 9)
        frames, _, mark = struct.unpack("<IBI", source.read(9))
        if mark != SEEKABLE:
            raise ValueError("not a seekable file")
        source.seek(size - 9 - 12 * frames)
        self.table = np.frombuffer(source.read(12 * frames), "<u4").reshape(-1, 3)
        self.starts = np.concatenate([[0], np.cumsum(self.table[:, 0], dtype=np.int64)])
        source.seek(int(self.starts[-2]) + 8)
        index = json.loads(zstandard.decompress(source.read(int(self.table[-1, 0]) - 8)))
        self.ids, self.type = index["ids"], f"<u{index['width']}"

    def tokens(self, at: int) -> np.ndarray:
        """The token ids of the document at this position; only its frame is read."""
        self.source.seek(int(self.starts[at]))
        data = zstandard.decompress(self.source.read(int(self.table[at, 0])))
        if xxh64_intdigest(data) & 0xFFFFFFFF != self.table[at, 2]:
            raise ValueError(f"damaged document {self.ids[at]}")
        return np.frombuffer(data, self.type)


def write_tokens(
    docs: DataFrame, folder: str, tokenizer: str | None = None, id_col: str = "doc_id", text: str = "text", end: int = END
) -> DataFrame:
    """Encode all texts and write them to files in ascending order of id, each followed by the id ``end``.

    Returns a row for each file: ``part``, which orders them, ``file`` and
    ``tokens``.  Null texts count as empty; rows without id come first, and
    rows with the same id are ordered by text.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    # The bounds come from the ids alone; a range exchange would read all texts for them first.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("id", [i / parts for i in range(1, parts)] or [0.5], 10 * parts + 10_000)).first()[0]
    below = F.filter(F.array(*map(F.lit, cuts or [0])), lambda cut: cut < F.col("id"))
    rows = rows.repartitionById(parts, F.size(below)).sortWithinPartitions("id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, size = load_encoder(tokenizer), TaskContext.get().partitionId(), 0

        def documents() -> Iterator[tuple]:
            nonlocal size
            for batch in batches:
                for name, body in zip(batch.column("id").to_pylist(), batch.column("text"), strict=True):
                    data = encoder.encode(body.as_py()) + end.to_bytes(encoder.width, "little")
                    size += len(data) // encoder.width
                    yield name, data

        file = write_file(folder, f"tokens-{part:05d}.zst", seekable(documents(), encoder.width))
        yield pa.RecordBatch.from_pydict({"part": [part], "file": [file], "tokens": [size]})

    return materialized(rows.mapInArrow(write, "part long, file string, tokens long"))


def read_tokens(files: DataFrame) -> DataFrame:
    """Per document in the files: ``doc_id``, ``start`` (tokens of all documents
    before it), ``n_tokens`` and ``ids_crc32`` over its ids as 32-bit integers."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    starts = files.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    files = files.join(F.broadcast(starts), "part")  # files stay in the partitions that wrote them, and are read side by side

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with open_file(name) as source:
                    file = TokenFile(source)
                    tokens = [(len(ids), zlib.crc32(ids.astype("<u4"))) for ids in map(file.tokens, range(len(file.ids)))]
                sizes = np.array([n for n, _ in tokens], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.ids, pa.int64()), pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array([c for _, c in tokens], pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, then list what the files hold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return read_tokens(write_tokens(docs, new_folder(spark, "tokens")))
