"""Byte-level BPE encoding and decoding with the tiktoken library.

The ranks come from a local file; nothing is downloaded.  Long texts are cut
where no match of the split pattern can span, so that the pieces encode to the
same ids as the whole text, in bounded memory.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from shopfloor.llm.texts import map_texts

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
#: Characters of a piece, about.
PIECE = 100_000

#: A place after a character that isn't white space and before a blank or line
#: end: matches of PATTERN hold white space only at their start, or nothing else.
_SAFE = re.compile(r"(?<=[0-9A-Za-z.,])(?=[ \n])")

#: White space as PATTERN knows it, in runs too long for the matcher's stack.
_LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, without special tokens; read once in each process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """``text`` cut at the first safe place after every ``size`` characters."""
    start = 0
    while len(text) - start > size and (cut := _SAFE.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


@cache
def _unsplit(encoding: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same ranks for texts that are a single match of the split pattern."""
    ranks = {token: encoding.encode_single_token(token) for token in encoding.token_byte_values()}
    return tiktoken.Encoding(f"{encoding.name} unsplit", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def encode(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of the whole text as unsigned 32-bit integers."""
    ids, start = [], 0
    for blanks in _LONG_BLANKS.finditer(text) if len(text) >= 10_000 else ():
        # Such a run is one match, except for its last character, which may begin the next one.
        end = blanks.end() - (blanks.end() < len(text))
        ids += [encoding.encode_ordinary(piece) for piece in pieces(text[start : blanks.start()])]
        ids.append(_unsplit(encoding).encode_ordinary(text[blanks.start() : end]))
        start = end
    ids += [encoding.encode_ordinary(piece) for piece in pieces(text[start:])]
    arrays = [np.array(part, "<u4") for part in ids]
    return arrays[0] if len(arrays) == 1 else np.concatenate(arrays)


def decode(encoding: tiktoken.Encoding, ids: np.ndarray) -> bytes:
    """The bytes that ``ids`` stand for, also where they aren't whole characters."""
    return encoding.decode_bytes(ids.tolist())


def encode_documents(
    docs: DataFrame, ranks: str | None = None, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_tokens``, and SHA-256 digests of its ids
    (little-endian, 32 bits) and of the bytes decoded from them.

    ``ranks`` is a rank file that every executor has, by default the one in
    ``$TOKENIZER_DIR``.  Null texts count as empty.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)

    def digest(data: bytes) -> tuple:
        encoding = load_encoding(ranks)
        ids = encode(encoding, data.decode())
        return len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(decode(encoding, ids)).hexdigest()

    rows = docs.select(docs[f"`{id_col}`"].alias("doc_id"), docs[f"`{text}`"].alias("text"))
    return map_texts(rows, "text", "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its ids and of its decoded text."""
    return encode_documents(spark.read.parquet(f"{folder}/documents.parquet"))
