"""Archives, token files and encodings read back, on small rows."""

from __future__ import annotations

import base64
import hashlib
import io
import os
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from shopfloor.llm import bpe, token_files, warc
from shopfloor.llm.storage import new_folder, open_file

TEXTS = [
    "Hello world, it's 12 o'clock.",
    "",
    None,
    " two  blanks\n\n  and lines \t end  ",
    "a\x1cb !\x1c\x1d x \x85y　z  ",
    "<|endoftext|> stays text 漢字 🙂",
    "word " * 60_000 + "end",
    " " * 5000 + "x" * 3000 + "\n" * 999 + "y",
]


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_long_texts_encode_as_a_whole(tokenizers):
    encoding = bpe.load_encoding(f"{tokenizers}/{bpe.RANKS}")
    assert isinstance(encoding, tiktoken.Encoding)
    for text in filter(None, TEXTS):
        ids = encoding.encode_ordinary(text)
        assert bpe.encode(encoding, text).tolist() == ids
        assert [i for piece in bpe.pieces(text, 7) for i in encoding.encode_ordinary(piece)] == ids
        assert bpe.decode(encoding, np.array(ids)) == text.encode()


def test_long_white_space(tokenizers):
    multi = bpe.load_encoding(f"{tokenizers}/byte_bpe_multi_50k.tiktoken")
    for encoding in (bpe.load_encoding(f"{tokenizers}/{bpe.RANKS}"), multi):
        for blanks in (" ", "\n", "\t \r\n", "\u3000 ", "\xa0"):
            run = blanks * (30_000 // len(blanks))
            for text in (run, f"a{run}", f"{run}b", f"a.{run}b c{run}'s{run}", f"{run}\x1c{run}\n!"):
                assert bpe.encode(encoding, text).tolist() == encoding.encode_ordinary(text)
            text = f"start {blanks * 2_000_000}end"
            ids = bpe.encode(encoding, text)
            assert bpe.decode(encoding, ids) == text.encode()
            assert ids[-5:].tolist() == encoding.encode_ordinary(f"start {blanks * 2000}end")[-5:]


def test_encoded_documents(spark, tokenizers):
    encoding = bpe.load_encoding(f"{tokenizers}/{bpe.RANKS}")
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens int")
    for row in bpe.encode_documents(docs).collect():
        text = TEXTS[row["doc_id"]] or ""
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(ids.tobytes()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_token_files(spark, tokenizers):
    tokenizer = Tokenizer.from_file(f"{tokenizers}/{token_files.TOKENIZER}")
    tokenizer.encode_special_tokens = True
    wanted = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for t in TEXTS]
    docs = spark.createDataFrame([(i, t) for i, t in reversed(list(enumerate(TEXTS)))], "doc_id long, text string").repartition(3)
    files = token_files.write_tokens(docs, new_folder(spark, "tokens"))
    start = 0
    for row, ids in zip(sorted(token_files.read_tokens(files).collect()), wanted, strict=True):
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    with open_file(files.first()["file"]) as source:
        file = token_files.TokenFile(source)
        assert file.tokens(len(file.ids) - 1).tolist() == wanted[file.ids[-1]].tolist()
    assert token_files.read_tokens(token_files.write_tokens(docs.limit(0), new_folder(spark, "tokens"))).count() == 0


def test_damaged_tokens_are_noticed(tmp_path):
    path = tmp_path / "tokens"
    path.write_bytes(b"".join(token_files.seekable([(1, b"\x01\x00" * 400), (None, b"\x02\x00")], 2)))
    with open_file(f"file://{path}") as source:
        file = token_files.TokenFile(source)
        assert file.ids == [1, None]
        assert file.tokens(1).tolist() == [2]
        file.table = file.table + np.array([0, 0, 1], "u4")
        with pytest.raises(ValueError, match="damaged"):
            file.tokens(0)


def test_archives(spark):
    pages = [(i, f"http://x.example/{i}", f"<html>{'page ' * 900}{i}</html>") for i in range(300)]
    pages += [(400, None, pages[5][2]), (401, "http://x/ y", pages[5][2]), (402, "u", None), (403, "u", ""), (None, "u", ""), (None, "v", "\r\n\r\né"), (6, "w", pages[6][2])]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    archives = warc.write_archives(frame, new_folder(spark, "warc"))
    found = warc.read_archives(archives).collect()
    assert len(found) == len(pages)
    rows = {(r["page_id"], r["url"]): r for r in found}
    for page_id, url, html in pages:
        row, payload = rows[page_id, url and url.replace(" ", "%20")], (html or "").encode()
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        same = [p for p, _, h in pages if (h or "") == (html or "") and p is not None]
        first = min(same, default=None) if len(same) + (page_id is None) > 1 else None
        assert row["refers_to"] == (None if first == page_id else first)
        assert row["record_type"] == ("response" if row["refers_to"] is None else "revisit")
    with open_file(archives.first()["archive"]) as source:
        assert int.from_bytes(source.read(4), "little") == warc.DICTIONARY_FRAME
    large = warc.write_archives(frame, new_folder(spark, "warc"), least_bytes=10)
    assert {r["record_type"] for r in warc.read_archives(large).collect() if r["payload_bytes"] < 10} == {"response"}
    assert warc.read_archives(warc.write_archives(frame.limit(0), new_folder(spark, "warc"))).count() == 0


def test_archives_of_any_size_have_a_dictionary():
    for count, size in [(1, 0), (2, 50), (15, 10), (3, 200_000), (18, 300_000)]:
        payloads = [(f"<p>{i}</p>" * size)[:size].encode() for i in range(count)]
        records = [warc.warc_record(i, None, p, hashlib.sha1(p).hexdigest(), None, "1970-01-01T00:00:00Z") for i, p in enumerate(payloads)]
        archive = b"".join(warc.compressed(records))
        assert int.from_bytes(archive[:4], "little") == warc.DICTIONARY_FRAME
        assert [block.partition(b"\r\n\r\n")[2] for _, block in warc.read_archive(io.BytesIO(archive))] == payloads
    assert list(warc.compressed([])) == []
