"""Arrow-batched functions over document texts, and keys of document rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopfloor.llm.storage import bounded


def map_texts(docs: DataFrame, text: str, result: str, compute: Callable[[bytes], Sequence]) -> DataFrame:
    """Replace the column ``text`` by what ``compute`` returns for its UTF-8 bytes.

    ``result`` declares the returned values as DDL.  Null texts count as empty.
    The other columns of ``docs`` stay; their names must not occur in ``result``.
    """
    keep = [f for f in docs.schema if f.name != text]
    added = StructType.fromDDL(result)
    arrow = list(to_arrow_schema(added))
    schema = StructType([*keep, *added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text).cast(pa.binary()).to_pylist()
            rows = [compute(t or b"") for t in texts]
            columns = [batch.column(f.name) for f in keep]
            columns += [pa.array([r[i] for r in rows], f.type) for i, f in enumerate(arrow)]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.select(*[F.col(f"`{f.name}`") for f in keep], F.col(f"`{text}`").cast("string")).mapInArrow(run, schema)


def replace_texts(docs: DataFrame, text: str, change: Callable[[bytes], bytes]) -> DataFrame:
    """``docs`` with the same columns, the column ``text`` changed; null texts stay null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text)
            changed = [None if t is None else change(t) for t in texts.cast(pa.binary()).to_pylist()]
            at = batch.schema.get_field_index(text)
            yield batch.set_column(at, text, pa.array(changed, pa.binary()).cast(texts.type))

    return docs.mapInArrow(run, docs.schema)


def text_key(text: str) -> Column:
    """Together with the document's id it tells rows apart, also where ids are null or repeated."""
    return F.xxhash64(F.col(f"`{text}`"))


def only(docs: DataFrame, keys: DataFrame, id_col: str, text: str, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` that have (or with ``left_anti`` lack) their id and
    ``text_key`` in ``keys``, a materialized table of ``doc_id`` and ``text_key``.

    A small key table is broadcast, so that texts aren't shuffled.
    """
    keys = bounded(keys.select("doc_id", "text_key"))
    same = docs[f"`{id_col}`"].eqNullSafe(keys["doc_id"]) & (F.xxhash64(docs[f"`{text}`"]) == keys["text_key"])
    return docs.join(keys, same, how)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once for the row, however often
    functions over arrays refer to it."""
    return F.transform(F.array(value), use)[0]
