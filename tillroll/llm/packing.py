"""Packs documents into fixed-length token sequences by concatenating and cutting.

All documents form one stream of tokens.  A first pass adds up the tokens of
each partition; prefix sums over these totals give every document its place in
the stream.  A second pass cuts the stream every ``length`` tokens, each task
on its own rows, so a sequence may start in one partition and end in another.
Only the last sequence can fall short.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tokens import encode_documents, unpack_ids, with_part_offsets

PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")


def pack_documents(
    documents: DataFrame, tokenizer_file: str, end_id: int, length: int = 1024,
    with_ids: bool = False,
) -> DataFrame:
    """Cut all documents into pieces that fill sequences of ``length`` tokens without gaps.

    Needs the columns ``doc_id`` and ``text``; others are ignored.  Each document
    is its ids and ``end_id``, so a null or empty text still has one token.
    Repeated rows are packed as often as they occur.  One row for each piece:

    - ``doc_id``, ``doc_tokens``: the document and its number of tokens
    - ``start``, ``length``: which of its tokens the piece holds
    - ``sequence_id``, ``offset``: where the piece lies
    - ``ids_crc32``: checksum of the ids as little-endian unsigned 32-bit integers
    - ``ids``: the ids themselves, if ``with_ids``
    """
    stream = with_part_offsets(
        encode_documents(documents, tokenizer_file, end_id), "part", "n_tokens", "part_start")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns: list[list] = [[] for _ in range(8 if with_ids else 7)]
            for doc_id, packed, place in zip(*(batch.column(i).to_pylist() for i in range(3)),
                                             strict=True):
                ids = unpack_ids(packed).astype("<u4")
                first = length - place % length
                edges = [0, *range(first, len(ids), length), len(ids)]
                for start, end in zip(edges, edges[1:], strict=False):
                    piece = ids[start:end]
                    row = (doc_id, start, end - start, zlib.crc32(piece), len(ids),
                           (place + start) // length, (place + start) % length, piece)
                    for column, value in zip(columns, row, strict=False):
                        column.append(value)
            kinds = [pa.int64()] * 7 + [pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=False)], names)

    schema = PIECE_SCHEMA + (", ids array<long>" if with_ids else "")
    names = [field.split()[0] for field in schema.split(", ")]
    places = stream.select("doc_id", "ids", (F.col("part_start") + F.col("before")).alias("place"))
    return places.mapInArrow(cut, schema)


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Put pieces with their ids together: ``sequence_id`` and ``length`` ids, padded at the end."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    ids = F.flatten(F.transform(ordered, lambda piece: piece["ids"]))
    padding = F.array_repeat(F.lit(pad_id).cast("long"), F.lit(length) - F.size("ids"))
    return (
        pieces.groupBy("sequence_id").agg(ids.alias("ids"))
        .select("sequence_id", F.concat("ids", padding).alias("ids"))
    )
