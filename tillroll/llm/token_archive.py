"""Stores the token ids of documents in compressed blocks that decode independently.

An archive is a folder with two Parquet tables.  ``frequencies`` holds the
frequency of every token id, taken from all documents.  ``blocks`` holds runs
of whole documents in ascending ``doc_id`` order, entropy-coded under these
frequencies (see :mod:`tillroll.llm.rans`), with checkpoints and checksums.
Parts and blocks are numbered in the order of the documents.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.rans import Block, Coder, frequency_table
from tillroll.llm.tokens import encode_documents, unpack_ids, with_part_offsets

BLOCK_TOKENS = 1 << 20
"""A block ends with the document that brings it to this many tokens."""

_BLOCK = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("n_tokens", pa.int64()),
    ("lanes", pa.int32()), ("words", pa.binary()), ("states", pa.binary()), ("places", pa.list_(pa.int64())),
    ("checksum", pa.int64()),
])
_BLOCK_SCHEMA = ("part int, block int, before long, doc_ids array<long>, lengths array<long>, "
                 "n_tokens long, lanes int, words binary, states binary, places array<long>, "
                 "checksum long")


def token_counts(tokens: DataFrame) -> np.ndarray:
    """How often each id occurs in all documents; as many numbers as the vocabulary has ids."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for packed in batch.column(0):
                new = np.bincount(unpack_ids(packed.as_py()), minlength=len(total))
                new[:len(total)] += total
                total = new
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "n"])

    rows = (tokens.select("ids").mapInArrow(count, "id long, n long")
            .groupBy("id").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["id"]] = rows["n"]
    return counts


def write_archive(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode all documents and write them to a new archive at ``folder``.

    Needs the columns ``doc_id`` and ``text``; others are ignored.  A null text is
    empty, ``end_id`` follows each document, repeated rows are stored as often as
    they occur, and a null ``doc_id`` comes first.
    """
    spark = documents.sparkSession
    tokens = encode_documents(documents, tokenizer_file, end_id)
    frequencies = frequency_table(token_counts(tokens))
    spark.createDataFrame(
        [(i, int(f)) for i, f in enumerate(frequencies)], "id int, frequency int"
    ).coalesce(1).write.parquet(f"{folder}/frequencies")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, number = Coder(frequencies), TaskContext.get().partitionId(), 0
        doc_ids: list[int | None] = []
        runs: list[np.ndarray] = []
        held = before = 0

        def finish() -> pa.RecordBatch:
            block = coder.encode(np.concatenate(runs))
            row = (part, number, before, doc_ids, [len(r) for r in runs], block.count,
                   block.lanes, block.words, block.states, block.places, block.checksum)
            return pa.RecordBatch.from_arrays(
                [pa.array([v], f.type) for v, f in zip(row, _BLOCK, strict=True)], schema=_BLOCK)

        for batch in batches:
            for doc_id, packed in zip(batch.column(0), batch.column(1), strict=True):
                doc_ids.append(doc_id.as_py())
                runs.append(unpack_ids(packed.as_py()))
                held += len(runs[-1])
                if held >= BLOCK_TOKENS:
                    yield finish()
                    before, number = before + held, number + 1
                    doc_ids, runs, held = [], [], 0
        if runs:
            yield finish()

    (tokens.select("doc_id", "ids").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, _BLOCK_SCHEMA).write.option("compression", "none")
     .parquet(f"{folder}/blocks"))


def read_archive(spark: SparkSession, folder: str, with_ids: bool = False) -> DataFrame:
    """Decode an archive, block by block; one row for each document.

    - ``doc_id``
    - ``start``: the tokens of all documents before it
    - ``n_tokens``: its tokens, with the end id
    - ``ids_crc32``: checksum of its ids as little-endian unsigned 32-bit integers
    - ``ids``: the ids themselves, if ``with_ids``

    Raises an error for a damaged block.
    """
    table = spark.read.parquet(f"{folder}/frequencies").toPandas().sort_values("id")
    frequencies = table["frequency"].to_numpy()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for row in batch.to_pylist():
                ids = coder.decode(Block(row["n_tokens"], row["lanes"], row["words"],
                                         row["states"], row["places"], row["checksum"]))
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                runs = [ids[a:b] for a, b in zip(starts, ends, strict=True)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["start"]),
                           pa.array(row["lengths"], pa.int64()),
                           pa.array([zlib.crc32(r.astype("<u4")) for r in runs], pa.int64())]
                if with_ids:
                    columns.append(pa.array(runs, pa.list_(pa.int64())))
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    schema += ", ids array<long>" if with_ids else ""
    names = [field.split()[0] for field in schema.split(", ")]
    blocks = spark.read.parquet(f"{folder}/blocks")
    placed = with_part_offsets(blocks, "part", "n_tokens", "part_start").withColumn(
        "start", F.col("part_start") + F.col("before"))
    return placed.mapInArrow(decode, schema)
