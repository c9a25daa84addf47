"""A token-id file format with random access to any token.

The ids of all documents, in ascending document order, form one long sequence that is
stored in blocks. A block keeps its ids as directly addressable codes: every id is split
into bytes, lowest first; level k holds byte k of the ids that need it, one bit per entry
says whether the id goes on in the next level, and a directory of running bit counts
turns a position in one level into the position in the next. One id is read by touching
one byte, one bit and one count per level; nothing else of the block is decoded.

Blocks are rows of a Parquet table (``part``, ``part_start``, ``doc_ids``, ``doc_ends``,
``n_tokens``, ``levels``), so they can be written to and read from any file system.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.llm.tokens import ID_TYPE, vocabulary_path, word_tokenizer

#: Ids after which a block ends; a longer document makes a longer block.
BLOCK_TOKENS = 1 << 20
#: Entries per count in a level's directory.
RANK_STEP = 512
#: Texts per call of the tokenizer.
TEXTS_PER_CALL = 256

_BLOCK_SCHEMA = ("part int, part_start long, doc_ids array<long>, doc_ends array<long>, n_tokens long, "
                 "levels array<struct<codes: binary, more: binary, counts: binary>>")
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


def encode_levels(ids: np.ndarray) -> list[dict]:
    """``ids`` as levels of bytes with continuation bits and their running counts."""
    levels, rest = [], ids.astype(np.uint32)
    while True:
        codes, rest = (rest & 255).astype(np.uint8), rest >> 8
        more = rest > 0
        counts = np.zeros(len(more) // RANK_STEP + 1, np.uint32)
        full = more[:(len(counts) - 1) * RANK_STEP].reshape(-1, RANK_STEP)
        counts[1:] = np.cumsum(full.sum(axis=1, dtype=np.uint32))
        levels.append({"codes": codes.tobytes(), "more": np.packbits(more).tobytes(), "counts": counts.tobytes()})
        if not more.any():
            return levels
        rest = rest[more]


def decode_levels(levels: list[dict]) -> np.ndarray:
    """All ids of a block."""
    ids = np.zeros(0, np.uint32)
    for level in reversed(levels):
        codes = np.frombuffer(level["codes"], np.uint8).astype(np.uint32)
        more = np.unpackbits(np.frombuffer(level["more"], np.uint8), count=len(codes)).astype(bool)
        codes[more] |= ids << 8
        ids = codes
    return ids


def token_at(levels: list[dict], position: int) -> int:
    """The id at ``position`` of a block, without decoding the others."""
    token = 0
    for k, level in enumerate(levels):
        token |= level["codes"][position] << (8 * k)
        if not level["more"][position >> 3] >> (7 - (position & 7)) & 1:
            break
        step = position // RANK_STEP
        first = step * RANK_STEP
        before = int(np.frombuffer(level["counts"], np.uint32, 1, 4 * step)[0])
        bits = np.unpackbits(np.frombuffer(level["more"], np.uint8, (position - first + 7) // 8, first // 8),
                             count=position - first)
        position = before + int(bits.sum())
    return token


def write_tokens(docs: DataFrame, path: str, end_id: int, vocabulary: str | None = None) -> None:
    """Tokenize the whole ``text`` of every row and write the ids in ascending ``doc_id`` order.

    ``end_id`` is appended to each document. Null and empty texts are just that id; rows
    with a null ``doc_id`` come first; rows with equal ``doc_id`` follow each other in any order.
    """
    vocabulary = vocabulary or vocabulary_path()

    def blocks(batches):
        tokenizer, end = word_tokenizer(vocabulary), np.array([end_id], ID_TYPE).tobytes()
        part, start, size, doc_ids, found = TaskContext.get().partitionId(), 0, 0, [], []

        def block():
            ends = np.cumsum([len(ids) // 4 for ids in found])
            row = {"part": part, "part_start": start, "doc_ids": doc_ids, "doc_ends": ends.tolist(),
                   "n_tokens": int(ends[-1]), "levels": encode_levels(np.frombuffer(b"".join(found), ID_TYPE))}
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_ARROW)

        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_PER_CALL):
                some = batch.slice(i, TEXTS_PER_CALL)
                for doc_id, ids in zip(some.column(0).to_pylist(), tokenizer.encode(some.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    found.append(ids + end)
                    size += len(ids) // 4 + 1
                    if size >= BLOCK_TOKENS:
                        yield block()
                        start, size, doc_ids, found = start + size, 0, [], []
        if found:
            yield block()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, _BLOCK_SCHEMA).write.parquet(path)


_BLOCK_ARROW = pa.schema([
    ("part", pa.int32()), ("part_start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_ends", pa.list_(pa.int64())), ("n_tokens", pa.int64()),
    ("levels", pa.list_(pa.struct([("codes", pa.binary()), ("more", pa.binary()), ("counts", pa.binary())]))),
])


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks with ``start``, the number of ids before each in the whole sequence."""
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    # One row per written partition; only these few are summed in a single task.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    return blocks.join(parts, "part").withColumn("start", F.col("before") + F.col("part_start")).drop("before")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: place and length in the whole sequence, checksum of its ids."""

    def documents(batches):
        for batch in batches:
            for block in batch.to_pylist():
                ids = decode_levels(block["levels"]).astype(ID_TYPE)
                ends = np.array(block["doc_ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(block["doc_ids"], pa.int64()), pa.array(block["start"] + starts),
                    pa.array(ends - starts),
                    pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64()),
                ], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_blocks(spark, path).select("start", "doc_ids", "doc_ends", "levels").mapInArrow(documents, _DOCUMENT_SCHEMA)


def read_tokens(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """The ids at single ``position`` values of the whole sequence, as (position, token).

    Meant for sparse look-ups: each position travels with its block. Null positions and
    those outside the sequence have no row; repeated ones are answered once each.
    """
    def cell(column: str):
        return F.floor(F.col(column) / BLOCK_TOKENS)

    blocks = read_blocks(spark, path).withColumn("end", F.col("start") + F.col("n_tokens") - 1)
    blocks = blocks.select("start", "end", "levels", F.explode(F.sequence(cell("start"), cell("end"))).alias("cell"))
    wanted = positions.select(F.col("position").cast("long")).withColumn("cell", cell("position"))
    found = wanted.join(blocks, "cell").where(F.col("position").between(F.col("start"), F.col("end")))

    def tokens(batches):
        for batch in batches:
            rows = batch.to_pylist()
            yield pa.RecordBatch.from_arrays([
                pa.array([r["position"] for r in rows], pa.int64()),
                pa.array([token_at(r["levels"], r["position"] - r["start"]) for r in rows], pa.int64()),
            ], names=["position", "token"])

    return found.select("position", "start", "levels").mapInArrow(tokens, "position long, token long")
