"""Packing documents into training sequences of a fixed length by best-two-fit.

How documents are combined depends on their lengths alone, and there are at most
``capacity`` different lengths. So Spark counts the pieces of each length over all
documents, the packing is worked out on these counts, each combination with the number of
sequences that use it, and every piece finds its place from its length and its number
among the pieces of that length. No piece has to meet another one in a task.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.tokens import ID_TYPE, vocabulary_path, word_tokenizer
from stationlake.session import new_path

TEXTS_PER_CALL = 256

_PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long")
_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def best_two_fit(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Combinations of lengths, each with how many sequences use it, that take all pieces.

    A sequence is filled greedily with the longest pieces that fit. If a gap is left, its
    shortest piece gives way to the two remaining pieces that fill the widened gap best.
    Every combination is used as long as its pieces last, so the work depends on the
    number of different lengths and not on the number of pieces.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    have = sum(1 << length for length in left)
    mirrored = sum(1 << (capacity - length) for length in left)
    packed = []

    def put(length: int, n: int) -> None:
        nonlocal have, mirrored
        old, new = left.get(length, 0), left.get(length, 0) + n
        left[length] = new
        if (old > 0) != (new > 0):
            have ^= 1 << length
            mirrored ^= 1 << (capacity - length)

    while have:
        used: dict[int, int] = {}
        gap = capacity
        while fitting := have & ((2 << gap) - 1):
            length = fitting.bit_length() - 1
            n = min(left[length], gap // length)
            put(length, -n)
            used[length] = n
            gap -= n * length
        if gap:
            shortest = min(used)
            put(shortest, 1)
            pair = _closest_pair(left, have, mirrored, capacity, gap + shortest, shortest)
            if pair:
                used[shortest] -= 1
                for length in pair:
                    put(length, -1)
                    used[length] = used.get(length, 0) + 1
            else:
                put(shortest, -1)
        used = {length: n for length, n in used.items() if n}
        again = min(left[length] // n for length, n in used.items())
        for length, n in used.items():
            put(length, -n * again)
        packed.append(([length for length, n in used.items() for _ in range(n)], again + 1))
    return packed


def _closest_pair(left, have, mirrored, capacity, room, least) -> tuple[int, int] | None:
    """Two remaining lengths whose sum comes closest to ``room`` and is over ``least``."""
    for total in range(room, least, -1):
        pairs = have & (mirrored >> (capacity - total))
        if total % 2 == 0 and pairs >> (total // 2) & 1 and left[total // 2] < 2:
            pairs ^= 1 << (total // 2)
        if pairs:
            length = pairs.bit_length() - 1
            return length, total - length
    return None


def token_pieces(docs: DataFrame, capacity: int, end_id: int, vocabulary: str | None = None) -> DataFrame:
    """Tokenize whole texts, append ``end_id`` and cut what is longer than ``capacity``.

    One row per piece; ``part`` and ``place`` number the pieces of each length within the
    task that made them. A null or empty text is one piece of the end id alone.
    """
    vocabulary = vocabulary or vocabulary_path()

    def cut(batches):
        tokenizer, end = word_tokenizer(vocabulary), np.array([end_id], ID_TYPE).tobytes()
        part, seen = TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_PER_CALL):
                some, rows = batch.slice(i, TEXTS_PER_CALL), []
                for doc_id, ids in zip(some.column(0).to_pylist(), tokenizer.encode(some.column(1).to_pylist())):
                    ids += end
                    for piece, first in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[first:first + 4 * capacity]
                        length = len(own) // 4
                        rows.append((doc_id, piece, first // 4, length, zlib.crc32(own), part, seen[length]))
                        seen[length] += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), _PIECE_ARROW.types)]
                yield pa.RecordBatch.from_arrays(columns, schema=_PIECE_ARROW)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


_PIECE_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                          ("ids_crc32", pa.int64()), ("part", pa.int32()), ("place", pa.int64())])


def pack_documents(docs: DataFrame, capacity: int = 2048, end_id: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Place every document in as few sequences of at most ``capacity`` tokens as possible.

    One row per piece: doc_id, piece, start (ids of its document before it), length,
    ids_crc32, sequence_id and offset in that sequence. Only documents longer than
    ``capacity`` have several pieces. Repeated rows are packed as often as they occur; an
    empty table gives an empty result.
    """
    spark, path = docs.sparkSession, new_path(docs.sparkSession, "pieces")
    # Written once, so that numbers within tasks hold even if a task runs again later.
    token_pieces(docs, capacity, end_id, vocabulary).write.parquet(path)
    pieces = spark.read.schema(_PIECES).parquet(path)

    parts = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))

    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = _slots(best_two_fit(counts, capacity))

    def place(batches):
        for batch in batches:
            rank = batch["place"].to_numpy() + batch["before"].to_numpy()
            at = np.searchsorted(slots["key"], (batch["length"].to_numpy() << 44) + rank, "right") - 1
            kept = [batch[name] for name in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(rank + slots["shift"][at]), pa.array(slots["offset"][at])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return pieces.join(parts, ["length", "part"]).mapInArrow(place, _PLACED)


def _slots(packed: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """For each length and range of numbers: what to add to a number to get its sequence, and
    the offset there. Sorted by ``key``, the length and the first number of the range."""
    keys, shifts, offsets, next_number, sequence = [], [], [], {}, 0
    for lengths, times in packed:
        offset = 0
        for length in lengths:
            number = next_number.get(length, 0)
            keys.append((length << 44) + number)
            shifts.append(sequence - number)
            offsets.append(offset)
            next_number[length] = number + times
            offset += length
        sequence += times
    order = np.argsort(np.array(keys, np.int64), kind="stable")
    return {k: np.array(v, np.int64)[order] for k, v in (("key", keys), ("shift", shifts), ("offset", offsets))}
