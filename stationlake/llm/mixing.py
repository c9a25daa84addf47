"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Every source queues its documents in a shuffled order that is the same each time, and again
from the start when it has to repeat. A document's virtual finish time is the number of words
its source has sent by then, divided by the source's target. All queues are merged by a global
sort on that time, and the merged queue is cut where the mix has its total size. Neither a
source nor the merged queue is ever in one task: rows are range-sorted over all tasks, and
running sums are put together from the sum of each task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stationlake.session import stored

#: Longer documents queue in parts of so many words, so that one of them can't push a small source off its target.
PART_WORDS = 500
_SPACE = r"\x20\x09-\x0D"


def count_words(text: str) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    marks = F.regexp_replace(text, f"[{_SPACE}]*[^{_SPACE}]+", "x")
    return F.coalesce(F.length(F.regexp_replace(marks, f"[{_SPACE}]+", "")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, share: float, repeats: int) -> DataFrame:
    """(source, source_size, target) from rows of (source, size) and (source, weight).

    The targets share ``share`` times all sizes by weight. None is over ``repeats`` times its source's
    size; what that leaves goes to the others by weight. So there is one level of words per weight, and
    sources that are full below it stay at their limit. A source without a weight gets nothing.
    """
    known = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = (sources.join(known, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
               .withColumn("weight", F.coalesce("weight", F.lit(0.0)))
               .withColumn("limit", F.col("source_size") * repeats)
               .withColumn("full_at", F.when(F.col("weight") > 0, F.col("limit") / F.col("weight"))))
    # These windows hold one row per source.
    every = Window.partitionBy(F.lit(0))
    by_level = every.orderBy(F.col("full_at").asc_nulls_last(), "source")
    earlier, rest = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) * share - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    sources = sources.withColumn("level", F.when(F.col("weight") > 0, left / F.sum("weight").over(rest)))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "source", "level"))).over(every)["level"]
    target = F.when(F.col("weight") > 0, F.least(F.col("limit"), F.coalesce(level * F.col("weight"), "limit")))
    return sources.select("source", "source_size", F.coalesce(target, F.lit(0)).cast("double").alias("target"))


def running_sum(rows: DataFrame, amount: str, order: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``before``, the sum of ``amount`` over earlier rows (by ``order``) of the same group."""
    schema = StructType([*rows.schema, StructField("_part", LongType()), StructField("_sum", LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            sums = np.cumsum(batch[amount].to_numpy()) + total
            total = sums[-1] if len(sums) else total
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], names=schema.names)

    sort = [*group, *order]
    placed = stored(rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
                    .withColumn("_part", F.spark_partition_id().cast("long")).mapInArrow(add, schema), "sums")
    # One row per group and task.
    parts = placed.groupBy(*group, "_part").agg(F.min(F.col("_sum") - F.col(amount)).alias("_first"), F.sum(amount).alias("_all"))
    earlier = Window.partitionBy(*(group or [F.lit(0)])).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(*(F.col(c).alias(f"_in_{c}") for c in group), F.col("_part").alias("_task"),
                         (F.coalesce(F.sum("_all").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = F.col("_part") == F.col("_task")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"_in_{c}"))
    before = F.col("_sum") - F.col(amount) + F.col("_shift")
    return placed.join(parts, same).select(*rows.columns, before.alias("before"))


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.0, repeats: int = 2) -> DataFrame:
    """How many words of each document a mix takes: doc_id, size, source_size, target and taken.

    ``docs`` has doc_id, source and text, ``weights`` one row (source, weight) per source. The mix has
    ``share`` times as many words as all documents, and no document is in it more than ``repeats`` times.
    A source ends within PART_WORDS words of its target, apart from the last document, which may be cut.
    Null texts have size 0; null is a source like any other; repeated rows are mixed each by itself; an
    empty table gives an empty result. The same documents give the same mix, however they are stored.
    """
    turn = F.xxhash64(F.col("doc_id").cast("string"), "text")
    sizes = stored(docs.select("doc_id", "source", count_words("text").alias("size"), turn.alias("turn"),
                               F.monotonically_increasing_id().alias("row")), "sizes")
    targets = stored(source_targets(sizes, weights, share, repeats), "targets")
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    queued = running_sum(sizes, "size", ["turn", "doc_id", "size"], ["source"])
    known = targets.withColumnRenamed("source", "_source")
    queued = queued.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(PART_WORDS).cast("long"))
    rounds = F.sequence(F.lit(0), F.lit(repeats - 1))
    parts = F.flatten(F.transform(rounds, lambda k: F.transform(starts, lambda start: F.struct(
        (k * F.col("source_size") + F.col("before") + start).alias("sent"),
        F.least(F.lit(PART_WORDS), F.col("size") - start).alias("words")))))
    finish = F.when(F.col("target") > 0, (F.col("sent") + F.col("words")) / F.col("target")).otherwise(float("inf"))
    entries = queued.select("row", "doc_id", "source", "size", "source_size", "target", F.inline(parts)).withColumn("finish", finish)
    merged = running_sum(entries, "words", ["finish", "source", "sent", "row"])
    taken = F.greatest(F.lit(0), F.least("words", F.lit(round(budget)) - F.col("before")))
    return merged.groupBy("row", "doc_id", "size", "source_size", "target").agg(F.sum(taken).alias("taken")).drop("row")
