"""Phrases whose words belong together, from a weighted de Bruijn graph of word sequences.

The graph's nodes are sequences of one word less than the longest phrase; an edge joins two
nodes that overlap and is the longest phrase itself. Only edges are counted in the texts. Every
word starts one edge, or a shorter sequence where its piece of text ends, so the number of times
any shorter phrase occurs is what flows out of its nodes plus these ends. A node whose flow runs
mostly through one edge lies on a path without real branches; the path is compacted, that is, the
shorter phrase gives way to the longer one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.session import stored

#: Words whose edges a task counts at a time, and bytes of a text that it splits at a time.
WORDS_AT_ONCE, BYTES_AT_ONCE = 4_000_000, 1 << 20
EDGES_PER_BATCH = 100_000
#: Parts in which the best phrases of a language are ranked before they meet.
RANKED_PARTS = 64
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _ENDS + b"\t", bytes(range(97, 123)) + b"\n" * len(_ENDS) + b" ")
_EDGES = pa.schema([("lang", pa.string()), ("node", pa.string()), ("next", pa.string()), ("n", pa.int64())])


class _Numbers(dict):
    """Numbers words from 1 on as they are asked for."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _word_numbers(text: bytes, numbers: _Numbers) -> Iterator[np.ndarray]:
    """The words of a text, with 0 after each piece."""
    data, start = text.translate(_PLAIN), 0
    while start < len(data):
        end = data.find(b" ", start + BYTES_AT_ONCE)
        end = len(data) if end < 0 else end
        words = data[start:end].replace(b"\n", b" \n ").split(b" ")
        found = np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))
        yield found[found != numbers[b""]]
        start = end
    yield np.zeros(1, np.int32)


def _counted(lang: str, words: np.ndarray, names: pa.Array, longest: int) -> Iterator[pa.RecordBatch]:
    """Each different sequence of ``longest`` words, or fewer where a piece ends, with its count."""
    padded, inside, columns = np.append(words, np.zeros(longest, np.int32)), words != 0, []
    for k in range(longest):
        following = padded[k:k + len(words)]
        inside = inside & (following != 0)
        columns.append(np.where(inside, following, 0)[words != 0])
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    new = np.ones(len(order), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(order)))
    for i in range(0, len(first), EDGES_PER_BATCH):
        some = first[i:i + EDGES_PER_BATCH]
        found = [names.take(pa.array(c[some], mask=c[some] == 0)) for c in columns]
        node = pc.binary_join_element_wise(*found[:-1], " ", null_handling="skip")
        lang_column = pa.repeat(pa.scalar(lang, pa.string()), len(some))
        yield pa.RecordBatch.from_arrays([lang_column, node, found[-1], pa.array(counts[i:i + EDGES_PER_BATCH], pa.int64())], schema=_EDGES)


def count_edges(docs: DataFrame, longest: int) -> DataFrame:
    """(lang, node, next, n): edges of the graph as each task has counted them; ``next`` is null where a piece ends."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, held, size = _Numbers({b"\n": 0}), {}, 0

        def counted() -> Iterator[pa.RecordBatch]:
            names = pa.array(list(numbers), pa.binary()).cast(pa.string())
            for lang, parts in held.items():
                yield from _counted(lang, np.concatenate(parts), names, longest)

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary())):
                parts = list(_word_numbers(text.as_py(), numbers))
                held.setdefault(lang, []).extend(parts)
                size += sum(map(len, parts))
                if size >= WORDS_AT_ONCE:
                    yield from counted()
                    numbers, held, size = _Numbers({b"\n": 0}), {}, 0
        yield from counted()

    known = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return known.mapInArrow(count, "lang string, node string, next string, n long")


def count_phrases(docs: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """(lang, phrase, words, n): phrases of up to ``longest`` words that occur ``least`` times in a language.

    The phrase of 0 words counts all words of its language. Edges are dealt out by their node, so one
    pass over a node's edges gives its flow. What is shorter than a node is summed over all nodes that begin with it.
    """
    # The node comes first, since rows are compared by the beginning of their first column.
    node, edge = Window.partitionBy("node", "lang"), Window.partitionBy("node", "lang", "next")
    edges = count_edges(docs, longest).repartition("lang", "node").withColumns({"edge_n": F.sum("n").over(edge), "copy": F.row_number().over(edge.orderBy("next"))})
    edges = edges.withColumns({"flow": F.sum("n").over(node), "place": F.row_number().over(node.orderBy("next"))}).where("copy = 1 or place = 1")
    size = F.length("node") - F.length(F.replace("node", F.lit(" "), F.lit(""))) + 1

    def row(kept, phrase, words, n):
        return F.when(kept, F.struct(phrase.alias("phrase"), F.lit(words).alias("words"), n.alias("n")))

    whole_edge = row(F.col("next").isNotNull() & (F.col("copy") == 1) & (F.col("edge_n") >= least), F.concat_ws(" ", "node", "next"), longest, F.col("edge_n"))
    first = F.col("place") == 1
    starts = [row(first & (size >= k), F.substring_index("node", " ", k), k, F.col("flow")) for k in range(longest - 1)]
    whole_node = row(first & (size == longest - 1) & (F.col("flow") >= least), F.col("node"), longest - 1, F.col("flow"))
    found = edges.select("lang", F.inline(F.array_compact(F.array(whole_edge, whole_node, *starts))))
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("words") == 0))


def _part(phrase: str, first: int, words: int):
    """``words`` words of a phrase from number ``first`` on."""
    return F.array_join(F.slice(F.split(phrase, " "), first + 1, words), " ")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, through: int = 50, top: int | None = None) -> DataFrame:
    """Phrases of two to ``longest`` words by how much more often they occur than their parts.

    ``docs`` has text and lang; a null language is ``und``, and all counts are per language. Upper case
    A-Z counts as lower case. Pieces end at ``.,;:!?`` and at line ends, words at blanks and tabs. With n words in all, a phrase
    that occurs a >= ``least`` times and parts that occur l and r times, the score is
    floor(1000000 * a * a / (l * r)) for the cut where it is lowest. A phrase is left out if a longer one
    that contains it has at least ``through`` percent of its occurrences. Returns lang, rank, phrase, a, l, r, n and score,
    the ``top`` best of each language or all. Null and empty texts have no phrases. Counts must stay below 10**15.
    """
    counts = stored(count_phrases(docs, longest, least), "phrases")
    phrases = counts.where("words >= 2")
    known = counts.where("words >= 1").select("lang", "phrase", "n")

    cuts = phrases.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": _part("phrase", 0, F.col("k")), "right": _part("phrase", F.col("k"), F.col("words") - F.col("k"))})
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    a, l, r = (F.col(c).cast("decimal(15,0)") for c in "alr")
    cuts = cuts.withColumns({"_over": a * a * F.lit(1_000_000).cast("decimal(7,0)"), "_under": l * r})
    cut = F.min(F.struct(F.expr("_over div _under").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(cut)

    # Both ends of an edge are nodes; those whose flow runs through it are compacted into it.
    ends = F.array(_part("phrase", 0, F.col("words") - 1), _part("phrase", 1, F.col("words") - 1))
    compacted = phrases.where("words > 2").select("lang", F.explode(ends).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("most"))
    left = scored.join(compacted, ["lang", "phrase"], "left").where(F.coalesce(F.col("most") * 100 < F.col("a") * through, F.lit(True)))

    best = [F.col("cut.score").desc(), F.col("a").desc(), "phrase"]
    if top is not None:  # a language may hold most phrases, so its parts are ranked first
        part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
        left = (left.withColumn("_part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "_part").orderBy(*best)))
                .where(F.col("rank") <= top))
    ranked = left.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    ranked = ranked if top is None else ranked.where(F.col("rank") <= top)
    totals = counts.where("words = 0").select("lang", F.col("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
