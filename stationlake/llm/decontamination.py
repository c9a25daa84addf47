"""Benchmark items that leaked into documents, copied or paraphrased, by latent semantic retrieval.

Words of the benchmark are weighted by how rare they are among all documents. A randomised
singular value decomposition of the weighted passages of all documents and items gives every
word a short latent vector; Spark tasks count what it needs in one pass. All windows of
all documents are then compared with the items by cosine, and a window that comes close to
an item is read: the item's words must recur in their order, and so must its answer if the
benchmark gives one.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Latent dimensions, and extra ones that make the decomposition more exact.
DIMENSIONS, EXTRA = 64, 16
#: Words of the benchmark in a passage, words whose company is counted at a time, and counts sent at a time.
PASSAGE_WORDS, COUNTED_AT_ONCE, SENT_AT_ONCE = 24, 3_000, 10_000
#: Least cosine of a window with an item that is worth reading.
COSINE = 0.55
#: Shares of an item's and of its answer's words that must recur in order.
ITEM_SHARE, ANSWER_SHARE = 0.6, 0.5
#: Items that are searched for in one pass over the documents, and words held at a time.
ITEMS_PER_PASS, WORDS_AT_ONCE = 20_000, 60_000
#: Windows start and end at every STEP-th word; the shortest has WINDOW words, each longer one half as many again.
STEP, WINDOW = 4, 12

_OTHER_MARKS = re.compile(r"[^\w\x00-\x7f]")
#: Letters, digits, underscores and the bytes of other letters as they are, all else as spaces.
_SPACED = bytes(b if b > 127 or b == ord("_") or chr(b).isalnum() else 32 for b in range(256))
#: The same for texts that fit into Latin-1, where each letter is a byte.
_SPACED_LATIN = bytes(b if b == ord("_") or chr(b).isalnum() else 32 for b in range(256))


def _words(text: str | None) -> list[str]:
    """The runs of word characters (``\\w+``) of the lower-case text."""
    text = (text or "").lower()
    try:
        return text.encode("latin-1").translate(_SPACED_LATIN).decode("latin-1").split()
    except UnicodeEncodeError:
        return _OTHER_MARKS.sub(" ", text).encode().translate(_SPACED).decode().split()


def in_order(item: list[str], text: list[str]) -> int:
    """Length of the longest common subsequence of words, one bit per word of ``item``."""
    places: dict[str, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    all_bits = row = (1 << len(item)) - 1
    for word in text:
        if here := places.get(word, 0) & row:
            row = (row + here | row - here) & all_bits
    return len(item) - row.bit_count()


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, share, cosine) for every item of ``benchmark`` that a document holds.

    ``benchmark`` has item_id, text and maybe answer; without an answer, the item's own words
    decide. ``share`` is how much of the item recurs in order at the best
    place. Null and empty texts hold nothing, and items without words are held by nothing.
    """
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = [r for r in benchmark.select("item_id", "text", answer.alias("answer")).toLocalIterator() if _words(r["text"])]
    items.sort(key=lambda r: (r["item_id"] is None, r["item_id"], r["text"]))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = [_search(docs, items[i:i + ITEMS_PER_PASS]) for i in range(0, max(1, len(items)), ITEMS_PER_PASS)]
    for more in found[1:]:
        found[0] = found[0].unionAll(more)
    return found[0].groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max("cosine").alias("cosine"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold an item of ``benchmark``; rows without a doc_id stay."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def company(codes: list[int], signs: np.ndarray) -> np.ndarray:
    """How words occur together: Cᵀ C ``signs``, where C holds the counts of words per passage.

    ``codes`` are rows of ``signs``, in whole passages. All sums are of whole numbers, so they are exact in any order.
    """
    total = np.zeros(signs.shape)
    for start in range(0, len(codes), COUNTED_AT_ONCE):
        # C for the words that occur here only, so that both products stay small.
        words, rows = np.unique(codes[start:start + COUNTED_AT_ONCE], return_inverse=True)
        passages = len(rows) // PASSAGE_WORDS
        cells = rows * passages + np.arange(len(rows)) // PASSAGE_WORDS
        counts = np.bincount(cells, minlength=len(words) * passages).reshape(-1, passages).astype(np.float32)
        total[words] += counts @ (counts.T @ signs[words])
    return total


def _passages(codes: list[int], other: int) -> list[int]:
    """``codes`` with as many times ``other`` behind them as the last passage needs to be whole."""
    return codes + [other] * (-len(codes) % PASSAGE_WORDS)


def word_statistics(docs: DataFrame, vocabulary: dict[str, int], signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inverse document frequency of each word of ``vocabulary`` and its :func:`company`, both over all documents."""
    columns = ["word", "n", *(f"c{k}" for k in range(signs.shape[1]))]

    def count(batches):
        other, found, texts = len(vocabulary), Counter(), 0
        total, waiting = np.zeros(signs.shape), []
        for batch in batches:
            texts += batch.num_rows
            for text in batch["text"]:
                codes = [k for k in map(vocabulary.get, _words(text.as_py())) if k is not None]
                found.update(set(codes))
                waiting += _passages(codes, other)
                if len(waiting) >= COUNTED_AT_ONCE:
                    total += company(waiting, signs)
                    waiting = []
        total += company(waiting, signs)
        # The number of texts goes with the row for all other words.
        found[other] = texts
        words = np.array(sorted(found))
        for start in range(0, len(words), SENT_AT_ONCE):
            some = words[start:start + SENT_AT_ONCE]
            yield pa.RecordBatch.from_arrays([pa.array(some), pa.array([found[k] for k in some.tolist()], pa.int64()), *map(pa.array, total[some].T)], names=columns)

    schema = ", ".join(f"{c} {'double' if k > 1 else 'long'}" for k, c in enumerate(columns))
    sums = docs.select("text").mapInArrow(count, schema).groupBy("word").agg(*(F.sum(c).alias(c) for c in columns[1:])).toArrow()
    seen, together = np.zeros(len(signs)), np.zeros(signs.shape)
    words = sums["word"].to_numpy()
    seen[words] = sums["n"].to_numpy()
    for k, c in enumerate(columns[2:]):
        together[words, k] = sums[c].to_numpy()
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 0.1, together


def latent_words(docs: DataFrame, items: list[list[str]], vocabulary: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """A latent vector per word, and the words' weights.

    The vectors are the leading right singular vectors of the weighted passages of all documents and items, found from
    the passages' product with random signs (Nyström's method).
    """
    other = len(vocabulary)
    signs = np.random.default_rng(3).choice(np.array([-1, 1], np.float32), (other + 1, min(DIMENSIONS + EXTRA, other)))
    signs[other] = 0
    weights, together = word_statistics(docs, vocabulary, signs)
    own = company([k for item in items for k in _passages([vocabulary[w] for w in item], other)], signs)
    # Items weigh as much as all documents, so that the space tells them apart.
    both = sum(part[:-1] / max(np.linalg.norm(part[:-1] * weights[:, None]), 1e-9) for part in (own, together))
    core = signs[:-1].T @ both
    values, turns = np.linalg.eigh((core + core.T) / 2)
    kept = values > 1e-9 * values[-1]
    factor = weights[:, None] * both @ (turns[:, kept] / np.sqrt(values[kept]))
    return np.linalg.svd(factor, full_matrices=False)[0][:, :DIMENSIONS], weights


def _search(docs: DataFrame, rows: list) -> DataFrame:
    items = [_words(r["text"]) for r in rows]
    answers = [_words(r["answer"]) for r in rows]
    ids = [r["item_id"] for r in rows]
    vocabulary = {w: k for k, w in enumerate(sorted({w for item in items for w in item}))}
    schema = "doc_id long, item_id long, share double, cosine double"
    if not vocabulary:
        return docs.sparkSession.createDataFrame([], schema)
    latent, weights = latent_words(docs, items, vocabulary)
    # The last row is for all other words.
    latent = np.vstack([latent * weights[:, None], np.zeros((1, latent.shape[1]))])
    other = len(vocabulary)
    vectors = np.array([latent[[vocabulary[w] for w in item]].sum(axis=0) for item in items])
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    index = ItemIndex(ids, items, answers, vocabulary, weights, latent.astype(np.float32), vectors.astype(np.float32))

    def search(batches):
        for batch in batches:
            doc_ids, texts, size, found = [], [], 0, []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                if words := _words(text.as_py()):
                    doc_ids.append(doc_id)
                    texts.append(words)
                    size += len(words)
                if size >= WORDS_AT_ONCE:
                    found += index.leaks(doc_ids, texts)
                    doc_ids, texts, size = [], [], 0
            if texts:
                found += index.leaks(doc_ids, texts)
            columns = zip(*found) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
                                             names=["doc_id", "item_id", "share", "cosine"])

    return docs.mapInArrow(search, schema)


class ItemIndex:
    """Benchmark items with their latent vectors, searched for in many documents at a time."""

    def __init__(self, ids: list, items: list[list[str]], answers: list[list[str]], vocabulary: dict[str, int],
                 weights: np.ndarray, latent: np.ndarray, vectors: np.ndarray):
        self._ids, self._items, self._answers, self._vocabulary, self._latent = ids, items, answers, vocabulary, latent
        self._distinct = [frozenset(vocabulary[w] for w in item) for item in items]
        # No order can hold the words that are missing, so this many distinct ones must be there.
        self._least = [ITEM_SHARE * len(item) - (len(item) - len(own)) for item, own in zip(items, self._distinct)]
        # So one of its rarest words must be there too, which is quicker to see.
        self._rarest = [frozenset(sorted(own, key=lambda k: (-weights[k], k))[:max(1, len(own) - ceil(least) + 1)])
                        for own, least in zip(self._distinct, self._least)]
        by_window: dict[int, list[int]] = {}
        for k, item in enumerate(items):
            window = WINDOW
            while 3 * window < 4 * len(item):
                window = -(-window * 3 // 2 // STEP) * STEP
            by_window.setdefault(window, []).append(k)
        self._by_window = {w: (np.array(own), vectors[own].T.copy()) for w, own in by_window.items()}

    def leaks(self, doc_ids: list, texts: list[list[str]]) -> list[tuple]:
        """(doc_id, item_id, share, cosine) of the items that these documents' words hold."""
        words = [w for text in texts for w in text]
        sizes, known, other = np.array([len(t) for t in texts]), self._vocabulary.get, len(self._vocabulary)
        ends = np.cumsum(sizes)
        codes = np.full(-(-len(words) // STEP) * STEP, other)
        codes[:len(words)] = coded = list(map(known, words, repeat(other)))
        steps = self._latent[codes[::STEP]]
        for k in range(1, STEP):
            steps += self._latent[codes[k::STEP]]
        sums = np.zeros((len(steps) + 1, steps.shape[1]), np.float32)
        np.cumsum(steps, axis=0, out=sums[1:])
        best: dict[tuple[int, int], tuple[float, float]] = {}
        for window, (own, targets) in self._by_window.items():
            starts = np.arange(0, max(1, len(words) - window // 2), max(STEP, window // 4 // STEP * STEP))
            views = sums[np.minimum((starts + window) // STEP, len(steps))] - sums[starts // STEP]
            dots, lengths = views @ targets, np.maximum(np.sqrt(np.einsum("ij,ij->i", views, views)), 1e-6)
            places, columns = np.nonzero(dots >= COSINE * lengths[:, None])
            cosines = dots[places, columns] / lengths[places]
            # An item fills at least half of its window, so the middle lies in its document.
            docs = np.searchsorted(ends, np.minimum(starts + window // 2, len(words) - 1), "right")
            firsts = np.maximum(ends[docs] - sizes[docs], starts - window // 4).tolist()
            lasts, docs, place = np.minimum(ends[docs], starts + window + window // 4).tolist(), docs.tolist(), None
            for i, item, cosine in zip(places.tolist(), own[columns].tolist(), cosines.tolist()):
                if i != place:
                    place, doc = i, docs[i]
                    held = set(coded[firsts[i]:lasts[i]])
                if self._rarest[item].isdisjoint(held) or len(self._distinct[item] & held) < self._least[item]:
                    continue
                if best.get((doc, item), (0, 0))[0] == 1:
                    continue
                text, answer = self._items[item], self._answers[item]
                near = words[firsts[i]:lasts[i]]
                share = in_order(text, near) / len(text)
                if share >= ITEM_SHARE and in_order(answer, near) >= ANSWER_SHARE * len(answer):
                    best[doc, item] = max(best.get((doc, item), (0, 0)), (share, cosine))
        return [(doc_ids[doc], self._ids[item], *scores) for (doc, item), scores in best.items()]
