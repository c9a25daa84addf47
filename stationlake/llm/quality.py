"""Text quality by a small convolutional network over bytes, in numpy.

Filters slide over all bytes of a text. Their strongest responses are kept for every chunk,
chunks overlap and cover the whole text, a small layer judges each chunk, and the largest
and the mean judgement are combined into one probability. Training goes through a bounded
sample of labelled texts; scoring runs inside Spark tasks on whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.labelled import labelled_sample

#: Labelled documents to train on at most, and characters of each. A longer text is read in so many stretches, spread evenly over it.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS, STRETCHES = 2_500, 12_000, 8
FILTERS, WIDTH, HIDDEN = 24, 5, 12
#: Bytes per unit; a chunk is CHUNK_UNITS units and starts CHUNK_STEP units after the one before.
UNIT, CHUNK_UNITS, CHUNK_STEP = 128, 4, 3
#: Units whose filter responses are in memory at a time.
UNITS_AT_ONCE = 192
EPOCHS, DOCUMENTS_PER_STEP, RATE = 7, 16, 0.01


class ByteNetwork:
    """The network's numbers, its answer for a text, and one step of learning from some texts."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.values = {
            "filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)),
            "offsets": np.zeros(FILTERS),
            "judge": rng.normal(0, 0.3, (FILTERS, HIDDEN)),
            "judge_offsets": np.zeros(HIDDEN),
            "combine": rng.normal(0, 0.3, 2 * HIDDEN),
            "bias": np.zeros(1),
        }
        self.values = {k: v.astype(np.float32) for k, v in self.values.items()}
        self._slopes = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.values.items()}
        self._steps = 0

    def _responses(self, data: np.ndarray, with_places: bool = False):
        """The strongest response of every filter in each unit, and where it is."""
        units = max(1, -(-(len(data) - WIDTH + 1) // UNIT))
        padded = np.zeros(units * UNIT + WIDTH - 1, np.uint8)
        padded[:len(data)] = data
        strongest, places = np.empty((units, FILTERS), np.float32), np.empty((units, FILTERS), np.int64)
        for first in range(0, units, UNITS_AT_ONCE):
            last = min(units, first + UNITS_AT_ONCE)
            a, b = first * UNIT, last * UNIT
            response = self.values["filters"][0][padded[a:b]]
            for k in range(1, WIDTH):
                response += self.values["filters"][k][padded[a + k:b + k]]
            response = response.reshape(-1, UNIT, FILTERS)
            if with_places:
                places[first:last] = response.argmax(axis=1)
                strongest[first:last] = np.take_along_axis(response, places[first:last, None], 1)[:, 0]
            else:
                response.max(axis=1, out=strongest[first:last])
        places += np.arange(units)[:, None] * UNIT
        return padded, strongest + self.values["offsets"], places

    @staticmethod
    def _chunks(units: int) -> np.ndarray:
        """The units of each chunk; the last chunk repeats its last unit where the text ends."""
        starts = np.arange(0, max(1, units - CHUNK_UNITS + CHUNK_STEP), CHUNK_STEP)
        return np.minimum(starts[:, None] + np.arange(CHUNK_UNITS), units - 1)

    def _judge(self, strongest: np.ndarray):
        chunks = strongest[self._chunks(len(strongest))]
        pooled = np.maximum(chunks.max(axis=1), 0)
        judged = np.maximum(pooled @ self.values["judge"] + self.values["judge_offsets"], 0)
        both = np.concatenate([judged.max(axis=0), judged.mean(axis=0)])
        return chunks, pooled, judged, both, float(both @ self.values["combine"] + self.values["bias"][0])

    def score(self, text: str | None) -> float:
        """Probability of good quality; a null text is read as an empty one."""
        data = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        z = self._judge(self._responses(data)[1])[-1]
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))

    def learn(self, texts: list[str], labels: list[int]) -> None:
        """Move all numbers a little towards the labels (Adam)."""
        slopes = {k: np.zeros_like(v) for k, v in self.values.items()}
        for text, label in zip(texts, labels):
            self._add_slopes(slopes, np.frombuffer(text.encode("utf-8", "replace"), np.uint8), label)
        self._steps += 1
        for k, slope in slopes.items():
            slope /= len(texts)
            mean, square = self._slopes[k]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            scaled = (mean / (1 - 0.9 ** self._steps)) / (np.sqrt(square / (1 - 0.99 ** self._steps)) + 1e-6)
            self.values[k] -= np.float32(RATE) * scaled

    def _add_slopes(self, slopes: dict[str, np.ndarray], data: np.ndarray, label: int) -> None:
        padded, strongest, places = self._responses(data, with_places=True)
        chunks, pooled, judged, both, z = self._judge(strongest)
        error = np.float32(1 / (1 + np.exp(-np.clip(z, -30, 30))) - label)
        slopes["combine"] += error * both
        slopes["bias"] += error
        back = error * self.values["combine"]
        judged_back = np.repeat(back[None, HIDDEN:] / len(judged), len(judged), axis=0)
        judged_back[judged.argmax(axis=0), np.arange(HIDDEN)] += back[:HIDDEN]
        judged_back *= judged > 0
        slopes["judge"] += pooled.T @ judged_back
        slopes["judge_offsets"] += judged_back.sum(axis=0)
        pooled_back = (judged_back @ self.values["judge"].T) * (pooled > 0)
        slopes["offsets"] += pooled_back.sum(axis=0)
        unit = np.take_along_axis(self._chunks(len(strongest)), chunks.argmax(axis=1), 1)
        columns = np.broadcast_to(np.arange(FILTERS), unit.shape)
        at = places[unit, columns]
        for k in range(WIDTH):
            np.add.at(slopes["filters"][k], (padded[at + k], columns), pooled_back)


def _stretches(text: str) -> Column:
    """A text, or as much of it as training takes."""
    size = SAMPLE_CHARACTERS // STRETCHES
    starts = [F.floor((F.length(text) - size) * k / (STRETCHES - 1)).cast("int") + 1 for k in range(STRETCHES)]
    parts = F.concat_ws("\n", *(F.substring(text, start, F.lit(size)) for start in starts))
    return F.when(F.length(text) <= SAMPLE_CHARACTERS, F.col(text)).otherwise(parts)


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int, fold: int, size: int = SAMPLE_DOCUMENTS) -> ByteNetwork:
    """Train on at most ``size`` labelled texts (label ``quality``) outside the held-out ``fold``.

    Of texts over SAMPLE_CHARACTERS, it learns from stretches between their beginning and end. Without
    any labelled text the network stays untrained.
    """
    sample = labelled_sample(docs, labels, "quality", folds, fold, size)
    rows = sample.where("text is not null").select("doc_id", _stretches("text").alias("text"), "label").collect()
    rows = sorted(rows, key=lambda r: (r["doc_id"], r["text"]))
    network, rng = ByteNetwork(), np.random.default_rng(1)
    for _ in range(EPOCHS if rows else 0):
        order = rng.permutation(len(rows))
        for i in range(0, len(rows), DOCUMENTS_PER_STEP):
            some = [rows[k] for k in order[i:i + DOCUMENTS_PER_STEP]]
            network.learn([r["text"] for r in some], [r["label"] for r in some])
    return network


def quality(text: Column | str, network: ByteNetwork) -> Column:
    """Probability between 0 and 1 that a whole text is of good quality."""
    values = network.values

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = ByteNetwork()
        own.values = values
        for texts in batches:
            yield pd.Series([own.score(t) for t in texts], dtype=float)

    return score(text)
