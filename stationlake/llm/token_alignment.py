"""Which tokens of two vocabularies cover the same text, counted over a corpus.

Both vocabularies cut a text into tokens that are intervals of its bytes. All intervals are
sorted by their start, and a running maximum of their ends shows where groups break: a
token that starts at or beyond that maximum opens a new group, so both vocabularies end a
token there. Within a group, every token of one vocabulary is linked with every token of the other.

Neither vocabulary has tokens that reach over a blank or line end behind another character,
so texts are cut there, and a task works out each different word once.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.session import stored

#: Vocabulary A, a list of tokens in the order of their ids, and vocabulary B.
BYTE_FILE, PIECE_FILE = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"
#: How A cuts a text before it looks for tokens.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words that a task remembers, and those that go to B in one text.
CACHED_WORDS, WORDS_PER_TEXT = 400_000, 16
TEXTS_AT_ONCE = 500
#: Pairs of ids whose counts are sent to all tasks at a time, 17 bytes each.
PAIRS_AT_ONCE = 2_000_000
#: From one blank or line end that follows another character to the next.
_WORD = re.compile(r"[ \n]\s*+\S*+(?:[^\S \n]\s*+\S*+)*+")
_ALIGNED = pa.schema([("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()),
                      ("groups_sha256", pa.string()), ("pairs", pa.list_(pa.int64())), ("times", pa.list_(pa.int64()))])


def coalesce(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of the group, from 0, of each interval; intervals that overlap are in one group."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    groups = np.zeros(len(order), np.int64)
    groups[order[1:]] = np.cumsum(starts[order][1:] >= reached[:-1])
    return groups


class Aligner:
    """The linked tokens of texts; ``folder`` holds the two vocabularies and defaults to TOKENIZER_DIR."""

    def __init__(self, folder: str | None = None):
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, BYTE_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
        self._a = tiktoken.Encoding("a", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        pieces = map(self._b.id_to_piece, range(self._b.vocab_size()))
        self._bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self._sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes_a[list(ranks.values())] = list(map(len, ranks))
        self._sizes_b = np.array(list(map(len, self._bytes_b)))
        self._words: dict[str, tuple | None] = {}

    def words(self, texts: list[str | None]) -> Iterator[list[tuple[int, int, int, str, bytes]]]:
        """For each text, the words of a blank and the text: numbers of A tokens, B tokens and groups, the
        groups as text, and the linked pairs, 64-bit numbers with the A id in the upper half.

        There are none if the text is null or empty, or if B can't give its bytes back.
        """
        texts = [_WORD.findall(" " + text) if text else [] for text in texts]
        if len(self._words) > CACHED_WORDS:
            self._words = {}
        new = set(chain.from_iterable(texts)).difference(self._words)
        # Behind white space, a cut is no cut for either vocabulary.
        loose = [w for w in new if w[-1].isspace()]
        for some in [list(new.difference(loose)), *([w] for w in loose)]:
            if some:
                self._learn(some)
        for text in texts:
            found = list(map(self._words.__getitem__, text))
            yield [] if None in found else found

    def _learn(self, new: list[str]) -> None:
        # B starts with a blank of its own; a line end behind it keeps the first word's blank as it is.
        texts = ["\n" + "".join(new[i:i + WORDS_PER_TEXT]) for i in range(0, len(new), WORDS_PER_TEXT)]
        b = [ids[2:] for ids in self._b.encode(texts, num_threads=1)]
        if b"".join(map(self._bytes_b.__getitem__, chain.from_iterable(b))) == "".join(new).encode():
            self._link(new, np.array(self._a.encode_ordinary("".join(new))), np.fromiter(chain.from_iterable(b), np.int64))
        elif len(new) == 1:
            self._words[new[0]] = None
        else:
            self._learn(new[:len(new) // 2])
            self._learn(new[len(new) // 2:])

    def _link(self, words: list[str], a: np.ndarray, b: np.ndarray) -> None:
        """Link the tokens of words that follow each other; no token reaches over a word's end."""
        ends_a, ends_b = np.cumsum(self._sizes_a[a]), np.cumsum(self._sizes_b[b])
        starts = np.concatenate([ends_a - self._sizes_a[a], ends_b - self._sizes_b[b]])
        groups = coalesce(starts, np.concatenate([ends_a, ends_b]))
        of_a, of_b = groups[:len(a)], groups[len(a):]

        # Each A token meets all B tokens of its group.
        each_b = np.bincount(of_b)
        times = each_b[of_a]
        before = np.cumsum(times) - times
        partner = np.arange(times.sum()) + np.repeat((np.cumsum(each_b) - each_b)[of_a] - before, times)
        pairs = (np.repeat(a, times) << 32 | b[partner]).tobytes()

        order = np.lexsort((np.arange(len(groups)) >= len(a), groups))
        last = np.append(groups[order][1:] != groups[order][:-1], True)
        turn = np.append((order[1:] >= len(a)) & (order[:-1] < len(a)), False)
        marks = np.where(last, ";", np.where(turn, "|", ",")).tolist()
        texts = list(map(str.__add__, map(str, np.concatenate([a, b])[order].tolist()), marks))

        ends = np.cumsum([0, *(len(w.encode()) for w in words)])
        in_a, in_b = np.searchsorted(ends_a, ends, "right"), np.searchsorted(ends_b, ends, "right")
        group, pair = np.append(of_a, of_a[-1] + 1)[in_a], 8 * np.append(before, len(pairs) // 8)[in_a]
        text, group, pair = (in_a + in_b).tolist(), group.tolist(), pair.tolist()
        n_a, n_b = np.diff(in_a).tolist(), np.diff(in_b).tolist()
        for k, word in enumerate(words):
            self._words[word] = (n_a[k], n_b[k], group[k + 1] - group[k], "".join(texts[text[k]:text[k + 1]]), pairs[pair[k]:pair[k + 1]])


def aligned_documents(docs: DataFrame, vocabularies: str | None = None) -> DataFrame:
    """One row per document: its tokens, groups and links, its different pairs of linked ids and how often each occurs."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(vocabularies)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some, rows = batch.slice(i, TEXTS_AT_ONCE), []
                for words in aligner.words(some["text"].to_pylist()):
                    n_a, n_b, n_groups, groups, pairs = zip(*words) if words else [()] * 5
                    digest = hashlib.sha256("".join(groups)[:-1].encode()).hexdigest() if words else ""
                    pairs, times = np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True)
                    rows.append((sum(n_a), sum(n_b), sum(n_groups), times.sum(), digest, pairs, times))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), _ALIGNED.types[1:])]
                yield pa.RecordBatch.from_arrays([some["doc_id"], *columns], schema=_ALIGNED)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """(pair, a_id, b_id, n_docs, best) for linked ids: how many documents link them, and whether no other
    B id is linked with this A id in more documents."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_docs"))
    a_id = F.shiftright("pair", 32)
    counts = counts.select("pair", a_id.alias("a_id"), (F.col("pair") - F.shiftleft(a_id, 32)).alias("b_id"), "n_docs")
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id")))


def align_tokens(docs: DataFrame, vocabularies: str | None = None, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """How well the tokens of vocabularies A and B match in each document, given how they match in all.

    ``docs`` has doc_id and text. Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose B id is the best
    for their A id), count_sum (documents that have the same link, summed over links) and groups_sha256 of
    the groups' ids. A text that is null or empty, or that B can't give back byte for byte, has no tokens. Repeated rows count
    each by itself. The counts of pairs go to the tasks ``pairs_at_once`` at a time, however many there are.
    """
    aligned = stored(aligned_documents(docs, vocabularies), "aligned")
    counts = stored(count_pairs(aligned).repartitionByRange("pair").sortWithinPartitions("pair"), "pairs")
    found = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    after = -1
    while True:
        some = counts.where(F.col("pair") > after).orderBy("pair").limit(pairs_at_once).select("pair", "n_docs", "best").toArrow()
        if some.num_rows:
            after = some["pair"][-1].as_py()
            found = _with_counts(found, *(some[c].to_numpy() for c in ("pair", "n_docs", "best")))
        if some.num_rows < pairs_at_once:
            break
        found = stored(found, "aligned")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def _with_counts(found: DataFrame, pairs: np.ndarray, n_docs: np.ndarray, best: np.ndarray) -> DataFrame:
    """``found`` with what its links to some of the pairs add to n_best and count_sum."""
    names = found.columns

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, times = (batch[c].flatten().to_numpy() for c in ("pairs", "times"))
            at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
            times = np.where(pairs[at] == own, times, 0)
            ends = np.cumsum(np.append(0, pc.list_value_length(batch["pairs"]).to_numpy()))
            columns = {c: batch[c] for c in names}
            for name, each in (("n_best", times * best[at]), ("count_sum", times * n_docs[at])):
                columns[name] = pa.array(batch[name].to_numpy() + np.diff(np.append(0, np.cumsum(each))[ends]))
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)

    return found.mapInArrow(add, found.schema)
