"""Token store and packing against plain tokenization."""

from __future__ import annotations

import os
import zlib
from string import punctuation

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from stationlake.llm import packing, token_store
from stationlake.llm.tokens import WordTokenizer, vocabulary_path, word_tokenizer


@pytest.fixture(scope="module")
def texts(prose):
    # Made-up texts with null, empty and repeated rows, unusual spaces, accents and a very long document.
    return [(5, "One two, three."), (1, None), (2, ""), (9, prose(1, 9000)), (3, " \n\t "), (7, "One two, three."),
            (4, "Ünï ß. İstanbul Σας don't I'VE <|endoftext|> 中文 a.b.c 12,3 ... !!!"), (8, prose(2, 300))]


def _ids(text: str | None, end: int) -> np.ndarray:
    found = Tokenizer.from_file(vocabulary_path()).encode(text or "", add_special_tokens=False).ids
    return np.array([*found, end], "<u4")


def test_cached_words_give_the_tokenizers_ids(texts):
    found = WordTokenizer(vocabulary_path()).encode([t for _, t in texts])
    assert [len(f) // 4 for f in found] == [len(_ids(t, 0)) - 1 for _, t in texts]
    assert all(f == _ids(t, 0)[:-1].tobytes() for f, (_, t) in zip(found, texts))


def test_spellings_of_a_word_are_tokenized_once(monkeypatch):
    tokenizer, asked = WordTokenizer(vocabulary_path()), []
    pieces = tokenizer._tokenizer.model.tokenize
    monkeypatch.setattr(tokenizer, "_pieces", lambda word: asked.append(word) or pieces(word))
    text = "River river!! RIVER,### river... rivér\nriver_"
    assert tokenizer.encode([text, text]) == [_ids(text, 0)[:-1].tobytes()] * 2
    assert len(asked) == 2 and asked[0] == "river"


def test_marks_behind_words_give_the_tokenizers_ids():
    marks = [a + b for a in punctuation for b in ["", *punctuation]]
    texts = [" ".join(f"{word}{mark}" for mark in marks) for word in ("", "don", "Élan", "endoftext")]
    assert WordTokenizer(vocabulary_path()).encode(texts) == [_ids(text, 0)[:-1].tobytes() for text in texts]


def test_tasks_of_one_process_share_a_tokenizer(spark):
    path = vocabulary_path()

    def loaded(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"process": [os.getpid()], "tokenizer": [id(word_tokenizer(path))]})

    found = spark.range(0, 24, 1, 24).mapInArrow(loaded, "process long, tokenizer long").collect()
    assert len({tuple(r) for r in found}) == len({r["process"] for r in found}) < len(found) == 24


def test_levels_round_trip_and_single_access():
    ids = np.random.default_rng(0).choice([0, 1, 255, 256, 49_000, 70_000, 2**31], 5000).astype(np.uint32)
    levels = token_store.encode_levels(ids)
    assert (token_store.decode_levels(levels) == ids).all()
    assert [token_store.token_at(levels, k) for k in range(0, 5000, 7)] == ids[::7].tolist()


def test_store_round_trip(spark, documents, texts, scratch_dir):
    path = f"{scratch_dir}/tokens"
    token_store.write_tokens(documents(texts), path, end_id=2)
    rows = token_store.read_documents(spark, path).orderBy("doc_id").collect()
    start, everything = 0, []
    for row, (doc_id, text) in zip(rows, sorted(texts), strict=True):
        ids = _ids(text, 2)
        assert (row["doc_id"], row["start"], row["n_tokens"], row["ids_crc32"]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start, everything = start + len(ids), [*everything, *ids.tolist()]
    places = spark.createDataFrame([(0,), (17,), (start - 1,), (start,), (None,)], "position long")
    found = {r["position"]: r["token"] for r in token_store.read_tokens(spark, path, places).collect()}
    assert found == {k: everything[k] for k in (0, 17, start - 1)}


def test_empty_tables(spark, documents, scratch_dir):
    empty = documents([])
    token_store.write_tokens(empty, f"{scratch_dir}/none", end_id=2)
    assert token_store.read_documents(spark, f"{scratch_dir}/none").count() == 0
    assert packing.pack_documents(empty).count() == 0


def test_packing_places_every_piece_once(documents, texts):
    rows = packing.pack_documents(documents(texts + [texts[0]]), capacity=512).collect()
    whole = {i: _ids(t, 0) for i, t in texts}
    assert sum(r["length"] for r in rows) == sum(map(len, whole.values())) + len(whole[5])
    sequences = {}
    for r in rows:
        piece = whole[r["doc_id"]][r["start"]:r["start"] + r["length"]]
        assert zlib.crc32(piece.tobytes()) == r["ids_crc32"] and r["start"] == 512 * r["piece"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 512


def test_best_two_fit_swaps_the_shortest_for_a_closer_pair():
    # Greedy filling takes 6 and 3; 2 and 2 fill the gap that 3 leaves.
    packed = packing.best_two_fit({6: 1, 3: 1, 2: 2}, 10)
    assert sorted(packed[0][0]) == [2, 2, 6]
    rng = np.random.default_rng(1)
    counts = {int(k): int(v) for k, v in zip(*np.unique(rng.integers(1, 2049, 50_000), return_counts=True))}
    packed = packing.best_two_fit(counts, 2048)
    used = {}
    for lengths, times in packed:
        assert sum(lengths) <= 2048
        for length in lengths:
            used[length] = used.get(length, 0) + times
    least = -(-sum(k * v for k, v in counts.items()) // 2048)
    assert used == counts and sum(times for _, times in packed) <= 1.01 * least
