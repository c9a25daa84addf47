"""Source mixing, collocations and token alignment against plain versions. All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest

from stationlake.llm import collocations, mixing, token_alignment


def _targets(sizes: dict, weights: dict, share: float, repeats: int) -> dict:
    """Shares by weight; what is over a limit is shared again among the others."""
    targets, open_, left = {}, set(sizes), sum(sizes.values()) * share
    while open_:
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > repeats * sizes[s]}
        for s in full or open_:
            targets[s] = repeats * sizes[s] if full else level * weights[s]
        left -= sum(targets[s] for s in full)
        open_ = open_ - full if full else set()
    return targets


def test_sources_meet_their_targets(spark, prose):
    rng = random.Random(3)
    # One source holds most rows, one a single long text, one nearly nothing.
    sources = ["big"] * 300 + ["mid", "low", None] * 40 + ["tiny"] * 2
    rows = [(k, prose(k, rng.randint(1, 80)), s, "x") for k, s in enumerate(sources)]
    rows += [(900, prose(900, 9000), "long", "x"), (901, None, "low", "x"), (902, " \t\n", "low", "x"), (903, "\x0b a b  c ", "low", "x"),
             (None, "no id", "mid", "x"), (None, "no id", "mid", "x"), (904, "", "empty", "x")]
    weights = {"big": 1.0, "mid": 5.0, "low": 2.0, None: 2.0, "tiny": 5.0, "long": 1.0, "empty": 1.0}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    found = mixing.mix_sources(docs.repartition(5), table, share=1.5).collect()
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(docs.repartition(2), table, share=1.5).collect()))

    source_of = {r[0]: r[2] for r in rows} | {None: "mid"}
    words = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    assert len(found) == len(rows) and all(r["size"] == words[r["doc_id"]] and 0 <= r["taken"] <= 2 * r["size"] for r in found)
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[source_of[r["doc_id"]]] += r["size"]
        taken[source_of[r["doc_id"]]] += r["taken"]
    targets = _targets(sizes, weights, 1.5, 2)
    for r in found:
        source = source_of[r["doc_id"]]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(targets[source])
    assert all(abs(taken[s] - targets[s]) <= mixing.PART_WORDS for s in sizes)
    assert sum(taken.values()) == round(sum(targets.values()))
    assert mixing.mix_sources(docs.limit(0), table).count() == 0


def _collocations(rows, least, through, top):
    """All phrases counted one by one."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        found, absorbed = [], set()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                absorbed |= {part for part in (phrase[:2], phrase[1:]) if 100 * a >= through * f[part]}
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and phrase not in absorbed:
                score, _, l, r = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
                found.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, totals[lang], -score


def test_collocations_match_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BYTES_AT_ONCE", 50)
    rng, letters = random.Random(4), ["a", "B", "c", "É", "é", " ", "new", "York", "city", "new York", "to be or"]
    rows = [(lang, "".join(rng.choice(letters) + rng.choice([" ", " ", "  ", "\t", ", ", "\r\n", ". "]) for _ in range(rng.randint(0, 60))))
            for lang in ["en"] * 120 + ["de", None] * 30]
    rows += [("en", None), ("fr", ""), ("fr", "..."), ("en", "w" * 5000 + " a b"), ("und", "a b c")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long").repartition(4)
    for top in (7, None):
        found = [tuple(r) for r in collocations.collocations(docs, least=4, top=top).collect()]
        assert sorted(found) == sorted(_collocations(rows, 4, 50, top))
    assert collocations.collocations(docs.limit(0)).count() == 0


def _tokens(text: str, a, b, bytes_a, bytes_b):
    """Tokens of the whole text, walked through from one common end to the next."""
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    data = [[names(i) for i in own] for names, own in zip((bytes_a, bytes_b), ids)]
    if not text or any(b"".join(d) != (" " + text).encode() for d in data):
        return []
    ends = [[sum(map(len, d[:k + 1])) for k in range(len(d))] for d in data]
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append([[i for i, e in zip(own, at) if start < e <= end] for own, at in zip(ids, ends)])
        start = end
    return groups


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabularies")
def test_alignment_matches_whole_texts(spark, prose):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a, b = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json"), SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    a.encode_special_tokens = True
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(x): x for x in seen} | {chr(256 + i): x for i, x in enumerate(x for x in range(256) if x not in seen)}
    bytes_a = lambda i: bytes(letters[c] for c in a.id_to_token(i))
    bytes_b = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    rng = random.Random(5)
    parts = ["the", "Word", " ", "  ", "\n", "\t", "\r", "é", "日本語", "'s", "12", "<|endoftext|>", "</s>", "▁", "\xa0", "\x1c", "😀", "<0x0A>", "..."]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(400)] + [prose(k, 40) for k in range(30)] + [prose(1, 40)] * 5 + [None, ""]
    expected, counts = [], Counter()
    for text in texts:
        groups = _tokens(text or "", a, b, bytes_a, bytes_b)
        links = [(x, y) for own, other in groups for x in own for y in other]
        counts.update(set(links))
        expected.append((groups, links))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, pairs string").repartition(3)
    for at_once in (token_alignment.PAIRS_AT_ONCE, 1 + len(counts) // 3):
        found = {r["doc_id"]: tuple(r)[1:] for r in token_alignment.align_tokens(docs, folder, at_once).collect()}
        for k, (groups, links) in enumerate(expected):
            digest = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
            assert found[k] == (sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), len(links),
                                sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links),
                                hashlib.sha256(digest.encode()).hexdigest() if groups else ""), texts[k]
    assert token_alignment.align_tokens(docs.limit(0), folder).count() == 0
