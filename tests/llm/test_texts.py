"""Filters on texts: recurring lines, toxicity, quality, benchmark leaks. All texts and insults are made up."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from stationlake.llm import decontamination, labelled, line_templates, quality, toxicity

ODD = [(None, "no id"), (901, None), (902, ""), (903, " \n\n ")]


def test_templates_leave_variable_fields_open():
    line = "posted by {} on {} in the usual section of this board with all comments closed"
    templates = lambda text: {t for _, found in line_templates.line_branches(text) for t in found}
    ann, bob = (templates(line.format(*x)) for x in (("ann", "2020-01-02"), ("bob", "2021-03-04")))
    assert ann & bob and ann != bob
    assert not ann & templates(line.format("ann", "2020-01-02") + " today")
    assert line_templates.line_branches(" \t") == []


def test_variable_fields_are_seen_in_all_scripts():
    assert all(map(line_templates._has_variable, ("año 7", "a@b", "x://y", "١٢ سطر", "строка ५")))
    assert not any(map(line_templates._has_variable, ("", "año x² ½", "a: b / c", "строка")))


def test_lines_with_a_common_template_share_its_half():
    for n in range(1, 40):
        words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(n)]
        halves = {t: half for half, found in line_templates.line_branches(" ".join(words)) for t in found}
        opened = n - line_templates.LEADING_WORDS if n < line_templates.SHORT_WORDS else line_templates.SECTIONS
        assert len(halves) == 1 + max(0, opened)
        for i in range(line_templates.LEADING_WORDS, n):
            changed = line_templates.line_branches(" ".join([*words[:i], "other", *words[i + 1:]]))
            common = [(half, t) for half, found in changed for t in found if t in halves]
            assert len(common) == 1 and halves[common[0][1]] == common[0][0]


def test_few_lines_without_a_common_half_are_moved(spark):
    names = [line_templates._name(f"half {i}") + i % 2 for i in range(20_000)]
    halves = spark.createDataFrame([(half, i) for i, half in enumerate(names)], "half long, line int")
    found = {r["line"] for r in line_templates._sifted(halves, halves.where("line < 500").select("half")).collect()}
    assert found >= set(range(500)) and len(found) < 600
    assert line_templates._sifted(halves, halves.limit(0).select("half")).count() == 0


def test_lines_are_moved_once_to_find_the_rarest(spark):
    lines = spark.createDataFrame([], "doc_id long, text_hash long, line int, again boolean, size int, words array<long>, whole long")
    shared = spark.createDataFrame([], "doc_id long, text_hash long, line int, again boolean, n long")
    plan = line_templates._rarest_lines(lines, shared)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_recurring_lines_go_and_copies_stay(documents, prose):
    footer = "All comments are the property of their authors, page {}."
    rows = [(k, f"{prose(k, 30)}\n{prose(k + 500, 40)}\n{prose(k + 900, 40)}\n{prose(k + 1300, 40)}\n{footer.format(k)}") for k in range(20)]
    copies = [(100 + k, "\n".join(prose(7000 + line, 20) for line in range(6))) for k in range(8)]
    only = [(200 + k, footer.format(k)) for k in range(2)]
    frame = documents(rows + copies + only + ODD)
    found = line_templates.drop_recurring_lines(frame)
    assert found.columns == [*frame.columns, "dropped_lines"]
    texts = {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in found.collect()}
    assert texts[0] == (rows[0][1], [])  # the first document keeps its lines
    assert all(texts[k] == (rows[k][1].rpartition("\n")[0], [4]) for k in range(1, 20))
    assert all(texts[k] == (t, []) for k, t in copies + only + ODD)
    assert line_templates.drop_recurring_lines(documents([])).count() == 0


def test_long_header_and_footer_go_from_short_pages(documents, prose):
    header, footer = ("\n".join(prose(seed + line, 30 + line) for line in range(4)) for seed in (8000, 8100))
    bodies = {k: "\n".join(prose(8200 + 10 * k + line, 5) for line in range(1 + k % 3)) for k in range(12)}
    frame = documents([(k, f"{header}\n{body}\n{footer}") for k, body in bodies.items()])
    texts = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(frame).collect()}
    assert texts == bodies | {0: f"{header}\n{bodies[0]}\n{footer}"}


def test_copies_count_once_and_protect_no_line(documents, prose):
    notice = prose(8500, 20)
    bodies = {k: f"{prose(8600 + k, 30)}\n{prose(8700 + k, 25)}" for k in range(6)}
    bodies |= {100 + k: bodies[5] for k in range(30)}
    # A text with another word changed in each copy, and many copies of one of these.
    lines = [prose(8800 + line, 12 + 6 * line).split() for line in range(5)]
    changed = {200 + k: "\n".join(" ".join("other" if i == k else w for i, w in enumerate(x)) if n else " ".join(x) for n, x in enumerate(lines))
               for k in range(8)}
    changed |= {300 + k: changed[200] for k in range(20)}
    frame = documents([(k, f"{notice}\n{body}") for k, body in bodies.items()] + list(changed.items()))
    texts = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(frame).collect()}
    assert texts == bodies | changed | {0: f"{notice}\n{bodies[0]}"}


def test_short_lines_with_another_name_go(documents, prose):
    names = "Ann Bob Cleo Dan Eve Finn Gus Hal Ida Jon Kim Leo".split()
    bodies = {k: prose(8900 + k, 30) for k in range(12)}
    rows = [(k, f"Posted by {name} on 2020-01-{k + 10}\n{bodies[k]}\nThanks to {name}") for k, name in enumerate(names)]
    # Sentences that differ in one word, but in few documents.
    few = [(100 + k, f"{prose(9000 + k, 30)}\nIt was {word} there") for k, word in enumerate(["cold", "late", "dark", "warm"])]
    texts = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(documents(rows + few)).collect()}
    assert texts == bodies | dict(few) | {0: rows[0][1]}


def test_near_copies_count_once_for_short_lines(documents, prose):
    unlike = [(k, f"{prose(9100 + k, 30)}\nPosted by {name} today") for k, name in enumerate(["Ann", "Bob"])]
    copied = prose(9200, 30).split()
    near = [(10 + k, " ".join("other" if i == k else w for i, w in enumerate(copied)) + f"\nPosted by {prose(k, 1)} today") for k in range(20)]
    texts = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(documents(unlike + near)).collect()}
    assert texts == dict(unlike + near)


def test_long_text_loses_its_lines(documents, prose):
    notices = [prose(9300 + k, 14) for k in range(300)]
    long = "\n".join(f"{prose(9700 + k % 50, 3)} {k}x{k}\n{notices[k % 300]}" for k in range(20_000))
    others = [(k, prose(9800 + k, 40) + "\n" + "\n".join(notices)) for k in range(3)]
    texts = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(documents(others + [(50, long)])).collect()}
    assert texts[0] == others[0][1] and texts[50].split("\n") == long.split("\n")[::2]


def test_patterns_tell_attacks_from_denied_and_reported_ones():
    matcher = toxicity.Grammar(dict.fromkeys(toxicity.INSULTS, toxicity.INSULT)).matcher()
    pattern = lambda text: [toxicity.PATTERNS[p] for *_, p in matcher.clauses(text)]
    assert pattern("Hello. You are an idiot! Bye") == ["direct insult at somebody"]
    assert pattern("Nobody is not an idiot") == ["denied insult at nobody"]
    assert pattern("She said he was an idiot") == ["reported insult at somebody"]
    assert pattern("İ idiotic. unidiotic, a clownfish") == ["direct insult at nobody"] * 2
    assert pattern(None) == pattern("") == pattern("fine words") == []
    assert matcher.score("You are an idiot") > 0.5 > matcher.score("She said: not an idiot") > matcher.score("")


@pytest.fixture(scope="module")
def labelled_texts(spark, documents, prose):
    """Ordinary texts, shouted ones of low quality, and toxic ones with an unknown insult."""
    rng, rows, labels = random.Random(1), [], []
    for k in range(700):
        words, bad, toxic = prose(k, rng.randint(20, 90)).split(), k % 4 == 0, k % 5 == 1
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), "zorblat" + rng.choice("aeiou"))
        rows.append((k, " ".join(w.upper() + "!!" if bad else w for w in words)))
        labels.append((k, int(not bad), int(toxic)))
    labels += [(None, 1, 1), (5, None, None), (10**6, 1, 0), (3, 7, 7)]
    return documents(rows + ODD), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), labels[:700]


def _held_out_accuracy(docs, score, truth, folds, fold):
    rows = docs.select("doc_id", score.alias("s"), labelled.in_fold("doc_id", folds, fold).alias("held_out")).collect()
    assert all(0 <= r["s"] <= 1 for r in rows)
    hits = [(r["s"] >= 0.5) == truth[r["doc_id"]] for r in rows if r["held_out"] and r["doc_id"] in truth]
    return sum(hits) / len(hits)


def test_toxicity_learns_insults(labelled_texts):
    docs, labels, truth = labelled_texts
    grammar = toxicity.fit_grammar(docs, labels, 5, 0)
    assert any("zorblat".startswith(s) for s in grammar.stems)
    assert _held_out_accuracy(docs, toxicity.toxicity("text", grammar), {i: bool(t) for i, _, t in truth}, 5, 0) > 0.97
    clauses = toxicity.toxic_clauses(docs, grammar).where("doc_id = 1").collect()
    assert clauses and all("zorblat" in r["clause"] for r in clauses)
    assert toxicity.fit_grammar(docs.limit(0), labels.limit(0), 5, 0).weights == toxicity.Grammar({}).weights


def test_quality_learns_shouting(labelled_texts, prose):
    docs, labels, truth = labelled_texts
    network = quality.fit_quality(docs, labels, 4, 2)
    assert _held_out_accuracy(docs, quality.quality("text", network), {i: bool(q) for i, q, _ in truth}, 4, 2) > 0.95
    # The whole text counts: shouting after a long quiet beginning is heard.
    quiet = prose(9999, 4000)
    assert network.score(quiet + " " + " ".join(w.upper() + "!!" for w in quiet.split())) < network.score(quiet)


def test_quality_learns_from_long_texts_alone(spark, documents, prose):
    rows = [(k, prose(k, 2500)) for k in range(160)]
    rows = [(k, t if k % 2 else t[:9000] + t[9000:].upper().replace(" ", "!! ")) for k, t in rows]
    assert min(len(t) for _, t in rows) > quality.SAMPLE_CHARACTERS
    labels = spark.createDataFrame([(k, k % 2) for k, _ in rows], "doc_id long, quality int")
    docs = documents(rows)
    network = quality.fit_quality(docs, labels, 4, 2)
    assert _held_out_accuracy(docs, quality.quality("text", network), {k: bool(k % 2) for k, _ in rows}, 4, 2) > 0.9
    untrained = quality.fit_quality(docs.limit(0), labels, 4, 2)
    assert docs.limit(0).select(quality.quality("text", untrained)).count() == 0


def test_leaks_copied_and_paraphrased(spark, documents, prose):
    items = [(k, prose(3000 + k, 14 + 3 * k) + ". " + prose(4000 + k, 4)) for k in range(12)] + [(50, None), (51, "...")]
    rows = [(k, prose(k, 250)) for k in range(60)]
    for k in range(12):
        words = items[k][1].split()
        if k % 2:  # every seventh word is another one
            words = [w if i % 7 else "instead" for i, w in enumerate(words)]
        rows[3 * k] = (3 * k, f"{prose(600 + k, 90 * k)} {' '.join(words)} {prose(700 + k, 50)}")
    benchmark = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    docs = documents(rows + ODD)
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(3 * k, k) for k in range(12)}
    assert decontamination.drop_leaks(docs, benchmark).count() == len(rows) + len(ODD) - 12
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), benchmark).count() == 0


def test_leaks_without_their_last_sentence(spark, documents, prose):
    heads, ends = [prose(3100 + k, 24) for k in range(9)], [prose(4100 + k, 1 + 5 * (k % 3)) for k in range(9)]
    held = [head if k % 2 else f"{head}. {prose(5100 + k, 8)}" for k, head in enumerate(heads)]
    docs = documents([(k, f"{prose(600 + k, 90)} {text}. {prose(700 + k, 50)}") for k, text in enumerate(held)] + [(50, prose(50, 200))])
    benchmark = spark.createDataFrame([(k, f"{head}. {end}.") for k, (head, end) in enumerate(zip(heads, ends))], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, benchmark).collect()} == {(k, k) for k in range(9)}


def test_latent_space_counts_all_documents(documents):
    words = ["zero", "one", "two", "three"]
    texts = [" ".join(["Other", *(words[(k * i) % 4] for i in range(k % 60))]) for k in range(2500)]
    signs = np.array([[1, 0], [0, 1], [1, 1], [1, -1], [0, 0]], np.float32)
    weights, together = decontamination.word_statistics(documents(list(enumerate([*texts, None]))), {w: k for k, w in enumerate(words)}, signs)
    counts = []
    for text in texts:
        known = [words.index(w) for w in text.split()[1:]]
        counts += [[known[i:i + 24].count(k) for k in range(5)] for i in range(0, len(known), 24)]
    assert (together[:4] == (np.array(counts).T @ np.array(counts) @ signs)[:4]).all()
    seen = np.array([sum(w in t.split() for t in texts) for w in words])
    assert np.allclose(weights, np.log((1 + len(texts) + 1) / (1 + seen)) + 0.1)


def test_a_leak_holds_one_of_the_rarest_words():
    items = ["a b c d e f g h i j".split(), "a a a b".split(), "a a a a a a".split()]
    weights = np.arange(10.0)
    index = decontamination.ItemIndex([0, 1, 2], items, [[]] * 3, {w: k for k, w in enumerate("abcdefghij")}, weights,
                                      np.eye(10, dtype=np.float32), np.eye(3, 10, dtype=np.float32))
    # Six of ten words must be there, so one of the five rarest is.
    assert index._rarest == [{5, 6, 7, 8, 9}, {0, 1}, {0}]


def test_words_are_runs_of_word_characters():
    # Every character there is, by itself and among letters.
    characters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    text = " ".join(characters) + "x".join(characters)
    assert decontamination._words(text) == re.findall(r"\w+", text.lower())
    assert decontamination._words(None) == decontamination._words("\n -") == []


def test_words_in_order():
    assert decontamination.in_order("a b c a d".split(), "x a c b a a d".split()) == 4
    assert decontamination.in_order(["a"], []) == 0
