"""Dropping lines that recur across documents, found with a tree of line templates.

As in log parsing, a line goes down a tree of fixed depth: first by its number of words,
then by its leading words. Fields that look variable (numbers, addresses) are blanked
before. The rest of the line is cut into a few sections, a short line into its words; a template
is the whole line or the line with one section left open, so "Posted by Ann on <*>" and
"Posted by Bob on <*>" meet in one template. Counting templates is a plain aggregation, however many lines share one.
Every template leaves one half of its line closed, so only lines with a common half go on to the templates.

A template recurs if unlike documents have it. Documents are compared by the longest words of
their own lines, those that the fewest documents have. So a long header and footer don't make
pages alike, and copies count once, also where a few words were changed. Lines that only
copies share are left to document deduplication: taking them away would leave unrecognisable
remains.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.components import stored

#: Depth of the tree below the number of words, and sections of the rest of a line.
LEADING_WORDS, SECTIONS = 2, 4
#: Lines with fewer words have single words for sections. Ordinary short sentences often differ in
#: one word, so their open templates must be in so many times as many documents.
SHORT_WORDS, SHORT_TIMES = 12, 3
#: Own lines by which documents are compared, and words of each.
OWN_LINES, OWN_WORDS = 4, 4
#: Common halves are first looked up in so many blocks of 64 bits, which every task gets.
SIEVE_BLOCKS = 1 << 20
#: Documents are alike from this share of common words on.
ALIKE = 0.5
_VARIABLE = re.compile(r"\S*(?:\d|@|://)\S*")
_MARK = re.compile(r"[\d@]|://")
#: Factors of a line's sections in the names of its templates.
_FACTORS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93]


def _has_variable(line: str) -> bool:
    try:
        plain = line.encode("latin-1")  # which has no other digits than these
    except UnicodeEncodeError:
        return _MARK.search(line) is not None
    return len(plain.translate(None, b"0123456789@")) < len(plain) or "://" in line


def line_branches(line: str) -> list[tuple[int, list[int]]]:
    """The templates that a line fits, each filed under a half of the line that it leaves closed; none for a blank line.

    The first template is the whole line. A template can't be in more documents than its half. Only the names of short lines
    with an open word are odd, and those of halves that serve no other templates.
    """
    if _has_variable(line):
        line = _VARIABLE.sub("<*>", line)
    words = line.split()
    if not words:
        return []
    if len(words) < SHORT_WORDS:
        middle, opened = max(LEADING_WORDS, (len(words) + 1) // 2), range(LEADING_WORDS, len(words))
        names = [_name(" ".join([*words[:i], "<?>", *words[i + 1:]])) + 1 for i in opened]
        first, second = (" ".join(part) for part in (words[:middle], words[middle:]))
        whole, node = _name(" ".join(words)), str(len(words))
    else:
        node = f"{len(words)} {' '.join(words[:LEADING_WORDS])}"
        rest, size = words[LEADING_WORDS:], -(-(len(words) - LEADING_WORDS) // SECTIONS)
        sections = [_name(" ".join(rest[i:i + size])) for i in range(0, len(rest), size)]
        middle = (len(sections) + 1) // 2
        # A template is named by the sum of its closed sections, so that the names take little time.
        parts, start = [s * factor for s, factor in zip(sections, _FACTORS)], _name(node)
        total, first = start + sum(parts), start + sum(parts[:middle])
        names = [_even(total - part + 2 * i + 2) for i, part in enumerate(parts)]
        return [(_even(first + 10), [_name(f"{node} {sections}"), *names[middle:]]), (_even(total - first + start + 12), names[:middle])]
    late = max(0, middle - opened.start)
    branches = [(_name(f"{node} {first} <...>"), [whole, *names[late:]])]
    return branches + [(_name(f"{node} <...> {second}") + 1, names[:late])] if names[:late] else branches


def _name(text: str) -> int:
    """An even number from -2**63 on."""
    return (xxhash.xxh64_intdigest(text) & ~1) - 2**63


def _even(number: int) -> int:
    """The same for a number of any size."""
    return (number & 0xFFFFFFFFFFFFFFFE) - 2**63


def _needed(least: int, name: str = "template") -> Column:
    """Number of documents that must have a template, or half of a line."""
    return F.when(F.col(name).bitwiseAND(F.lit(1)) == 1, SHORT_TIMES * least).otherwise(least)


def _longest_words(line: str) -> list[int]:
    words = sorted(line.split(), key=len, reverse=True)
    longest = dict.fromkeys(words[:2 * OWN_WORDS])
    return [_name(w) for w in list(longest if len(longest) >= OWN_WORDS else dict.fromkeys(words))[:OWN_WORDS]]


def drop_recurring_lines(docs: DataFrame, least: int = 3) -> DataFrame:
    """``docs`` with recurring lines taken out of ``text``, and ``dropped_lines``, their numbers from 0.

    A template recurs if ``least`` documents that are unlike each other have it. Its lines stay in the
    document with the smallest doc_id, so nothing is lost from the corpus. A document that
    would have no words left is a copy and stays whole. Blank lines, null texts and rows
    without a doc_id stay as they are too. A column ``dropped_lines`` of the
    input is replaced.
    """
    docs = docs.drop("dropped_lines")
    lines = stored(_lines(docs), "lines")
    halves = lines.select("doc_id", "text_hash", "line", "again", "whole", F.inline("branches"))
    common_halves = stored(halves.where("not again").groupBy("half").agg(F.count("*").alias("n")).where(F.col("n") >= _needed(least, "half")).select("half"), "halves")
    # Stored, since it is read twice.
    named = stored(_sifted(halves, common_halves).join(common_halves, "half").select("doc_id", "text_hash", "line", "again", "whole", F.explode("templates").alias("template")), "named")
    common = stored(named.where("not again").groupBy("template").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
                    .where(F.col("n") >= _needed(least)), "templates")
    shared = stored(named.join(common, "template"), "shared")
    others = F.filter("rarest", lambda x: x["whole"] != F.col("whole"))
    own = F.filter(others, lambda x: x["level"] == F.get(others, F.lit(0))["level"])
    words = F.array_distinct(F.flatten(F.slice(own, 1, OWN_LINES)["words"]))
    places = (shared.where("not again").join(_rarest_lines(lines, shared), ["doc_id", "text_hash"])
              .select("template", "doc_id", F.when(F.size(words) > 0, words).otherwise(F.array(F.lit(0).cast("long"))).alias("words")))
    dropped = (shared.join(_in_unlike_documents(places, least), "template").where("doc_id > first").groupBy("doc_id", "text_hash")
               .agg(F.collect_set("line").alias("dropped_lines"))
               .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "dropped_lines"))
    joined = docs.join(dropped, (docs["doc_id"] == F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_hash")), "left")
    rest = F.when(F.col("dropped_lines").isNotNull(), _without_lines("text", "dropped_lines"))
    changed = joined.withColumn("_rest", F.when(rest.rlike(r"\S"), rest))
    text, none = F.coalesce("_rest", docs["text"]).alias("text"), F.array().cast("array<int>")
    dropped_lines = F.when(F.col("_rest").isNotNull(), F.array_sort("dropped_lines")).otherwise(none)
    return changed.select(*(text if c == "text" else docs[c] for c in docs.columns), dropped_lines.alias("dropped_lines"))


def _sifted(halves: DataFrame, common: DataFrame) -> DataFrame:
    """``halves`` without nearly all that aren't in ``common``, so that few rows have to meet for an exact comparison.

    The sieve has a bit for each remainder of a common half. It doesn't grow beyond its number of blocks.
    """
    name = F.shiftright("half", 1)
    block, bit = F.shiftright(name, 6).bitwiseAND(F.lit(SIEVE_BLOCKS - 1)), name.bitwiseAND(F.lit(63)).cast("int")
    sieve = common.groupBy(block.alias("block")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    return halves.withColumn("block", block).join(F.broadcast(sieve), "block").where(F.getbit("bits", bit) == 1).drop("block", "bits")


def _rarest_lines(lines: DataFrame, shared: DataFrame) -> DataFrame:
    """``rarest``, the lines of each document that the fewest documents have; the longest of equally rare ones first.

    A line is as common as the most common of its templates in ``shared``. Lines are equally rare
    if they have none there, or else if the numbers of documents have the same power of two below them. An exact comparison would let one changed copy decide
    which lines stand for all copies.
    """
    document = ["doc_id", "text_hash"]
    own = lines.select(*document, "line", "again", F.struct((-F.col("size")).alias("size"), "whole", "words").alias("own"))
    both = own.unionByName(shared.select(*document, "line", "again", "n"), allowMissingColumns=True)
    # Lines and their numbers of documents are dealt out by document, so that they move between tasks only once.
    found = both.where("not again").repartition(*document).groupBy(*document, "line").agg(F.max("n").alias("n"), F.max("own").alias("own"))
    rank = F.struct(F.coalesce(F.floor(F.log2("n")), F.lit(0)).alias("level"), "own.size", "own.whole", "own.words")
    return found.groupBy(document).agg(F.slice(F.array_sort(F.collect_set(rank)), 1, OWN_LINES + 1).alias("rarest"))


def _without_lines(text: str, dropped: str) -> Column:
    """A text without some of its lines: what lies between these is copied in whole stretches."""
    borders = F.concat(F.array(F.lit(-1)), F.array_sort(dropped))
    parts = F.struct(F.split(text, "\n").alias("lines"), borders.alias("borders"))

    def kept(x: Column) -> Column:
        lines, borders = x["lines"], x["borders"]
        stretch = lambda k: F.slice(lines, F.get(borders, k) + 2, F.coalesce(F.get(borders, k + 1), F.size(lines)) - F.get(borders, k) - 1)
        return F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(borders) - 1), stretch)), "\n")

    return F.transform(F.array(parts), kept)[0]


def _in_unlike_documents(places: DataFrame, least: int) -> DataFrame:
    """Templates that enough documents have of which no two are alike; ``places`` has template, doc_id and words.

    Each task first picks unlike documents among its own, so that few rows are left to meet, however common a template is.
    """
    own = _pick_unlike(places, least)
    picked = _pick_unlike(own.repartition("template"), least)
    return picked.groupBy("template").agg(F.count("*").alias("n")).where(F.col("n") >= _needed(least)).select("template")


def _pick_unlike(places: DataFrame, least: int) -> DataFrame:
    """In each task and for each template, documents by doc_id that are unlike all those picked before, until there are enough."""

    def pick(batches):
        template, picked = None, []
        for batch in batches:
            words, rows = batch["words"], []
            for i, own in enumerate(batch["template"].to_pylist()):
                if own != template:
                    template, picked, needed = own, [], least * (SHORT_TIMES if own & 1 else 1)
                if len(picked) < needed:
                    found = set(words[i].as_py())
                    if all(len(found & other) < ALIKE * min(len(found), len(other)) for other in picked):
                        picked.append(found)
                        rows.append(i)
            yield batch.take(pa.array(rows, pa.int64()))

    return places.sortWithinPartitions("template", "doc_id").mapInArrow(pick, places.schema)


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line that isn't blank: its length, its longest words, its templates under their halves, and whether the document had it before."""
    schema = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("line", pa.int32()), ("again", pa.bool_()),
                        ("size", pa.int32()), ("words", pa.list_(pa.int64())), ("whole", pa.int64()),
                        ("branches", pa.list_(pa.struct([("half", pa.int64()), ("templates", pa.list_(pa.int64()))])))])

    def parse(batches):
        for batch in batches:
            rows = []
            for doc_id, text_hash, text in zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist(), batch["text"]):
                seen = set()
                for i, line in enumerate(text.as_py().split("\n")):
                    if branches := line_branches(line):
                        whole = branches[0][1][0]
                        rows.append((doc_id, text_hash, i, whole in seen, len(line), _longest_words(line), whole, branches))
                        seen.add(whole)
                if len(rows) >= 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    known = docs.where("doc_id is not null and text is not null")
    return known.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        parse, "doc_id long, text_hash long, line int, again boolean, size int, words array<long>, whole long, "
        "branches array<struct<half: long, templates: array<long>>>")
