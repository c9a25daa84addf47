"""Documents whose sets of word shingles are nearly equal, found with signature trees.

1. Equal sets are joined into one. Names that similar sets share almost surely (smallest
   values under random orders) gather the rest into families.
2. Every member is compared with the first document of its family. In a family of near
   copies this links all of them, in time that grows with their number only.
3. Where members remain that are not linked to the first one, they are compared with each
   other and with those linked members that can be close enough, judged by their distance to
   the first document. A signature tree does this: its nodes hold the combined bitmaps and
   the size range of their documents, and two nodes are opened only if their documents
   could have enough shingles in common.

All links are decided on the whole sets. Only connections are returned, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.components import connected_components, stored
from stationlake.llm.shingles import Shingler, mixed, names, names_needed

#: Texts and shingles worked on at a time.
TEXTS_AT_ONCE, SHINGLES_AT_ONCE = 256, 1 << 17
#: Documents and shingles of a family in one piece of a tree; pieces meet pairwise.
PIECE_DOCUMENTS, PIECE_SHINGLES = 256, 1 << 20
#: Children of a tree node.
FANOUT = 8


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles and component_id.

    Two documents are linked when 100 * intersection >= ``percent`` * union of their
    shingle sets. ``component_id`` is the smallest doc_id that links lead to, the document's
    own included. Null and empty texts have no shingles and link with nothing. Rows without
    a doc_id get their shingles counted and stay alone.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(_signatures(docs, words, names_needed(percent / 100)), "signatures")
    same = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("h1", "h2")
            .agg(F.min(F.struct("doc_id", "names")).alias("first"))
            .select("h1", "h2", "first.doc_id", "first.names"))

    named = same.select("doc_id", F.posexplode("names").alias("place", "name"))
    named = stored(named, "names")
    first = named.groupBy("place", "name").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    families = connected_components(named.join(first, ["place", "name"]).select(F.col("doc_id").alias("a"), "b"))

    members = same.select("doc_id", "h1", "h2").join(families.withColumnRenamed("node", "doc_id"), "doc_id")
    sets = stored(_sets(docs.join(members, "doc_id"), words), "sets")
    links = connected_components(_links(sets, percent))

    final = same.select("h1", "h2", "doc_id").join(links.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    final = final.select("h1", "h2", F.coalesce("component", "doc_id").alias("component_id"))
    known = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    rows = signed.select("doc_id", "n_shingles", F.when(known, F.col("h1")).alias("h1"), F.when(known, F.col("h2")).alias("h2"))
    return rows.join(final, ["h1", "h2"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the smallest doc_id.

    Documents without words or without a doc_id stay. Rows that repeat one doc_id are one
    document: they stay if any of them does.
    """
    linked = link_documents(docs, words, percent).where("doc_id is not null")
    dropped = (linked.groupBy("doc_id").agg(F.max(F.col("component_id") == F.col("doc_id")).alias("kept"))
               .where("not kept").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def _digest(values: np.ndarray) -> tuple[int, int]:
    """Two numbers that equal sets share."""
    return tuple(int(mixed(values + np.uint64(k)).sum(dtype=np.uint64).view(np.int64)) for k in (1, 2))


def _signatures(docs: DataFrame, words: int, count: int) -> DataFrame:
    def sign(batches):
        shingler = Shingler(words)

        def rows(ids, sets):
            found = iter(names([s for s in sets if len(s)], count) if any(map(len, sets)) else ())
            digests = [_digest(s) for s in sets]
            return pa.RecordBatch.from_arrays([
                pa.array(ids, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([d[0] for d in digests], pa.int64()), pa.array([d[1] for d in digests], pa.int64()),
                pa.array([next(found) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "h1", "h2", "names"])

        for batch in batches:
            ids, sets, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids.append(doc_id)
                sets.append(shingler.shingles(text.as_py()))
                size += len(sets[-1])
                if size >= SHINGLES_AT_ONCE:
                    yield rows(ids, sets)
                    ids, sets, size = [], [], 0
            if ids:
                yield rows(ids, sets)

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, h1 long, h2 long, names array<long>")


def _sets(members: DataFrame, words: int) -> DataFrame:
    """The shingles of family members as bytes. A row of the same id with another text is left out."""

    def sets(batches):
        shingler = Shingler(words)
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(i, TEXTS_AT_ONCE)
                found = [shingler.shingles(t.as_py()) for t in some["text"]]
                kept = [len(s) > 0 and _digest(s)[0] == h for s, h in zip(found, some["h1"].to_pylist())]
                yield pa.RecordBatch.from_arrays([
                    some["component"].filter(pa.array(kept)), some["doc_id"].filter(pa.array(kept)),
                    pa.array([len(s) for s, k in zip(found, kept) if k], pa.int64()),
                    pa.array([s.tobytes() for s, k in zip(found, kept) if k], pa.binary()),
                ], names=["family", "doc_id", "n", "shingles"])

    return members.select("component", "doc_id", "h1", "text").mapInArrow(
        sets, "family long, doc_id long, n long, shingles binary")


def _common(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two sorted sets share."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents which links within the families connect."""
    first = sets.where("doc_id = family").select("family", F.col("shingles").alias("first")).dropDuplicates(["family"])
    first = stored(first, "first")  # a plain table on this side lets Spark split the join of a large family

    def near_first(batches):
        for batch in batches:
            shares = []
            for own, other in zip(batch["shingles"], batch["first"]):
                a, b = np.frombuffer(own.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                common = _common(a, b)
                union = len(a) + len(b) - common
                shares.append((100 * common >= percent * union, 1 - common / union))
            yield pa.RecordBatch.from_arrays([
                batch["family"], batch["doc_id"], pa.array([s[0] for s in shares]), pa.array([s[1] for s in shares]),
            ], names=["family", "doc_id", "linked", "distance"])

    measured = stored(sets.join(first, "family").select("family", "doc_id", "shingles", "first")
                      .mapInArrow(near_first, "family long, doc_id long, linked boolean, distance double"), "measured")
    direct = measured.where("linked").select(F.col("doc_id").alias("a"), F.col("family").alias("b"))

    # Jaccard distance is a metric: a linked member this much closer to the first one is too far from all others.
    least = measured.where("not linked").groupBy("family").agg(F.min("distance").alias("least"))
    reach = F.col("least") - (1 - percent / 100) - 1e-9
    left = measured.join(least, "family").where(~F.col("linked") | (F.col("distance") >= reach)).select("family", "doc_id")
    left = stored(sets.join(left.distinct(), ["family", "doc_id"]), "left")
    sizes = left.groupBy("family").agg(F.greatest(F.count("*") / PIECE_DOCUMENTS, F.sum("n") / PIECE_SHINGLES).alias("pieces"))
    split = left.join(sizes, "family").withColumn("pieces", F.ceil("pieces").cast("int"))
    split = split.withColumn("own", F.pmod(F.xxhash64("doc_id"), "pieces").cast("int"))
    split = split.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
    split = split.select("family", "doc_id", "n", "shingles", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        return tree_links(rows["doc_id"].to_numpy(), [np.frombuffer(s, np.uint64) for s in rows["shingles"]], percent)

    return direct.unionAll(split.groupBy("family", "low", "high").applyInPandas(search, "a long, b long"))


def tree_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> pd.DataFrame:
    """Links (a, b) among some documents, without those between documents already connected."""
    order = sorted(range(len(sets)), key=lambda k: (len(sets[k]), ids[k]))
    ids, sets = ids[order], [sets[k] for k in order]
    levels = _tree(sets)
    a = b = np.zeros(1, np.int64)
    for depth in range(len(levels) - 1, -1, -1):
        bitmaps, smallest, largest, surplus = levels[depth]
        fits = (a <= b) & (100 * largest[a] >= percent * smallest[b]) & (100 * largest[b] >= percent * smallest[a])
        a, b = a[fits], b[fits]
        keep = np.zeros(len(a), bool)
        for i in range(0, len(a), 4096):
            x, y = a[i:i + 4096], b[i:i + 4096]
            bits = np.bitwise_count(bitmaps[x] & bitmaps[y]).sum(axis=1, dtype=np.int64)
            most = np.minimum(np.minimum(largest[x], largest[y]), bits + np.minimum(surplus[x], surplus[y]))
            # intersection / union >= p  <=>  (1 + p) * intersection >= p * (sum of both sizes)
            keep[i:i + 4096] = (100 + percent) * most >= percent * (smallest[x] + smallest[y])
        a, b = a[keep], b[keep]
        if depth:
            below = len(levels[depth - 1][1])
            a, b = (np.repeat(a * FANOUT, FANOUT**2) + np.tile(np.repeat(np.arange(FANOUT), FANOUT), len(a)),
                    np.repeat(b * FANOUT, FANOUT**2) + np.tile(np.arange(FANOUT), FANOUT * len(b)))
            inside = (a < below) & (b < below)
            a, b = a[inside], b[inside]
    root, found = list(range(len(sets))), []

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    for x, y in zip(a.tolist(), b.tolist()):
        if x != y and (p := top(x)) != (q := top(y)):
            common = _common(sets[x], sets[y])
            if 100 * common >= percent * (len(sets[x]) + len(sets[y]) - common):
                root[max(p, q)] = min(p, q)
                found.append((ids[x], ids[y]))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def _tree(sets: list[np.ndarray]) -> list[tuple[np.ndarray, ...]]:
    """Levels from the documents up to one root: bitmaps, smallest and largest size, and how many
    shingles of a document at most share their bit with another one of it."""
    width = 1 << max(8, int(4 * np.median([len(s) for s in sets])).bit_length())
    width = min(width, 1 << 15)
    bitmaps = np.zeros((len(sets), width // 64), np.uint64)
    for row, values in zip(bitmaps, sets):
        bits = values % np.uint64(width)
        np.bitwise_or.at(row, (bits // 64).astype(np.int64), np.uint64(1) << (bits % np.uint64(64)))
    sizes = np.array([len(s) for s in sets], np.int64)
    levels = [(bitmaps, sizes, sizes, sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64))]
    while len(levels[-1][1]) > 1:
        bitmaps, smallest, largest, surplus = levels[-1]
        starts = np.arange(0, len(smallest), FANOUT)
        levels.append((np.bitwise_or.reduceat(bitmaps, starts), np.minimum.reduceat(smallest, starts),
                       np.maximum.reduceat(largest, starts), np.maximum.reduceat(surplus, starts)))
    return levels
