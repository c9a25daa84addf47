"""Near-duplicate embeddings by binary codes of randomly rotated vectors.

Equal vectors are first counted as one. Each vector is then rotated at random, several
times over; the axes that it comes closest to name the groups in which it is compared, so
that close vectors share a group almost surely. Within a group, the signs of a rotated
vector are its code, and a stored factor corrects the inner product of a code with another
vector into an unbiased estimate. Only pairs whose estimate, with its confidence bound,
may reach the threshold are computed exactly, in double precision.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.components import connected_components, stored

#: Share of pairs at the very threshold that may share no group; closer pairs are missed far more rarely.
MISSED = 0.005
#: Vectors compared in one piece; larger groups are split into pieces that meet pairwise.
PIECE = 1024
#: Groups get another axis when they would hold more vectors than this on average.
GROUP = 1024
#: Rows that go to Python at a time, of as many groups as it takes.
ROWS_AT_ONCE = 1024
#: Groups from this size on are estimated by one matrix product each, smaller ones all together.
LARGE = 48
#: Width of the confidence bound, in standard deviations of the estimate.
CONFIDENCE = 4.0


def rotation(size: int, number: int) -> np.ndarray:
    """A random rotation; the same ``number`` gives the same one in every task."""
    q, r = np.linalg.qr(np.random.default_rng([size, number]).normal(size=(size, size)))
    return q * np.sign(np.diag(r))


def _axes(units: np.ndarray, number: int) -> np.ndarray:
    """The signed axis closest to each vector after a rotation."""
    turned = units @ rotation(units.shape[1], number)
    axis = np.abs(turned).argmax(axis=1)
    return 2 * axis + (turned[np.arange(len(turned)), axis] > 0)


def groupings(size: int, axes: int, cosine: float) -> int:
    """How many independent groupings by ``axes`` axes leave at most MISSED of the pairs at ``cosine``
    apart, as tried out on random pairs."""
    rng = np.random.default_rng(size)
    a, b = rng.normal(size=(2, 4000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    norm = np.linalg.norm(b, axis=1, keepdims=True)
    b = cosine * a + math.sqrt(1 - cosine * cosine) * np.divide(b, norm, out=np.zeros_like(b), where=norm > 1e-9)
    together = min(0.999, float((_axes(a, 0) == _axes(b, 0)).mean()) ** axes)
    return max(1, math.ceil(math.log(MISSED) / math.log(1 - together)))


def link_embeddings(vectors: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id and kept.

    Rows are linked when the cosine of their embeddings is at least ``cosine``. ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest vec_id reachable
    by links and ``kept`` marks the row that carries it. Null, empty and zero vectors and
    those with null or non-finite parts link with nothing; only vectors of one length are compared.
    """
    x = F.col("embedding").cast("array<double>")
    usable = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))) & F.exists(x, lambda v: v != 0)
    rows = vectors.select("vec_id", x.alias("embedding"), F.coalesce(usable, F.lit(False)).alias("usable"),
                          F.xxhash64("embedding").alias("h1"), F.xxhash64(F.lit(1), "embedding").alias("h2"))
    same = rows.where("usable").groupBy("h1", "h2").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    same = stored(same, "vectors")
    sizes = same.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).collect()
    plans, rows_in_groups = {}, 0
    for r in sizes:
        axes = max(1, math.ceil(math.log(max(1, r["n"] / GROUP)) / math.log(2 * r["size"]))) if r["size"] > 1 else 1
        plans[r["size"]] = (axes, groupings(r["size"], axes, cosine))
        rows_in_groups = max(rows_in_groups, r["n"])

    found = stored(_compare(_grouped(same, plans), cosine, math.ceil(rows_in_groups / ROWS_AT_ONCE)), "found")
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (same.select("h1", "h2", "id", "copies").join(links, "id", "left")
               .join(components.withColumnRenamed("node", "id"), "id", "left")
               .select("h1", "h2", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id"), F.lit(True).alias("usable")))
    return rows.select("vec_id", "usable", "h1", "h2").join(classes, ["usable", "h1", "h2"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def _grouped(same: DataFrame, plans: dict[int, tuple[int, int]]) -> DataFrame:
    """Each vector once per grouping, with its code, its correction factor and the names of its groups."""

    def groups(batches):
        for batch in batches:
            frame = batch.to_pandas()
            for size, part in frame.groupby(frame["embedding"].map(len)):
                axes, count = plans[size]
                x = np.stack(part["embedding"].to_numpy())
                # Dividing by the largest part first keeps the squares of huge and tiny values in range.
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                names = np.zeros((len(x), count), np.int64)
                for k in range(axes * count):
                    names[:, k // axes] = names[:, k // axes] * (2 * size) + _axes(x, k)
                turned = x @ rotation(size, 10**6)
                codes, factors = np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(size)
                for k in range(count):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(part["id"]), pa.array(part["copies"]), pa.array(np.full(len(x), size)),
                        pa.array(np.full(len(x), k)), pa.array(names[:, k]), pa.array(list(names)),
                        pa.array([v.tobytes() for v in x]), pa.array([c.tobytes() for c in codes]), pa.array(factors),
                    ], names=["id", "copies", "size", "grouping", "name", "names", "unit", "code", "factor"])

    return same.select("id", "copies", "embedding").mapInArrow(groups, (
        "id long, copies long, size long, grouping long, name long, names array<long>, unit binary, code binary, factor double"))


def _compare(grouped: DataFrame, cosine: float, batches: int) -> DataFrame:
    """Links within each group as (id, n_links, root); ``root`` is a vector of the same component.
    The groups of a grouping are dealt to ``batches`` calls."""
    key = ["size", "grouping", "name"]
    grouped = stored(grouped, "groups")
    counts = grouped.groupBy(key).agg(F.count("*").alias("n")).where("n > 1")
    pieces = F.ceil(F.col("n") / PIECE).cast("int")
    own = F.pmod(F.xxhash64("id"), pieces).cast("int")
    met = F.explode(F.sequence(F.lit(0), pieces - 1))
    split = grouped.join(counts, key).withColumn("own", own).withColumn("other", met)
    split = split.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return _links(rows.sort_values(["name", "id"], ignore_index=True), cosine)

    batch = F.pmod(F.xxhash64("name"), F.lit(max(1, batches))).alias("batch")
    return split.drop("n", "other").groupBy("size", "grouping", batch, "low", "high").applyInPandas(compare, "id long, n_links long, root long")


def _links(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    size, grouping = int(rows["size"][0]), int(rows["grouping"][0])
    units = np.frombuffer(b"".join(rows["unit"]), np.float64).reshape(-1, size)
    codes = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    factors = rows["factor"].to_numpy()
    bounds = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factors**2)) / factors / math.sqrt(max(1, size - 1))
    signs /= (math.sqrt(size) * factors)[:, None]
    turned, least = (units @ rotation(size, 10**6)).astype(np.float32), cosine - 1e-6 - bounds
    a, b = _candidates(rows["name"].to_numpy(), signs, turned, least)
    own, low, high = rows["own"].to_numpy(), rows["low"][0], rows["high"][0]
    if low != high:  # pairs within one piece are found where the piece meets itself
        a, b = a[own[a] != own[b]], b[own[a] != own[b]]
    names = np.stack(rows["names"].to_numpy())
    near = np.zeros(len(a), bool)
    for i in range(0, len(a), 1 << 16):
        x, y = a[i:i + (1 << 16)], b[i:i + (1 << 16)]
        near[i:i + (1 << 16)] = np.einsum("ij,ij->i", units[x], units[y]) >= cosine
        # A pair counts in the first grouping that brings it together.
        near[i:i + (1 << 16)] &= ~(names[x, :grouping] == names[y, :grouping]).any(axis=1)
    a, b = a[near], b[near]
    copies, n_links, root = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64), np.arange(len(rows))
    np.add.at(n_links, a, copies[b])
    np.add.at(n_links, b, copies[a])
    while True:
        lowest = np.minimum(root[a], root[b])
        after = root.copy()
        np.minimum.at(after, a, lowest)
        np.minimum.at(after, b, lowest)
        if (after == root).all():
            break
        root = after
    ids, linked = rows["id"].to_numpy(), n_links > 0
    return pd.DataFrame({"id": ids[linked], "n_links": n_links[linked], "root": ids[root[linked]]})


def _candidates(names: np.ndarray, signs: np.ndarray, turned: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows with one name (rows are sorted by it) whose estimated cosine is high enough."""
    starts = np.flatnonzero(np.diff(names, prepend=names[0] - 1))
    sizes, found = np.diff(starts, append=len(names)), []
    for first, size in zip(starts[sizes >= LARGE], sizes[sizes >= LARGE]):
        own = slice(first, first + size)
        x, y = np.nonzero(np.triu(signs[own] @ turned[own].T >= least[own, None], 1))
        found.append((x + first, y + first))
    small = np.flatnonzero(np.repeat(sizes < LARGE, sizes))
    for step in range(1, LARGE):
        x = small[small + step < len(names)]
        x = x[names[x] == names[x + step]]
        if not len(x):
            break
        x = x[np.einsum("ij,ij->i", signs[x], turned[x + step]) >= least[x]]
        found.append((x, x + step))
    return tuple(np.concatenate([np.zeros(0, np.int64), *side]) for side in zip(*found)) if found else (np.zeros(0, np.int64),) * 2
