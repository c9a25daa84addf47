"""Connected components of a graph that lies in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.session import new_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame``, written once to shared storage and read back, which also ends its lineage."""
    path = new_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link to another one; ``links`` has columns a and b.

    ``component`` is the smallest node that can be reached. In each step every node joins its
    smallest neighbour and the links are redrawn between what is left, which at least halves
    the nodes, so long chains take few steps too. Links with a null end are left out.
    """
    links, steps = links.where("a <> b"), []
    while True:
        links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
        if links.isEmpty():
            break
        ends = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joined = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
        joined = stored(joined.select("node", F.least("node", "b").alias("component")), "joined")
        steps.append(joined)
        for end in ("a", "b"):
            new = joined.select(F.col("node").alias(end), F.col("component").alias("to"))
            links = links.join(new, end).drop(end).withColumnRenamed("to", end)
        links = links.where("a <> b")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = steps.pop()
    while steps:
        last = found.select(F.col("node").alias("component"), F.col("component").alias("final"))
        found = steps.pop().join(last, "component", "left").select("node", F.coalesce("final", "component").alias("component"))
    return found
