"""Connected components of a graph held as a table of links.

Each round points every node at the smallest node it knows of, first through
its larger neighbours and then through its smaller ones, until each component
is a star around its smallest node. The number of rounds grows with the
logarithm of the longest path. Minima are aggregated before they are
exchanged, so a node that a third of all links touch costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("u").agg(F.min("v").alias("m"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node, component`` for every node that has a smaller one in its component.

    ``links`` has a row per link between the nodes in columns ``a`` and ``b``
    (any orderable type). ``component`` is the smallest node of the component;
    that node itself, and nodes without links, have no row. Links with a null
    end and links from a node to itself join nothing. An empty table gives an
    empty result.
    """
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = (both.join(_smallest(both), "u").where("v > u")
              .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        down = up.join(_smallest(up), "u")
        links = (down.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                               F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("l"))
                 .select("l.u", "l.v").where("u != v").distinct().checkpoint())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
