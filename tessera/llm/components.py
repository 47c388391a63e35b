"""Connected components of a graph given as pairs of linked ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches.

    ``links`` has long columns ``a`` and ``b`` in any order; repeated links and links
    of an id to itself do no harm, rows with a null do not count.  Returns ``id`` and
    ``component``, one row for each id that reaches a smaller one.

    Each round points the larger neighbours of every id at its smallest neighbour,
    then does the same with the smaller ones, until each component is a star around
    its smallest id.  The number of links never grows, and no neighbour list is ever
    gathered: a hub's links meet one row holding its smallest neighbour.
    """
    links = stored(_links(links.where(F.col("a") != F.col("b")), F.greatest("a", "b"), F.least("a", "b")), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("hub"))
        links = _links(both.where("low > high").join(smallest, "high"), F.col("low"), F.col("hub")).unionByName(
            smallest.where("hub < high").select("high", F.col("hub").alias("low"))).distinct()
        smallest = links.groupBy("high").agg(F.min("low").alias("hub"))
        links = _links(links.join(smallest, "high"), F.col("low"), F.col("hub")).unionByName(
            smallest.select("high", F.col("hub").alias("low"))).distinct()
        links = stored(links, "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("id"), F.col("low").alias("component"))
        state = now


def _links(rows: DataFrame, high, low) -> DataFrame:
    return rows.select(high.alias("high"), low.alias("low")).where("high > low").distinct()
