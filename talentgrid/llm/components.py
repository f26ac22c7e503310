"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentgrid.llm.tables import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    ``links`` has two columns of node numbers; direction and repeats do not matter. Links
    are moved onto ever smaller nodes (alternately all larger and all smaller neighbours
    of a node) until every component is a star, in a logarithmic number of rounds.
    """
    a, b = links.columns
    stars = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
                   .where("node != to").distinct())
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return stars.select("node", F.col("to").alias("component")).union(
                stars.select("to", "to")).distinct()
        seen = state
        both = stars.union(stars.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        larger = (both.join(least, "node").where("to > node")
                  .select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct())
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        moved = larger.join(least, "node")
        before, stars = stars, stored(moved.select("node", F.col("least").alias("to"))
                                      .union(moved.where("to != least").select("to", "least")).distinct())
        discard(before)
