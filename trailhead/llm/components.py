"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailhead.llm.frames import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links`` (``a, b``); a component is named by its smallest id.

    Each round passes the smallest name over every link, then replaces names by
    the names of their bearers, until nothing changes.  Names are stored
    between rounds.
    """
    both = stored(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                  .distinct(), "links")
    names = stored(both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")), "components")
    while True:
        offered = (both.join(names.select(F.col("id").alias("b"), "component"), "b")
                   .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("offered")))
        passed = stored(names.join(offered, "id")
                        .select("id", F.least("component", "offered").alias("component"),
                                (F.col("offered") < F.col("component")).alias("changed")), "components")
        if not passed.where("changed").head(1):
            return names
        of_name = passed.select(F.col("id").alias("component"), F.col("component").alias("next"))
        names = stored(passed.join(of_name, "component").select("id", F.col("next").alias("component")), "components")
