"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickline.sources.tables import fresh_location


def component_roots(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, as columns ``node`` and ``root``.

    ``links`` has two columns of one comparable type; direction, repeats, nulls and
    links of a node to itself don't matter. Alternates large-star and small-star
    steps: each joins links with per-node minima, so no task ever holds the neighbours of
    a node together, and the links left shrink to one per node. Every step is
    written to the shared folder, which cuts the lineage. A root itself has no row.
    """
    spark = links.sparkSession
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )

    def written(frame: DataFrame) -> tuple[DataFrame, tuple]:
        path = fresh_location(spark, "component-links")
        frame.write.parquet(path)
        kept = spark.read.schema(frame.schema).parquet(path)
        mark = kept.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        return kept, tuple(mark)

    def lower_ends(pairs: DataFrame) -> DataFrame:
        """Each node's smallest neighbour."""
        return pairs.groupBy("u").agg(F.min("v").alias("low"))

    edges, mark = written(edges.distinct())
    while mark[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (
            both.where("v > u").join(lower_ends(both), "u")
            .select(F.col("v").alias("u"), F.least("low", "u").alias("v"))
            .union(edges.groupBy("u").agg(F.min("v").alias("v")))
            .distinct()
        )
        small = large.join(lower_ends(large), "u").select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v")
        edges, after = written(small.union(lower_ends(large).toDF("u", "v")).distinct())
        if after == mark:
            break
        mark = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
