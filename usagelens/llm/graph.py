"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def component_roots(links: DataFrame, folder: str) -> DataFrame:
    """Per linked id, the smallest id of its component: columns ``id`` and ``root``.

    ``links`` has two columns of ids. In each round every id takes the smallest
    root among its neighbours, then the root of its root, so distances halve.
    Rounds are written under ``folder``, which ends their lineage.
    """
    spark, (left, right) = links.sparkSession, links.columns
    both = links.select(left, right).union(links.select(right, left)).toDF("id", "near").dropDuplicates()
    both.write.parquet(f"{folder}/links")
    both = spark.read.schema(both.schema).parquet(f"{folder}/links")
    roots, done = both.groupBy("id").agg(F.least(F.min("near"), F.col("id")).alias("root")), 0
    while True:
        roots.write.parquet(f"{folder}/{done}")
        roots = spark.read.schema(roots.schema).parquet(f"{folder}/{done}")
        of = roots.select(F.col("id").alias("near"), F.col("root").alias("near_root"))
        nearest = both.join(of, "near").groupBy("id").agg(F.min("near_root").alias("near_root"))
        closer = roots.join(nearest, "id").select("id", F.least("root", "near_root").alias("root"))
        jumped = (closer.join(roots.toDF("root", "further"), "root", "left")
                  .select("id", F.least("root", F.coalesce("further", "root")).alias("root")))
        changed = jumped.join(roots.toDF("id", "before"), "id").where("root < before")
        if changed.isEmpty():
            return roots
        roots, done = jumped, done + 1
