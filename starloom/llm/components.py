"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import work_dir


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Link neighbours of each node ``a`` to the least of them and ``a``.

    With ``larger``, those above ``a``; else ``a`` itself and those below it.
    ``edges`` has a > b in each row. Least neighbours are found by a partial
    aggregate, so a node with very many neighbours isn't gathered anywhere.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy(F.col("a").alias("n")).agg(F.least("n", F.min("b")).alias("least"))
    near = edges.join(least, edges["a"] == least["n"])
    if larger:
        linked = near.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        linked = near.select("b", "least").toDF("a", "b").unionByName(least.toDF("a", "b"))
    return linked.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``edges`` (a, b: long).

    A component's name is its least node. Each pass hangs nodes on lower
    ones until every node hangs on the least it can reach; passes grow with
    the logarithm of the longest chain. Passes are stored, so a lost executor
    costs one pass at most. Rows with a null or with a = b link nothing.
    """
    spark = edges.sparkSession
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        at = work_dir(spark, "components")
        edges.write.parquet(at)
        edges = spark.read.parquet(at)
        # Two different edge sets agree in both figures only by a hash collision.
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
        edges = _star(_star(edges, larger=True), larger=False)
    least = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.toDF("node", "component").unionByName(least)
