"""Connected components of a bipartite graph of records and shared attributes.

Records (for example crashes) link through attribute values (for example vehicle numbers) that
several of them share. Labels start as each record's own id and are propagated by minimum over
record -> value -> record hops, each hop an aggregation; iteration stops when no label changes.
Every round's labels are written as a table under the session's checkpoint folder and read
back, so lineage stays one round long, each round is computed once, and a lost executor only
recomputes the current round. No pairs of records are ever materialised: each value
contributes one row per record it touches.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import job_dir


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """Label each ``node`` of ``edges`` (node, via) with the smallest node of its component.

    Each round takes the minimum label over node -> value -> node hops and then jumps every
    label to its own label's label, so a chain of length L settles in about log2(L) rounds
    rather than L. Labels only ever decrease and always name a node of the same component, so
    at the fixed point every node carries its component's smallest node. Returns
    (``node``, ``component``).

    A value or a label may be shared by very many nodes. Both sides of the joins that look one up
    are therefore read from written tables, which leaves adaptive execution free to split the
    rows of such a key over several tasks. No side is broadcast: the planner goes by the size of the
    files, and their numbers take many times that in memory, again in every round.
    """
    spark = edges.sparkSession
    work = job_dir(spark, "components")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    edges = written(edges.select(node, via).distinct(), "edges")
    # The first round's labels are the nodes themselves, so it needs no look-up of them.
    labelled = edges.withColumn("component", F.col(node))
    labels = None
    for round_number in itertools.count():
        via_min = written(labelled.groupBy(via).agg(F.min("component").alias("_m")), f"values-{round_number}")
        hop = edges.join(via_min.hint("merge"), via).groupBy(node).agg(F.min("_m").alias("_m"))
        if labels is None:
            stepped = hop.select(node, F.col("_m").alias("_c1"), F.col(node).alias("_c0"))
        else:
            stepped = labels.join(hop.hint("merge"), node).select(
                node, F.least("component", "_m").alias("_c1"), F.col("component").alias("_c0")
            )
        stepped = written(stepped, f"stepped-{round_number}")
        if stepped.where(F.col("_c1") != F.col("_c0")).isEmpty():
            return stepped.select(node, F.col("_c1").alias("component"))
        parent = stepped.select(F.col(node).alias("_p"), F.col("_c1").alias("_pc"))
        labels = written(
            stepped.join(parent.hint("merge"), F.col("_c1") == F.col("_p")).select(node, F.least("_c1", "_pc").alias("component")),
            f"labels-{round_number}",
        )
        labelled = edges.join(labels.hint("merge"), node)
