"""Connected components of records linked through shared keys.

Records and keys form a bipartite graph.  Each round every key takes the
smallest label among its records and every record the smallest label among
its keys (and its own), until no label changes; labels start as record ids,
so each component ends labelled by its smallest id.  After each round every
record also takes its label's own label (pointer jumping), so a long chain
of linked records needs a number of rounds logarithmic in its length, not
linear.  Both steps are grouped
minimums with map-side combine, so a key shared by a large share of the
records (one email on a third of them) costs one partial row per map task,
and the record-to-key join is left to adaptive skew handling.  Every round's
labels are checkpointed to the session's checkpoint folder, so lineage stays
one round deep and a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has ``node`` (non-NULL, unique); ``edges`` has ``node`` and
    ``key``: nodes sharing a key are linked.  Returns ``node, component``.
    Labels only ever fall, so the rounds end once none of them changes.
    """
    edges = edges.select("node", "key").where(F.col("key").isNotNull()).distinct()
    edges = edges.checkpoint()
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        key_label = edges.join(labels, "node").groupBy("key").agg(F.min("label").alias("klabel"))
        offered = edges.join(key_label, "key").groupBy("node").agg(
            F.min("klabel").alias("offer")
        )
        updated = labels.join(offered, "node", "left").select(
            "node",
            F.least("label", F.coalesce("offer", "label")).alias("label"),
            (F.coalesce("offer", "label") < F.col("label")).alias("_changed"),
        )
        hop = updated.select(F.col("node").alias("_via"), F.col("label").alias("_hop"))
        jumped = updated.join(hop, updated["label"] == hop["_via"], "left").select(
            "node",
            F.least("label", F.coalesce("_hop", "label")).alias("label"),
            F.col("_changed") | F.coalesce(F.col("_hop") < F.col("label"), F.lit(False)),
        ).toDF("node", "label", "_changed").checkpoint()
        changed = jumped.where("_changed").limit(1).count() > 0
        labels = jumped.drop("_changed")
        if not changed:
            return labels.withColumnRenamed("label", "component")
