"""Connected components of nodes linked through shared keys.

The graph is given as a bipartite edge table ``(node, key)``: two nodes are
linked when they share a key. Pairs of nodes are never materialised, so a key
carried by a third of all nodes costs one grouped minimum, not a quadratic
expansion.

Each node starts labelled with its own id. A round sets every key's label to
the minimum label of its nodes (a grouped min, combined map-side), then every
node's label to the minimum over its keys, and finally jumps each label to the
label of the node it names (pointer jumping), which shortens long chains. The
label of a component's smallest node never changes, so at the fixed point every
node carries the smallest id of its component. Each round's labels are
checkpointed to the session's checkpoint folder, so lineage stays one round deep
and a lost executor costs at most one round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrisk.session import checkpointed

log = logging.getLogger(__name__)


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` for every node of ``edges``; the component is its smallest node.

    ``edges`` has columns ``node`` (bigint) and ``key`` (any type); repeated edges
    change nothing. Raises if
    the labels have not settled after ``max_rounds`` rounds.
    """
    e = checkpointed(edges.select("node", "key"))
    labels = checkpointed(e.select("node").distinct().select("node", F.col("node").alias("label")))
    for round_no in range(1, max_rounds + 1):
        key_label = e.join(labels, "node").groupBy("key").agg(F.min("label").alias("kl"))
        via_keys = e.join(key_label, "key").groupBy("node").agg(F.min("kl").alias("kl"))
        stepped = labels.join(via_keys, "node", "left").select(
            "node", F.least("label", F.coalesce("kl", "label")).alias("label"))
        target = stepped.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        jumped = checkpointed(stepped.join(target, "label", "left").select(
            "node", F.least("label", F.coalesce("jump", "label")).alias("label")))
        changed = jumped.join(labels.withColumnRenamed("label", "before"), "node") \
            .where(F.col("label") != F.col("before")).count()
        labels = jumped
        log.info("connected components: round %d changed %d labels", round_no, changed)
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"connected components did not settle in {max_rounds} rounds")
