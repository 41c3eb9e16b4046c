"""Connected components of a bipartite graph by label propagation to a fixed point.

Nodes are (group, left id) and (group, right id); every edge joins a left and a right node of
the same group. Each left node starts with its own id as label. A round has two steps:

* propagate: a right node takes the least label of its left neighbours, then a left node the
  least label of its right neighbours (two partial aggregations and two joins);
* shortcut: a left node whose label is the left node ``x`` takes ``x``'s label instead.

A label is always a left node of the same component and never grows, so the rounds stop when
nothing changes, with every node labelled by the least left id of its component. Plain
propagation needs as many rounds as the component's diameter; the shortcut lets a label move
along chains of labels as well as along edges, so long chains resolve in far fewer rounds.
Labels are checkpointed every round (into ``spark.checkpoint.dir``) so the lineage stays short
and a lost executor only recomputes the current round. There is no round limit: the result
is exact or the job keeps iterating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _shortcut(labels: DataFrame, g: list[str], left: str) -> DataFrame:
    """Each node takes the label of its label (the label node always holds a label itself)."""
    hop = labels.select(*[F.col(c).alias("__g_" + c) for c in g], F.col(left).alias("__via"),
                        F.col("label").alias("__hop"))
    cond = [F.col(c).eqNullSafe(F.col("__g_" + c)) for c in g] + [F.col("label") == F.col("__via")]
    return labels.join(hop, cond, "left") \
        .select(*g, left, F.least(F.col("label"), F.coalesce(F.col("__hop"), F.col("label"))).alias("label"))


def bipartite_components(edges: DataFrame, group: Sequence[str], left: str, right: str) -> DataFrame:
    """Rows (group, left, component) for every left node that has an edge."""
    g = list(group)
    e = edges.select(*g, left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()) \
        .distinct().checkpoint()
    labels = e.select(*g, left).distinct().withColumn("label", F.col(left)).checkpoint()
    while True:
        rl = e.join(labels, g + [left]).groupBy(*g, right).agg(F.min("label").alias("label"))
        nl = e.join(rl, g + [right]).groupBy(*g, left).agg(F.min("label").alias("new"))
        propagated = labels.join(nl, g + [left], "left") \
            .select(*g, left, F.least(F.col("label"), F.coalesce(F.col("new"), F.col("label"))).alias("label"))
        shortened = _shortcut(propagated, g, left)
        nxt = shortened.join(labels.select(*g, left, F.col("label").alias("__old")), g + [left]) \
            .select(*g, left, "label", (F.col("label") < F.col("__old")).alias("changed")).checkpoint()
        labels = nxt.drop("changed")
        if nxt.where("changed").limit(1).count() == 0:
            break
    return labels.withColumnRenamed("label", "component")
