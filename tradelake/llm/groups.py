"""Build near-duplicate groups from similarity edges between deduplicated rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelake.operators.components import connected_components
from tradelake.operators.joins import lookup, never_broadcast


def find_duplicate_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the ``component_id`` and ``group_size`` of each node whose group has more than one row.

    Each ``node`` represents a set of exact duplicates, with their count (``copies``) and ``first_id``. Edges run
    from ``node`` to ``parent``. ``component_id`` is the group's minimum id; ``component``, its minimum node, is
    unique even when ids are null or duplicated. Singletons are excluded to keep the result small.
    """
    components = never_broadcast(connected_components(edges, "node", "parent"))
    members = nodes.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    aggregations = [
        F.min("first_id").alias("component_id"),
        F.sum("copies").alias("group_size"),
    ]
    groups = (
        members.groupBy("component").agg(*aggregations).filter(F.col("group_size") > 1)
    )
    return lookup(members, groups, ["component"]).drop("first_id")
