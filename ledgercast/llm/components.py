"""Distributed connected components using iterative graph contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from ledgercast.llm.corpus import LookupTable


def find_connected_components(edges: DataFrame) -> LookupTable:
    """Map each ``node`` in the ``(left, right)`` edges to ``root``, its component's smallest node.

    Each iteration assigns every node to the minimum of itself and its neighbours, then rewrites
    the edges to connect the resulting groups. The first iteration orders nodes by id and later
    ones by a reseeded hash, so even a long chain converges in O(log n) iterations (Bögeholz et
    al., 2020). All steps are aggregations and lookup joins, so high-degree nodes cause no slowdown.
    """
    active_edges = _deduplicate_edges(edges)
    parent_maps = []
    while active_edges.count or not parent_maps:
        sort_key = (
            f"struct(xxhash64(other, {len(parent_maps)}), other)"
            if parent_maps
            else "other"
        )
        parents = LookupTable(
            active_edges.rows.selectExpr(
                "explode(array(left, right)) AS node", "left", "right"
            )
            .selectExpr("node", "explode(array(left, right)) AS other")
            .groupBy("node")
            .agg(expr(f"min_by(other, {sort_key}) AS root"))
        )
        parent_maps.append(parents)
        remapped = remap_column(
            remap_column(active_edges.rows, "left", parents), "right", parents
        )
        active_edges = _deduplicate_edges(remapped)
    components = parent_maps.pop()
    if not parent_maps:
        return components
    for parents in reversed(parent_maps):
        components = LookupTable(remap_column(parents.rows, "root", components))
    min_nodes = LookupTable(
        components.rows.groupBy("root").agg(F.min("node").alias("node"))
    )
    return LookupTable(remap_column(components.rows, "root", min_nodes))


def remap_column(df: DataFrame, column: str, mapping: LookupTable) -> DataFrame:
    """Replace the values in ``column`` using ``mapping``, leaving unmapped values unchanged."""
    if not mapping.count:
        return df
    joined = df.join(mapping.side(column, "_label"), column, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def _deduplicate_edges(edges: DataFrame) -> LookupTable:
    normalized = edges.selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right"
    )
    return LookupTable(normalized.where("left < right").distinct())
