"""Connected components of a graph stored as an edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from duecast.functions.expressions import with_columns, aggregate_by
from duecast.llm.corpus import num_partitions_for, stage, ship_package_to_workers
from duecast.operators.joins import join_lookup

EDGE_SCHEMA = "doc_id long, component_id long"
EDGES_PER_TASK = 1_000_000


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each document to the smallest id in its connected component. That id has no row of its own.

    Input and output both use ``EDGE_SCHEMA``; the input is read twice. Each iteration first reduces
    every partition of the edges to star graphs. If there are multiple partitions, the large-star
    and small-star steps of Kiveris et al. (SoCC 2014) then merge stars across them.
    """
    ship_package_to_workers(links.sparkSession)
    while True:
        num_partitions = num_partitions_for(links.count(), links_per_task)
        grouped = with_columns(
            links, share=f"pmod(xxhash64(doc_id, component_id), {num_partitions})"
        ).groupBy("share")
        stars = grouped.applyInArrow(_reduce_partition, EDGE_SCHEMA)
        if num_partitions == 1:
            return stage(stars)
        links = stage(_small_star(stage(_large_star(stage(stars)))))
        if _is_star_forest(links):
            return links


def local_components(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.Table:
    """Return the components of one task's edges as ``EDGE_SCHEMA``, using hooking and pointer jumping."""
    ids, endpoints = np.unique(np.concatenate([src_ids, dst_ids]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = ids[roots] != ids
    return pa.table({"doc_id": ids[is_leaf], "component_id": ids[roots[is_leaf]]})


def _reduce_partition(links: pa.Table) -> pa.Table:
    return local_components(
        links["doc_id"].to_numpy(), links["component_id"].to_numpy()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours = aggregate_by(links, ["doc_id"], least="min(component_id)").toDF(
        "component_id", "least"
    )
    return join_lookup(
        links, stage(min_neighbours), ["component_id"], "left"
    ).selectExpr("doc_id", "coalesce(least, component_id) AS component_id")


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = stage(aggregate_by(links, ["doc_id"], least="min(component_id)"))
    new_edges = join_lookup(links, min_neighbours, ["doc_id"]).selectExpr(
        "if(component_id = least, doc_id, component_id) AS doc_id",
        "least AS component_id",
    )
    return new_edges.distinct()


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr(
        "stack(2, doc_id, true, component_id, false) AS (id, leaf)"
    )
    return (
        aggregate_by(endpoints, ["id"], tangled="bool_or(leaf) AND count(*) > 1")
        .filter("tangled")
        .isEmpty()
    )
