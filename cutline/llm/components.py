"""Connected components by alternating star steps (Kiveris et al., 2014), with union-find within each partition."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, posexplode

from cutline.llm.staging import skew_join, checkpoint_narrow

LINK_SCHEMA = "doc_id long, parent long"
LINKS_PER_TASK = 500_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given edges `(left[i], right[i])` over `range(n_nodes)`."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _contract_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if pairs := [np.c_[batch["doc_id"], batch["parent"]] for batch in batches]:
        ids, endpoints = np.unique(np.concatenate(pairs), return_inverse=True)
        roots = ids[find_component_roots(len(ids), *endpoints.reshape(-1, 2).T)]
        yield pa.record_batch(
            {"doc_id": ids[ids != roots], "parent": roots[ids != roots]}
        )


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no document has multiple parents, or both a parent and a child."""
    endpoints = links.select(
        posexplode(array("doc_id", "parent")).alias("is_parent", "id")
    )
    is_unresolved = (count("*") > 1) & (F.min("is_parent") == 0)
    return (
        not endpoints.groupBy("id")
        .agg(is_unresolved.alias("unsettled"))
        .filter("unsettled")
        .count()
    )


def connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Link each non-root document to the smallest id in its connected component.

    `links` should be materialized, with each row linking a `doc_id` to a smaller `parent`. Links are partitioned by
    the larger id, so a component's root is never a hot key.
    """
    n_partitions = links.count() // links_per_task + 1
    while True:
        links = checkpoint_narrow(
            links.repartition(n_partitions, "doc_id").mapInArrow(
                _contract_links, LINK_SCHEMA
            )
        )
        if _is_star_forest(links):
            return links
        grandparents = (
            links.groupBy("doc_id").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        new_parent = coalesce("grandparent", "parent").alias("parent")
        links = skew_join(links, grandparents, "parent", "doc_id", "left").select(
            "doc_id", new_parent
        )
