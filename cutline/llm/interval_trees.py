"""Merkle trees whose nodes are labelled with the interval of leaf ranks they cover.

Nested intervals replace parent and child pointers. A node's ancestors are the nodes whose intervals contain its own,
and its siblings are the children covering the rest of its parent's interval. All nodes on a level, except the last in
each tree, cover the same number of leaves. Dividing a rank by that number gives a bucket, which turns the containment
check into an equi-join.

The root contains every leaf, so joining leaves to all their ancestors would skew an entire tree into one task. Levels
are processed in bands instead. A node is joined only to its ancestors within a band, each of which covers at most one
block of such nodes, and it inherits the rest of its path from the highest of them.
"""

import math
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    element_at,
    expr,
    flatten,
    inline,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cutline.execution import stack
from cutline.llm.staging import checkpoint
from cutline.operators.scenarios import expand_scenarios

BLOCK_NODES = 256
# Inclusion proof schema: the left and right sibling digests at each step from a node to the root.
PROOF_TYPE = "array<struct<left: array<string>, right: array<string>>>"
_NODE_COLUMNS = ["lo", "hi", "digest"]


def combine_digests(digests: Column) -> Column:
    """Return the SHA-256 hash of the concatenated lowercase hex digests."""
    return sha2(array_join(digests, ""), 256)


def _build_parent_nodes(nodes_col: str, fanout: int) -> Column:
    """Build the array of parent nodes from an array of consecutive nodes on one level."""

    def build_parent(siblings: Column) -> Column:
        children = transform(
            siblings,
            lambda child: struct(*(child[name].alias(name) for name in _NODE_COLUMNS)),
        )
        fields = (
            siblings[0]["lo"],
            element_at(siblings, -1)["hi"],
            combine_digests(siblings["digest"]),
            children,
        )
        return struct(
            *(
                value.alias(name)
                for value, name in zip(
                    fields, [*_NODE_COLUMNS, "children"], strict=True
                )
            )
        )

    group_starts = sequence(lit(1), size(nodes_col), lit(fanout))
    return transform(
        transform(group_starts, lambda start: F.slice(nodes_col, start, fanout)),
        build_parent,
    )


class MerkleForest:
    """A set of Merkle trees built from a materialized DataFrame of leaves.

    Each leaf has a `tree` id, that tree's `n_leaves`, its rank `lo` within the tree and a `digest`. Until only the root
    remains, each group of `fanout` consecutive nodes gets a parent, even if the last group has just one node.
    `max_leaves` is the leaf count of the largest tree.
    """

    def __init__(
        self,
        leaves: DataFrame,
        max_leaves: int,
        fanout: int,
        block_nodes: int = BLOCK_NODES,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.fanout = fanout
        height = next(
            n_levels for n_levels in count() if fanout**n_levels >= max_leaves
        )
        band_height = max(1, round(math.log(block_nodes, fanout)))
        self.bands = [
            range(base + 1, min(base + band_height, height) + 1)
            for base in range(0, height, band_height)
        ]

        self.leaves = leaves.select(
            "tree", "n_leaves", "lo", (col("lo") + 1).alias("hi"), "digest"
        )
        self.band_nodes, child_nodes = [], self.leaves
        for band in self.bands:
            self.band_nodes.append(checkpoint(self._grow(child_nodes, band)))
            child_nodes = self.band_nodes[-1].filter(col("level") == band[-1])

    def _bucket(self, level: int) -> Column:
        return expr(f"lo DIV {self.fanout**level}")

    def _grow(self, child_nodes: DataFrame, band: range) -> DataFrame:
        """Build all levels of a band in one shuffle, as each block of child nodes determines its ancestors there."""
        blocks = child_nodes.groupBy("tree", "n_leaves", self._bucket(band[-1])).agg(
            sort_array(collect_list(struct(*_NODE_COLUMNS))).alias(
                f"level_{band[0] - 1}"
            )
        )
        for level in band:
            blocks = blocks.withColumn(
                f"level_{level}", _build_parent_nodes(f"level_{level - 1}", self.fanout)
            )
        levels = [
            {
                "level": level,
                "nodes": when(
                    col("n_leaves") > self.fanout ** (level - 1), col(f"level_{level}")
                ),
            }
            for level in band
        ]
        return expand_scenarios(blocks, levels).select(
            "tree", "n_leaves", "level", inline("nodes")
        )

    def nodes(self) -> DataFrame:
        """Return every node with its `tree`, `level`, `digest` and the leaf rank interval `[lo, hi)` it covers."""
        nodes = stack([self.leaves.withColumn("level", lit(0)), *self.band_nodes])
        return nodes.select("tree", "n_leaves", "level", *_NODE_COLUMNS)

    def roots(self) -> DataFrame:
        return (
            self.nodes()
            .filter(col("hi") - col("lo") == col("n_leaves"))
            .select("tree", "digest")
        )

    def proofs(
        self, queries: DataFrame, root_proofs: DataFrame | None = None
    ) -> DataFrame:
        """Return the inclusion `proof` for each distinct `tree` and leaf rank `lo`.

        `root_proofs` optionally provides, per tree, the proof steps to append after its root.
        """
        return self._climb(queries.select("tree", "lo"), 0, root_proofs)

    def _climb(
        self, queries: DataFrame, band_index: int, root_proofs: DataFrame | None
    ) -> DataFrame:
        """Build proofs for nodes directly below a band. Intervals never partly overlap, so `lo` identifies a node."""
        if band_index == len(self.bands):
            return (
                queries.withColumn("proof", array().cast(PROOF_TYPE))
                if root_proofs is None
                else queries.join(root_proofs, "tree")
            )
        band = self.bands[band_index]
        query_lo = col("lo")
        top_bucket = self._bucket(band[-1])
        next_level = band[-1] + 1
        top_nodes = queries.select(
            "tree", (top_bucket * self.fanout ** band[-1]).alias("lo")
        ).distinct()
        upper_proofs = self._climb(top_nodes, band_index + 1, root_proofs).withColumns(
            {"level": lit(next_level), "bucket": top_bucket}
        )

        bucket = array(*map(self._bucket, band))[col("level") - band[0]].alias("bucket")
        span = struct("lo", "hi").alias("span")
        ancestors = self.band_nodes[band_index].select(
            "tree", "level", bucket, span, "children"
        )
        join_keys = [
            {"level": level, "bucket": self._bucket(min(level, band[-1]))}
            for level in (*band, next_level)
        ]
        left = F.filter("children", lambda child: child["hi"] <= query_lo)[
            "digest"
        ].alias("left")
        right = F.filter("children", lambda child: child["lo"] > query_lo)[
            "digest"
        ].alias("right")
        steps = coalesce("proof", array(struct(left, right))).alias("steps")
        return (
            expand_scenarios(queries, join_keys)
            .join(
                stack([ancestors, upper_proofs.drop("lo")]), ["tree", "level", "bucket"]
            )
            .filter(
                (col("level") == next_level)
                | ((col("span.lo") <= query_lo) & (query_lo < col("span.hi")))
            )
            .groupBy("tree", "lo")
            .agg(
                flatten(
                    sort_array(collect_list(struct("level", steps)))["steps"]
                ).alias("proof")
            )
        )
