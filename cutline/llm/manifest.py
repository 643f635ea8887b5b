"""Merkle manifest of a dataset (Merkle, 1987): a root digest over all rows and a short inclusion proof per row.

Each row is a leaf. The leaves of each group, such as a language, are sorted by id under a subroot, so a group can be
published or compared independently. The root is computed from the subroots, sorted by group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    flatten,
    lit,
    octet_length,
    sha2,
    struct,
    transform,
    when,
)

from cutline.execution import stack
from cutline.llm.interval_trees import BLOCK_NODES, MerkleForest, combine_digests
from cutline.llm.staging import (
    skew_join,
    checkpoint,
    checkpoint_narrow,
    unique_column_name,
)
from cutline.operators.numbering import add_row_index

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[str] = FIELDS) -> Column:
    """Return the SHA-256 of a row's fields as strings, each encoded as `<UTF-8 byte count>:<value>` or `-` if null."""
    values = (col(name).cast("string") for name in fields)
    encoded = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(field, lit("-")) for field in encoded)), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf and its inclusion proof. Return null for a null leaf."""
    root = aggregate(
        proof,
        leaf,
        lambda acc, step: combine_digests(
            concat(step["left"], array(acc), step["right"])
        ),
    )
    return when(leaf.isNotNull(), root)


def sibling_digests(proof: Column) -> Column:
    """Flatten a proof into its sibling digests, ordered bottom-up and left to right."""
    return flatten(transform(proof, lambda step: concat(step["left"], step["right"])))


class Manifest:
    """Merkle trees over a DataFrame with a `doc_id` column. Texts are read once and never shuffled.

    Every row is a leaf, including duplicates and rows with a null id. Null and empty values hash differently in every
    field. Null ids and groups sort first, groups sort by their UTF-8 bytes, and ties on id are broken by digest.
    Columns other than `fields` and `group_by` are ignored. Empty input has no entries, and its `root` is None.
    """

    def __init__(
        self,
        docs: DataFrame,
        fields: Sequence[str] = FIELDS,
        group_by: str = "lang",
        fanout: int = 2,
        block_nodes: int = BLOCK_NODES,
    ):
        # Wrap the group in a struct to make the join key null-safe.
        group = struct(col(group_by).alias("name")).alias("group")
        hashed = checkpoint(
            docs.select(group, "doc_id", leaf_digest(fields).alias("digest"))
        )
        ranked, _ = add_row_index(hashed, ["group", "doc_id", "digest"], "rank")
        # Use the global rank of a tree's first leaf as its id, so trees sort in group order.
        trees = checkpoint_narrow(
            ranked.groupBy("group").agg(
                F.min("rank").alias("tree"), count("*").alias("n_leaves")
            )
        )
        self._leaves = skew_join(ranked, trees, "group", "rank").withColumn(
            "lo", col("rank") - col("tree")
        )
        self._forest = MerkleForest(
            self._leaves,
            trees.agg(F.max("n_leaves")).first()[0] or 0,
            fanout,
            block_nodes,
        )

        self._trees, n_trees = add_row_index(
            trees.join(self._forest.roots(), "tree"), ["tree"], "lo"
        )
        subroots = self._trees.withColumns({"tree": lit(0), "n_leaves": lit(n_trees)})
        self._crown = MerkleForest(subroots, n_trees, fanout, block_nodes)
        self.root: str | None = self._crown.roots().agg(F.max("digest")).first()[0]

    def subroots(self) -> DataFrame:
        """Return one row per `group` with its `n_leaves` and `subroot`."""
        return self._trees.select(
            col("group.name").alias("group"), "n_leaves", col("digest").alias("subroot")
        )

    def nodes(self) -> DataFrame:
        """Return every node up to the subroots with its `level`, `digest` and global rank range [`lo`, `hi`)."""
        bounds = ((col("tree") + col(bound)).alias(bound) for bound in ("lo", "hi"))
        return self._forest.nodes().select("level", *bounds, "digest")

    def entries(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Return each row's global `rank`, `leaf`, `subroot`, `root` and `proof`, optionally filtered to `doc_ids`."""
        leaves = (
            self._leaves
            if doc_ids is None
            else self._leaves.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        )
        subroot_proofs = self._trees.join(
            self._crown.proofs(self._crown.leaves).drop("tree"), "lo"
        ).select("tree", "proof")
        subroots = self._trees.select("tree", col("digest").alias("subroot"))
        return (
            skew_join(leaves, subroots, "tree", "rank")
            .join(self._forest.proofs(leaves, subroot_proofs), ["tree", "lo"], "left")
            .withColumns({"leaf": col("digest"), "root": lit(self.root).cast("string")})
            .select("doc_id", "rank", "leaf", "subroot", "root", "proof")
        )


def diff_manifest(
    entries: DataFrame, docs: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the rows that differ from the manifest: `doc_id`, the expected `leaf` and the actual `found_leaf`.

    Removed rows have a null `found_leaf` and added rows a null `leaf`. If an id has several new rows, the smallest
    digest is reported. An unchanged row is not a difference, no matter how many times it occurs.
    """
    expected = entries.select("doc_id", "leaf", lit(True).alias("is_listed"))
    actual = docs.select(
        "doc_id", leaf_digest(fields).alias("leaf"), lit(False).alias("is_listed")
    )
    unmatched_side = when(
        F.min("is_listed") == F.max("is_listed"), F.min("is_listed")
    ).alias("is_listed")
    compared = stack([expected, actual]).groupBy("doc_id", "leaf").agg(unmatched_side)
    unmatched = checkpoint_narrow(compared.dropna(subset="is_listed"))
    added = (
        unmatched.filter("NOT is_listed")
        .groupBy("doc_id")
        .agg(F.min("leaf").alias("found_leaf"))
    )
    return unmatched.filter("is_listed").drop("is_listed").join(added, "doc_id", "full")


def verify_manifest(
    entries: DataFrame, docs: DataFrame, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Add `folded_root`, recomputed from each entry's current row, and `verified`, true if it matches `root`.

    The entries may come from a previously stored manifest. Removed rows have a null `folded_root`. Existing columns
    with the output names are overwritten.
    """
    changes = diff_manifest(entries, docs, fields).dropna(subset="leaf")
    change_col = unique_column_name(entries, "change")
    joined = skew_join(
        entries,
        changes.select("leaf", struct("found_leaf").alias(change_col)),
        "leaf",
        "rank",
        "left",
    )
    current_leaf = when(col(change_col).isNull(), col("leaf")).otherwise(
        col(change_col)["found_leaf"]
    )
    recomputed = joined.withColumn(
        "folded_root", fold(current_leaf, col("proof"))
    ).drop(change_col)
    return recomputed.withColumn("verified", col("folded_root").eqNullSafe(col("root")))
