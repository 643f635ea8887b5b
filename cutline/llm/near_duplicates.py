"""Near-duplicate detection using a chosen-path similarity join (Christiani, Pagh and Sivertsen, 2018).

In each of many independent trees, a node picks a token of the MinHash signature and partitions its documents into one
child per token value. Similar sets tend to share a child. Small nodes are compared exhaustively, large ones are split
further, and the number of trees is derived from the target recall. Every link is verified on the full shingle sets.

Splitting would never break up a large cluster of near duplicates, and comparing all its pairs has quadratic cost. Such
a cluster is *probed* instead: it is randomly partitioned into small chunks, twice, and compared only within chunks.
Links are merged into connected components (*classes*), whose members need no further comparison with each other, and
single-class nodes are dropped. A node's largest class is its *bulk*, and the remaining members are its *rim*. Nodes
with the same bulk class across all trees form a *family*: that class plus all their rims. A family is compared as a
single node once its rim is small. Families with large nodes are probed again as long as that halves their rims, and
are split further otherwise. Probing only adds links, so it does not reduce recall.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cutline.execution import create_small_df, repartition_by_keys, stack
from cutline.llm.batches import iter_groups
from cutline.llm.components import (
    LINK_SCHEMA,
    connected_components,
    find_component_roots,
)
from cutline.llm.corpus import filter_kept_documents, texts_by_id
from cutline.llm.shingles import (
    PROFILE_SCHEMA,
    SIGNATURE_TOKENS,
    pairwise_intersection_sizes,
    profiles,
    shingle_sets,
)
from cutline.llm.staging import (
    is_broadcastable,
    skew_join,
    prepare_join_side,
    salt_expr,
    checkpoint,
    checkpoint_narrow,
)

# Nodes are first evaluated after `_TRUNK` tokens, then every `_STRIDE` tokens; each evaluation requires a shuffle.
_TRUNK, _STRIDE = 4, 3
# Most large nodes break up within this many splits, so these splits use a low fanout.
_NARROW_BRANCHINGS = 2
# A rim of up to this many chunks is small: comparing it exhaustively costs no more than probing or splitting it.
_SMALL_RIM_CHUNKS = 4
# Long documents add extra weight to a node's size, which bounds the memory needed to compare the node.
_SHINGLES_PER_WEIGHT = 2000
_ROWS_PER_BATCH, _TILES_PER_BATCH = 10_000, 1000
_MEMBER_COLUMNS = ["node", "doc_id", "weight"]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for linking documents.

    `recall` is the probability of finding a pair exactly at the threshold, no matter how often its nodes are
    split. More similar pairs, and pairs in smaller nodes, have a much lower false negative rate.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    leaf_size: int = 256
    seed: int = 0

    def __post_init__(self):
        if not (
            0.3 <= self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.leaf_size > 0
        ):
            raise ValueError(
                "need a threshold from 0.3 to 1, a recall between 0 and 1, and positive sizes"
            )

    def fanout(self, depth: int) -> int:
        """Return the number of branches needed for a pair at the threshold to share one in expectation.

        Deeper levels also cover pairs whose signatures happen to agree less, so depth does not reduce recall.
        """
        min_agreement = max(self._agreeing_but_for(1 / 10), 1) / SIGNATURE_TOKENS
        return max(
            2,
            math.ceil(
                (self.threshold if depth < _NARROW_BRANCHINGS else min_agreement)
                ** -_STRIDE
            ),
        )

    def _agreement_chances(self) -> np.ndarray:
        """Return the binomial PMF of the number of matching signature tokens for a pair at the threshold."""
        total, p = SIGNATURE_TOKENS, self.threshold
        return np.array(
            [
                math.comb(total, k) * p**k * (1 - p) ** (total - k)
                for k in range(total + 1)
            ]
        )

    def _agreeing_but_for(self, miss_fraction: float) -> int:
        """Return the `(1 - recall) * miss_fraction` quantile of the matching token count for pairs at the threshold."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) * miss_fraction
            )
        )

    @property
    def fewest_agreeing(self) -> int:
        """Minimum matching tokens for a pair to be verified. This cutoff uses 0.1% of the false negative budget."""
        return self._agreeing_but_for(1 / 1000)

    @property
    def n_trees(self) -> int:
        agreement = np.linspace(0, 1, SIGNATURE_TOKENS + 1)
        hit_prob = 1.0
        for depth in reversed(range(SIGNATURE_TOKENS)):
            hit_prob = 1 - (1 - agreement**_STRIDE * hit_prob) ** self.fanout(depth)
        miss_prob = 1 - agreement**_TRUNK * hit_prob
        agreement_pmf = self._agreement_chances()
        miss_prob[: self.fewest_agreeing] = 1
        return next(
            trees
            for trees in count(1)
            if agreement_pmf @ miss_prob**trees <= 1 - self.recall
        )


def _descend(members: DataFrame, branches: int, levels: int) -> DataFrame:
    """Route each member down `branches` paths. The path so far selects the next token, whose value selects the child."""
    members = members.withColumn("branch", explode(sequence(lit(1), lit(branches))))
    members = members.withColumn("node", xxhash64("node", "branch"))
    for level in range(levels):
        # Successive levels sample from different quarters of the signature, so no token is reused.
        token_index = (
            pmod("node", lit(SIGNATURE_TOKENS // _TRUNK)) * _TRUNK + level
        ).cast("int")
        members = members.withColumn(
            "node", xxhash64("node", col("signature")[token_index])
        )
    return members.drop("branch", "signature")


def _build_tiles(members: DataFrame, leaf_size: int) -> DataFrame:
    """Build tiles: `ids` lists of bounded weight that pair every rim member with every other member of its node.

    The rim and bulk are split into chunks, and each tile combines a rim chunk with one other chunk. Different trees
    often produce duplicate tiles.
    """
    n_rim, n_bulk = (ceil(col(name) / leaf_size) for name in ("rim", "bulk"))
    doc_hash = xxhash64("doc_id")
    in_bulk = col("in_bulk")
    own_chunk = when(in_bulk, n_rim + pmod(doc_hash, n_bulk)).otherwise(
        pmod(doc_hash, n_rim)
    )
    other_chunks = sequence(lit(0), when(in_bulk, n_rim).otherwise(n_rim + n_bulk) - 1)
    return (
        members.select(
            "node",
            "doc_id",
            own_chunk.alias("own"),
            explode(other_chunks).alias("other"),
        )
        .filter(col("own") != col("other"))
        .groupBy("node", least("own", "other"), greatest("own", "other"))
        .agg(sort_array(collect_list("doc_id")).alias("ids"))
        .filter(size("ids") > 1)
        .select("ids")
    )


def _deal(tiles: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each distinct tile to its documents' rows, partitioned by tile and sorted by tile and id."""
    assignments = tiles.distinct().select(xxhash64("ids").alias("tile"), "ids")
    assignments = prepare_join_side(
        assignments.select("tile", explode("ids").alias("doc_id"))
    )
    partitioned = repartition_by_keys(
        rows.join(assignments, "doc_id").select("tile", *rows.columns), "tile"
    )
    return partitioned.sortWithinPartitions("tile", "doc_id")


def _compare_signatures(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Prune tiles to groups of cross-class candidate matches using signatures, before any text is shuffled."""
    min_matches = similarity.fewest_agreeing
    threshold = similarity.threshold - 1e-9

    def iter_candidate_groups() -> Iterator[np.ndarray]:
        for columns in iter_groups(batches):
            ids, classes, sizes, signatures = map(np.array, columns)
            class_ids, counts = np.unique(classes, return_counts=True)
            rim, signatures = np.flatnonzero(
                classes != class_ids[counts.argmax()]
            ), signatures.astype(np.int16)
            matches = np.array(
                [(signatures == signatures[row]).sum(axis=1) for row in rim]
            ).reshape(-1, len(ids))
            ratio = np.minimum(sizes[rim, None], sizes) / np.maximum(
                sizes[rim, None], sizes
            )
            rows, cols = np.nonzero(
                (matches >= min_matches)
                & (ratio >= threshold)
                & (classes[rim, None] != classes)
            )
            roots = find_component_roots(len(ids), rim[rows], cols)
            yield from (ids[roots == root] for root in np.unique(roots[cols]))

    for batch in batched(iter_candidate_groups(), _TILES_PER_BATCH):
        yield pa.record_batch({"ids": pa.array(batch, pa.list_(pa.int64()))})


def _compare_sets(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's full shingle sets pairwise and emit the fewest links that connect similar documents."""
    numer, denom = Fraction(similarity.threshold).limit_denominator().as_integer_ratio()

    def iter_links() -> Iterator[tuple[int, int]]:
        for ids, texts in iter_groups(batches):
            sets = shingle_sets(texts, similarity.shingle_words)
            overlap = pairwise_intersection_sizes(sets)
            sizes = np.array([len(shingles) for shingles in sets])
            roots = find_component_roots(
                len(ids),
                *np.nonzero(
                    denom * overlap >= numer * (sizes[:, None] + sizes - overlap)
                ),
            )
            yield from (
                (doc_id, ids[root])
                for doc_id, root in zip(ids, roots, strict=True)
                if doc_id != ids[root]
            )

    for batch in batched(iter_links(), _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*batch, strict=True)), ["doc_id", "parent"])


def _with_pivots(members: DataFrame) -> DataFrame:
    """Drop singleton nodes and use each node's smallest id as its `family`, since no classes exist yet."""
    salted = members.withColumn("salt", salt_expr(members, "doc_id"))
    pivot = when(F.count("*") > 1, F.min("doc_id")).alias("family")
    pivots = (
        salted.groupBy("node")
        .agg(pivot, collect_set("salt").alias("salt"))
        .dropna(subset="family")
    )
    return salted.join(
        pivots.withColumn("salt", explode("salt")), ["node", "salt"]
    ).drop("salt")


def _build_probe_tiles(
    members: DataFrame, leaf_size: int, min_nodes: float, attempt: int
) -> DataFrame:
    """Build tiles by splitting families into random chunks, each including the family's representative document.

    A document that shares at least `min_nodes` nodes with others is assigned to two tiles, regardless of cluster size:
    one from its most frequent family, and one from its second most frequent family if it is also frequent there. This
    connects families that belong to the same cluster.
    """
    first = col("ranked")[0]
    second = get("ranked", 1)
    top_families = array(
        first, when(2 * second["count"] >= min_nodes, second).otherwise(first)
    )["family"]
    assignments = checkpoint_narrow(
        members.filter(col("doc_id") != col("family"))
        .repartition("doc_id")
        .groupBy("doc_id", "weight", "family")
        .count()
        .groupBy("doc_id", "weight")
        .agg(
            sort_array(collect_list(struct("count", "family")), asc=False).alias(
                "ranked"
            ),
            F.sum("count"),
        )
        .filter(col("sum(count)") >= min_nodes)
        .select("doc_id", "weight", posexplode(top_families).alias("cut", "family"))
        .withColumn("cut", xxhash64("family", "cut", lit(attempt)))
    )
    chunk_counts = assignments.groupBy("cut").agg(
        ceil(F.sum("weight") / leaf_size).alias("n_chunks")
    )
    return (
        skew_join(assignments, chunk_counts, "cut", "doc_id")
        .groupBy("family", "cut", pmod(xxhash64("cut", "doc_id"), "n_chunks"))
        .agg(
            sort_array(array_append(collect_list("doc_id"), col("family"))).alias("ids")
        )
        .select("ids")
    )


def _find_mixed_nodes(members: DataFrame) -> DataFrame:
    """Return the nodes that contain multiple classes, with their `family` and their `bulk` and `rim` weights."""
    return (
        members.groupBy("node", "class")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("node")
        .agg(
            max_by("class", struct("weight", "class")).alias("family"),
            F.max("weight").alias("bulk"),
            (F.sum("weight") - F.max("weight")).alias("rim"),
        )
        .filter("rim > 0")
    )


class _SimilarityJoin:
    """Similarity join over distinct shingle sets. `stars` maps each document to the smallest id in its current class."""

    def __init__(self, sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig):
        weight = least(
            ceil(col("n_shingles") / _SHINGLES_PER_WEIGHT), lit(similarity.leaf_size)
        )
        self.sets = sets.withColumns(
            {"node": lit(similarity.seed).cast("long"), "weight": weight}
        )
        self.texts = texts.withColumn("text", col("text").cast("binary"))
        self.similarity = similarity
        self.stars = create_small_df(sets.sparkSession, [], LINK_SCHEMA)

    def _link(self, tiles: DataFrame) -> None:
        """Verify each tile's candidate pairs on their full shingle sets and merge the classes of those that match."""
        links = _deal(tiles, self.texts).mapInArrow(
            partial(_compare_sets, similarity=self.similarity), LINK_SCHEMA
        )
        self.stars = connected_components(stack([self.stars, checkpoint_narrow(links)]))

    def _classified(self, rows: DataFrame) -> DataFrame:
        parents = broadcast(self.stars) if is_broadcastable(self.stars) else self.stars
        return (
            rows.join(parents, "doc_id", "left")
            .withColumn("class", coalesce("parent", "doc_id"))
            .drop("parent")
        )

    def _families(self, members: DataFrame, nodes: DataFrame) -> DataFrame:
        """Merge each family into one node, with the total weight (`held`) and largest rim (`widest`) of its tree nodes.

        The bulk is read directly from the class, which avoids collecting a large class again from every tree.
        """
        rims = skew_join(
            members, nodes.select("node", "family"), "node", "doc_id"
        ).filter("class != family")
        classes = self._classified(self.sets.select("doc_id", "weight")).withColumn(
            "family", col("class")
        )
        bulks = skew_join(
            classes, nodes.select("family").distinct(), "family", "doc_id"
        )
        node = col("family").alias("node")
        in_bulk = (col("class") == col("family")).alias("in_bulk")
        deduped = checkpoint_narrow(
            stack([rims, bulks]).select(node, "doc_id", "weight", in_bulk).distinct()
        )

        member_weights = deduped.selectExpr(
            "node", "if(in_bulk, weight, 0) AS bulk", "if(in_bulk, 0, weight) AS rim"
        )
        node_weights = nodes.select(
            node, (col("bulk") + col("rim")).alias("held"), col("rim").alias("widest")
        )
        sums = (F.sum(name).alias(name) for name in ("bulk", "rim", "held"))
        totals = (
            stack([member_weights, node_weights])
            .groupBy("node")
            .agg(*sums, F.max("widest").alias("widest"))
        )
        return skew_join(deduped, totals, "node", "doc_id")

    def _leaves(self, members: DataFrame) -> Iterator[DataFrame]:
        """Yield the nodes to compare exhaustively, probing or splitting large nodes until none remain."""
        leaf_size = self.similarity.leaf_size
        depth = 0
        prev_oversized = math.inf
        rim = col("rim")
        rim_limit = _SMALL_RIM_CHUNKS * leaf_size
        for attempt in count(1):
            members = self._classified(members.select(*_MEMBER_COLUMNS))
            nodes = checkpoint_narrow(_find_mixed_nodes(members))
            families = self._families(members, nodes)
            is_done = rim <= rim_limit
            pending_rims = families.filter(~is_done & ~col("in_bulk"))
            n_pending, n_oversized = pending_rims.agg(
                F.count("*"), count_if(col("widest") > rim_limit)
            ).first()
            should_probe = 0 < n_oversized <= prev_oversized / 2
            prev_oversized = n_oversized
            if not should_probe:
                # A family that never breaks up only gains rows, so compare it exhaustively once that is cheaper.
                is_done |= ceil(rim / leaf_size) * (rim + col("bulk")) <= col("held")
            yield families.filter(is_done)
            if not n_pending:
                return

            unfinished = families.filter(
                ~is_done & (col("doc_id") == col("node"))
            ).selectExpr("node AS family")
            members = checkpoint_narrow(
                skew_join(
                    members,
                    skew_join(nodes, unfinished, "family", "node"),
                    "node",
                    "doc_id",
                )
            )
            if should_probe:
                self._link(_build_probe_tiles(members, leaf_size, 1, attempt))
                continue
            yield members.filter(rim <= rim_limit).withColumn(
                "in_bulk", col("class") == col("family")
            )
            if (
                to_split := members.filter(rim > rim_limit).select(*_MEMBER_COLUMNS)
            ).isEmpty():
                return
            with_signatures = to_split.join(
                self.sets.select("doc_id", "signature"), "doc_id"
            )
            members = checkpoint_narrow(
                _descend(with_signatures, self.similarity.fanout(depth), _STRIDE)
            )
            depth = depth + 1

    def run(self) -> DataFrame:
        """Run the join and return star graphs with the same connected components as the full similarity graph."""
        similarity = self.similarity
        n_trees = self.similarity.n_trees
        members = checkpoint_narrow(
            _with_pivots(_descend(self.sets, n_trees, _TRUNK).select(*_MEMBER_COLUMNS))
        )
        self._link(
            _build_probe_tiles(
                members,
                similarity.leaf_size,
                n_trees * similarity.threshold**_TRUNK / 2,
                0,
            )
        )

        tiles = _build_tiles(stack(self._leaves(members)), similarity.leaf_size)
        signatures = self._classified(self.sets).select(
            "doc_id", "class", "n_shingles", "signature"
        )
        compare = partial(_compare_signatures, similarity=similarity)
        self._link(_deal(tiles, signatures).mapInArrow(compare, "ids array<long>"))
        return self.stars


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest id in the document's connected component, and `kept` is true for that id.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Documents are linked if the Jaccard similarity
    of their shingle sets, as 64-bit hashes, is at least the threshold. A text with fewer words than a shingle forms a
    single shingle. Null, empty and blank texts are never linked. Identical sets are deduplicated before the join. Ids
    are handled as in `corpus.deduplicate_by_id`, and empty input gives empty output.
    """
    texts = texts_by_id(docs)
    compute_profiles = partial(
        profiles, size=similarity.shingle_words, seed=similarity.seed
    )
    profiled = checkpoint(texts.mapInArrow(compute_profiles, PROFILE_SCHEMA))
    min_id = when(F.count("*") > 1, F.min("doc_id")).alias("set_id")
    duplicate_sets = (
        profiled.filter("n_shingles > 0").groupBy("digest").agg(min_id).dropna()
    )
    profiled = skew_join(profiled, duplicate_sets, "digest", "doc_id", "left")
    profiled = checkpoint(
        profiled.withColumn("set_id", coalesce("set_id", "doc_id")).drop("digest")
    )

    components = _SimilarityJoin(
        profiled.filter("n_shingles > 0 AND doc_id = set_id"), texts, similarity
    ).run()
    roots = components.withColumnRenamed("doc_id", "set_id")
    component_id = coalesce("parent", "set_id")
    return skew_join(
        profiled.drop("signature"), roots, "set_id", "doc_id", "left"
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, preserving all columns."""
    return filter_kept_documents(docs, find_near_duplicates(docs, similarity))
