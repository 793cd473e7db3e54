"""Group near-duplicate documents using an LSH forest over MinHash signatures.

Documents with identical shingle sets are deduplicated first. The forest then buckets similar
documents into leaves of bounded size. Each task compares the full shingle sets within one leaf and
emits at most one edge per document, so pairs are never materialised. To limit how often each text
is shuffled, the comparison runs in three passes:

1. Each document is sent to just one of its leaves, along with the most central document of that
   region. This connects all copies of one original, however many there are.
2. Every leaf that still spans more than one group is compared in full.
3. Regions that were split into several leaves are resolved exactly by :mod:`paywarden.llm.crowds`.
   Leaf size therefore affects only the cost, and no edge within a region is lost.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paywarden.llm.batches import temp_column_name
from paywarden.llm.crowds import build_remaining_comparisons
from paywarden.llm.lsh_forest import ForestParams, build_forest_leaves
from paywarden.llm.minhash import build_shingle_sets, cluster_by_jaccard, sketch
from paywarden.operators.components import find_connected_components
from paywarden.operators.frames import (
    join_group_summary,
    broadcast_if_small,
    first_per_key,
)
from paywarden.operators.skew import build_skewed_key_condition, salted_left_join
from paywarden.sources.folders import Folder
from paywarden.workspace import saved, saved_with, get_shared_folder


def _find_leaf_edges(leaf: pa.Table, width: int, percent: int) -> pa.Table:
    leaf = leaf.sort_by("doc_id")
    doc_ids = leaf["doc_id"].to_numpy()
    roots = cluster_by_jaccard(build_shingle_sets(leaf["text"], width), percent)
    duplicate_indices = np.flatnonzero(roots != np.arange(len(doc_ids)))
    return pa.table(
        {"high": doc_ids[duplicate_indices], "low": doc_ids[roots[duplicate_indices]]}
    )


def _explode_members(leaves: DataFrame, *columns: Column | str) -> DataFrame:
    return leaves.select(F.explode("ids").alias("doc_id"), *columns)


def _with_group_ids(members: DataFrame, components: DataFrame) -> DataFrame:
    joined = members.join(components, F.col("doc_id") == F.col("high"), "left")
    return joined.select(*members.columns, F.coalesce("low", "doc_id").alias("group"))


def _with_region_centres(leaves: DataFrame, centrality: DataFrame) -> DataFrame:
    """Add the ``centre`` (most central document) of each leaf's region.

    An original collides with its copies in more trees than they do with each other, so the most
    central document is the one with the largest total region size (``crowding``).
    """
    scored_members = _explode_members(leaves, "region").join(centrality, "doc_id")
    centres = scored_members.groupBy("region").agg(
        F.max(F.struct("crowding", "doc_id")).alias("centre")
    )
    return join_group_summary(leaves, centres, ["region"], "inner")


def _build_centre_leaves(leaves: DataFrame, centrality: DataFrame) -> DataFrame:
    """Assign each document to its leaf with the highest-scoring centre, and add that centre."""
    candidates = _explode_members(
        _with_region_centres(leaves, centrality), "centre", "region", "leaf"
    )
    best_leaves = candidates.groupBy("doc_id").agg(
        F.max(F.struct("centre", "region", "leaf")).alias("best")
    )
    doc_and_centre = F.explode(F.array("doc_id", "best.centre.doc_id")).alias("doc_id")
    return (
        best_leaves.filter("doc_id != best.centre.doc_id")
        .select("best.leaf", doc_and_centre)
        .distinct()
    )


def _get_multi_group_leaf_members(
    leaves: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the members of leaves that span more than one of the groups found so far."""
    members = _with_group_ids(_explode_members(leaves, "leaf"), components)
    leaf_window = Window.partitionBy("leaf")
    flagged = members.withColumn(
        "mixed", F.min("group").over(leaf_window) != F.max("group").over(leaf_window)
    )
    return flagged.filter("mixed").select("leaf", "doc_id").distinct()


def _get_split_region_members(leaves: DataFrame, centrality: DataFrame) -> DataFrame:
    """Return the members of split regions. Regions with the same centre share a ``crowd`` id."""
    split_regions = (
        leaves.groupBy("region").count().filter("count > 1").select("region")
    )
    split_leaves = _with_region_centres(
        join_group_summary(leaves, split_regions, ["region"], "inner"), centrality
    )
    return _explode_members(
        split_leaves, F.col("centre.doc_id").alias("crowd")
    ).distinct()


def _find_duplicate_components(
    texts: DataFrame,
    sketches: DataFrame,
    leaves: DataFrame,
    width: int,
    percent: int,
    forest: ForestParams,
    scratch_dir: Folder,
) -> DataFrame:
    """Map each linked document (``high``) to the smallest id in its component (``low``)."""
    region_sizes = _explode_members(leaves, "region_size").groupBy("doc_id")
    centrality = region_sizes.agg(F.sum("region_size").alias("crowding"))
    centrality, num_candidates = saved_with(
        centrality, F.count("*"), "crowding", scratch_dir
    )
    candidates = texts.join(
        broadcast_if_small(centrality.select("doc_id"), num_candidates),
        "doc_id",
        "left_semi",
    )
    candidates = saved(
        first_per_key(candidates, ["doc_id"], [F.xxhash64("text")]),
        "texts",
        scratch_dir,
    )

    def compare_leaf(leaf: pa.Table) -> pa.Table:
        return _find_leaf_edges(leaf, width, percent)

    def find_edges(members: DataFrame) -> DataFrame:
        grouped = members.join(candidates, "doc_id").groupBy("leaf")
        return grouped.applyInArrow(compare_leaf, "high long, low long")

    centrality = broadcast_if_small(centrality, num_candidates)
    centre_edges = find_edges(_build_centre_leaves(leaves, centrality))
    components = find_connected_components(
        centre_edges, scratch_dir / "centres"
    ).select("high", "low")
    leaf_edges = find_edges(
        _get_multi_group_leaf_members(
            leaves, broadcast_if_small(components, num_candidates)
        )
    )
    components = find_connected_components(
        components.union(leaf_edges), scratch_dir / "whole-leaves"
    ).select("high", "low")
    split_members = _with_group_ids(
        _get_split_region_members(leaves, centrality),
        broadcast_if_small(components, num_candidates),
    )
    split_members = saved(
        split_members.join(sketches["doc_id", "n_shingles"], "doc_id"),
        "crowds",
        scratch_dir,
    )
    remaining = build_remaining_comparisons(
        split_members, candidates, width, percent, forest, scratch_dir
    )
    if remaining is not None:
        components = find_connected_components(
            components.union(find_edges(remaining)), scratch_dir / "whole-regions"
        ).select("high", "low")
    return broadcast_if_small(components, num_candidates)


def near_duplicate_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 75,
    forest: ForestParams = ForestParams()
) -> DataFrame:
    """Assign each document in ``docs`` (integer doc_id, text) to a near-duplicate group.

    A document's shingles are its distinct sequences of ``width`` words, split on ASCII whitespace
    with A-Z lower-cased; a shorter text is a single shingle. Two documents are linked if their
    full shingle sets have a Jaccard similarity of at least ``percent``. There are no false
    positives; see :class:`ForestParams` for the probability of a false negative.

    The result has doc_id, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component) and ``kept`` (true for the document with that id). Null texts and texts without
    words are never linked. Rows with a null id are dropped. Rows sharing an id are deduplicated,
    keeping the text with the smallest hash. Other columns are ignored.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        F.isnotnull("doc_id")
    )
    raw_sketches = texts.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        sketch("text", width, forest.digits()).alias("sketch"),
    )
    sketches = first_per_key(raw_sketches, ["doc_id"], ["text_hash"]).select(
        "doc_id", "sketch.*"
    )
    with get_shared_folder(docs.sparkSession).scratch("near-duplicates") as scratch_dir:
        sketches = saved(sketches, "sketches", scratch_dir)
        unique_sketches = first_per_key(
            sketches.filter("n_shingles > 0"), ["digest"], ["doc_id"]
        )
        unique_sketches, num_unique = saved_with(
            unique_sketches, F.count("*"), "originals", scratch_dir
        )
        leaves = saved(
            build_forest_leaves(unique_sketches, num_unique, forest),
            "leaves",
            scratch_dir,
        )
        components = _find_duplicate_components(
            texts, unique_sketches, leaves, width, percent, forest, scratch_dir
        )
        groups = _with_group_ids(unique_sketches, components).select("digest", "group")
        doc_digests = sketches.drop("signature")
        is_skewed = build_skewed_key_condition(doc_digests, ["digest"])
        component_id = F.coalesce("group", "doc_id")
        result = salted_left_join(
            doc_digests, groups, ["digest"], is_skewed, F.col("doc_id")
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        )
        return saved(result, "near-duplicate-groups")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Return the documents that :func:`near_duplicate_groups` keeps, with all their columns.

    Rows sharing an id are deduplicated. Rows with a null id belong to no group and are all kept.
    """
    groups = near_duplicate_groups(docs, **options)
    id_counts = docs.groupBy("doc_id").count().join(groups, "doc_id")
    duplicates = id_counts.filter("NOT kept OR count > 1").select("doc_id", "kept")
    metrics = F.struct(F.count("*"), F.count_if("kept"))
    duplicates, (num_duplicates, num_repeated_ids) = saved_with(
        duplicates, metrics, "near-duplicate-ids"
    )
    temp_column = temp_column_name()
    join_condition = F.col("doc_id") == F.col(temp_column)
    ids = broadcast_if_small(
        duplicates.select(F.col("doc_id").alias(temp_column)), num_duplicates
    )
    unique_docs = docs.join(ids, join_condition, "left_anti")
    if not num_repeated_ids:
        return unique_docs
    ids = broadcast_if_small(
        duplicates.filter("kept").select(F.col("doc_id").alias(temp_column)),
        num_repeated_ids,
    )
    repeated_docs = docs.join(ids, join_condition, "left_semi")
    return unique_docs.union(
        first_per_key(repeated_docs, ["doc_id"], [F.xxhash64("text")])
    )
