"""Connected components of a graph represented as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paywarden.operators.frames import MOST_BROADCAST_ROWS, join_group_summary
from paywarden.operators.skew import build_skewed_key_condition, salted_left_join
from paywarden.sources.folders import Folder
from paywarden.workspace import saved_with


def _get_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("least"))


def find_connected_components(edges_df: DataFrame, scratch_dir: Folder) -> DataFrame:
    """Rewire edges (``high`` > ``low``) until each node points to its component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), which converge in about log(n) iterations even on a long chain.
    """
    high = F.col("high")
    low = F.col("low")
    min_neighbour = F.col("least")
    edges_df, edge_count = saved_with(
        edges_df, F.count("*"), "edges", within=scratch_dir
    )
    for iteration in count():
        # Large star: replace each edge's low endpoint with that endpoint's minimum neighbour.
        min_neighbours_df = _get_min_neighbours(edges_df).withColumnRenamed(
            "high", "low"
        )
        if edge_count > MOST_BROADCAST_ROWS:
            # The join key becomes skewed: all edges of a component converge on one low endpoint.
            joined_df = salted_left_join(
                edges_df,
                min_neighbours_df,
                ["low"],
                build_skewed_key_condition(edges_df, ["low"]),
                high,
            )
        else:
            joined_df = join_group_summary(edges_df, min_neighbours_df, ["low"])
        large_star_df = joined_df.select(
            high,
            F.coalesce(min_neighbour, low).alias("low"),
            min_neighbour.isNotNull().alias("moved"),
        )
        # Small star: link each node and its other low neighbours to its minimum neighbour.
        small_star_df = join_group_summary(
            large_star_df, _get_min_neighbours(large_star_df), ["high"]
        ).select(
            F.when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
            (F.col("moved") | (low != min_neighbour)).alias("moved"),
        )
        deduplicated_df = small_star_df.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved")
        )
        edges_df, changed_count = saved_with(
            deduplicated_df,
            F.count_if("moved"),
            f"stars-{iteration}",
            within=scratch_dir,
        )
        if not changed_count:
            break
    return edges_df
