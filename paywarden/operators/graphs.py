"""Graph-based fraud analysis over customers, shared devices and merchants.

Customers are linked through devices without materialising all customer pairs or collecting
adjacency lists. Iterations are checkpointed to the shared folder, which keeps query plans small
and limits recomputation after an executor loss to one step.
"""

from collections import deque
from contextlib import ExitStack
from functools import partial
from itertools import count, cycle

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from paywarden.functions.rows import explode_rows, is_true
from paywarden.operators.components import find_connected_components
from paywarden.operators.frames import join_group_summary, broadcast_if_small
from paywarden.session import get_shuffle_partitions
from paywarden.sources.folders import Folder
from paywarden.workspace import saved, saved_with, get_shared_folder

# Sentinel sent by terminals that have no fingerprint. It is ignored when linking customers.
PLACEHOLDER_DEVICE = "00000000-0000-4000-8000-000000000000"

_SIDES = {"customer": "customer_id", "merchant": "merchant_id"}
_HOPS_PER_SAVE = 4
_LAYERS_PER_AVALANCHE = 10


def _get_shared_device_users(payments_df: DataFrame, scratch_dir: Folder) -> DataFrame:
    """Return distinct (``device``, ``customer_id``) pairs for devices with multiple customers."""
    device = F.col("device_fingerprint")
    fingerprinted_df = payments_df.filter(~device.isin("", PLACEHOLDER_DEVICE))
    users_df = fingerprinted_df.select(device.alias("device"), "customer_id").distinct()
    users_df = saved(users_df, "device-users", scratch_dir)
    shared_devices_df = users_df.groupBy("device").count().filter(F.col("count") > 1)
    shared_devices_df = saved(shared_devices_df, "shared-devices", scratch_dir)
    return saved(
        users_df.join(shared_devices_df, "device", "left_semi"),
        "shared-device-users",
        scratch_dir,
    )


def find_device_rings(payments_df: DataFrame) -> DataFrame:
    """Assign each customer to a ring: their connected component in the shared-device graph."""
    activity_df = payments_df.groupBy("customer_id").agg(
        F.count("*").alias("payments"), F.count_if("is_fraud").alias("frauds")
    )
    with get_shared_folder(payments_df.sparkSession).scratch("rings") as scratch_dir:
        users_df = _get_shared_device_users(payments_df, scratch_dir).withColumnRenamed(
            "customer_id", "high"
        )
        min_users_df = users_df.groupBy("device").agg(F.min("high").alias("low"))
        edges_df = (
            join_group_summary(users_df, min_users_df, ["device"])
            .filter("high > low")
            .drop("device")
        )
        components_df = find_connected_components(
            edges_df, scratch_dir
        ).withColumnRenamed("high", "customer_id")
        members_df = activity_df.join(components_df, "customer_id", "left").select(
            *activity_df.columns, F.coalesce("low", "customer_id").alias("ring_id")
        )
        members_df = saved(members_df, "ring-members")
    rings_df = members_df.groupBy("ring_id").agg(
        F.count("*").alias("ring_size"),
        F.sum("payments").alias("ring_payments"),
        F.sum("frauds").alias("ring_fraud"),
    )
    return join_group_summary(
        members_df.select("customer_id", "ring_id"), rings_df, ["ring_id"]
    )


def _expand_frontier(
    users_df: DataFrame, frontier_df: DataFrame, reach: int
) -> DataFrame:
    """Return all users of the frontier's devices, each with their nearest source.

    ``reach`` is an upper bound on the number of those devices.
    """
    nearest_source = F.min("nearest_source").alias("nearest_source")
    sources_df = broadcast_if_small(
        frontier_df.select("customer_id", "nearest_source"), reach
    )
    devices_df = (
        users_df.join(sources_df, "customer_id").groupBy("device").agg(nearest_source)
    )
    neighbours_df = join_group_summary(
        users_df, broadcast_if_small(devices_df, reach), ["device"], "inner"
    )
    return neighbours_df.groupBy("customer_id", "devices").agg(nearest_source)


def compute_fraud_link_distance(payments_df: DataFrame) -> DataFrame:
    """Find each customer's nearest customer with fraud, and the distance in shared-device hops.

    Runs a multi-source breadth-first search. The graph is undirected, so only the last two levels
    need checking for already visited customers. A small frontier is broadcast so that each hop
    shuffles only the customers it reaches. Visited edges are pruned whenever they make up more
    than half of the remaining edges.
    """
    spark = payments_df.sparkSession
    customers_df = payments_df.groupBy("customer_id").agg(
        F.bool_or("is_fraud").alias("is_source")
    )
    with get_shared_folder(spark).scratch("link-search") as scratch_dir:
        customers_df = saved(customers_df, "customers", within=scratch_dir)
        users_df = _get_shared_device_users(payments_df, scratch_dir)
        degrees_df = users_df.groupBy("customer_id").agg(F.count("*").alias("devices"))
        users_df = join_group_summary(users_df, degrees_df, ["customer_id"])
        users_df, edge_count = saved_with(users_df, F.count("*"), "links", scratch_dir)
        sources_df = customers_df.filter("is_source").join(
            degrees_df, "customer_id", "left"
        )
        reached_df = sources_df.selectExpr(
            "customer_id", "devices", "customer_id AS nearest_source"
        )
        recent_frontiers, visited_edge_count = deque(maxlen=2), 0
        for hops in count():
            reached_df = reached_df.withColumn("hops", F.lit(hops))
            level_df, frontier_edge_count = saved_with(
                reached_df, F.sum("devices"), f"level-{hops}", scratch_dir
            )
            read_levels = partial(
                spark.read.schema(level_df.schema).parquet,
                (scratch_dir / "level-*").path,
            )
            if not frontier_edge_count:
                break
            if 2 * visited_edge_count > edge_count:
                unvisited_df = users_df.join(
                    read_levels().filter(f"hops < {hops}"), "customer_id", "left_anti"
                )
                users_df, edge_count, visited_edge_count = (
                    saved(unvisited_df, f"links-{hops}", scratch_dir),
                    edge_count - visited_edge_count,
                    0,
                )
            frontier_df = level_df.filter(F.isnotnull("devices"))
            reached_df, visited_edge_count = (
                _expand_frontier(users_df, frontier_df, frontier_edge_count),
                visited_edge_count + frontier_edge_count,
            )
            recent_frontiers.append(
                broadcast_if_small(frontier_df, frontier_edge_count)
            )
            for visited_df in recent_frontiers:
                reached_df = reached_df.join(visited_df, "customer_id", "left_anti")
        distances_df = customers_df.join(read_levels(), "customer_id", "left")
        return saved(
            distances_df.select("customer_id", "hops", "nearest_source"),
            "link-distances",
        )


def _explode_edge_nodes(*extra_columns: str) -> Column:
    """Explode a customer-merchant edge into one (``node_type``, ``node_id``) row per endpoint."""
    endpoints = (
        {"node_type": F.lit(node_type), "node_id": F.col(key)}
        for node_type, key in _SIDES.items()
    )
    return explode_rows(
        *(
            endpoint | {name: F.col(name) for name in extra_columns}
            for endpoint in endpoints
        )
    )


def _prune_cascading_nodes(
    edges_df: DataFrame, k: int, scratch_dir: Folder
) -> DataFrame:
    """Remove nodes with degree below ``k``, along with the nodes their removal must cascade to.

    A node of degree exactly ``k`` is removed as soon as any neighbour is. A connected set of nodes
    of degree at most ``k`` is therefore removed entirely if any has degree below ``k``. See
    Goltsev, Dorogovtsev and Mendes, "k-core (Bootstrap) Percolation on Complex Networks" (2006).
    """
    endpoints = {
        "low": F.concat(F.lit("c"), "customer_id"),
        "high": F.concat(F.lit("m"), "merchant_id"),
    }
    remaining_df = candidate_edges_df = edges_df.withColumns(endpoints)
    degrees_df = (
        remaining_df.select(F.explode(F.array(*endpoints)).alias("node"))
        .groupBy("node")
        .count()
    )
    candidate_nodes_df = saved(
        degrees_df.filter(F.col("count") <= k), "fragile", within=scratch_dir
    )
    for endpoint in endpoints:
        candidate_edges_df = candidate_edges_df.join(
            candidate_nodes_df.select(F.col("node").alias(endpoint)),
            endpoint,
            "left_semi",
        )
    components_df = find_connected_components(
        candidate_edges_df.select(*endpoints), scratch_dir
    ).withColumnRenamed("high", "node")
    members_df = candidate_nodes_df.join(components_df, "node", "left").withColumn(
        "root", F.coalesce("low", "node")
    )
    pruned_roots_df = members_df.filter(F.col("count") < k).select("root").distinct()
    pruned_nodes_df = saved(
        join_group_summary(members_df, pruned_roots_df, ["root"], "left_semi"),
        "falling",
        within=scratch_dir,
    )
    for endpoint in endpoints:
        remaining_df = remaining_df.join(
            pruned_nodes_df.select(F.col("node").alias(endpoint)), endpoint, "left_anti"
        )
    return remaining_df.drop(*endpoints)


def collusion_core(payments_df: DataFrame, k: int = 2) -> DataFrame:
    """Return the customer-merchant fraud graph's k-core, with in-core degrees and fraud counts.

    Nodes with degree below ``k`` are pruned until an iteration removes nothing. To speed up slow
    convergence, such as on long chains, entire cascades are periodically pruned in one step.
    """
    fraud_df = payments_df.filter(F.col("is_fraud") & F.isnotnull("merchant_id"))
    edges_df = fraud_df.groupBy(*_SIDES.values()).count()
    with get_shared_folder(payments_df.sparkSession).scratch("core") as scratch_dir:
        edge_count = None
        for iteration in count(1):
            previous_edge_count = edge_count
            current_df, edge_count = saved_with(
                edges_df, F.count("*"), f"ties-{iteration}", within=scratch_dir
            )
            if edge_count in (0, previous_edge_count):
                break
            if iteration % _LAYERS_PER_AVALANCHE == 0:
                edges_df = _prune_cascading_nodes(
                    current_df, k, scratch_dir / f"avalanches-{iteration}"
                )
                continue
            edges_df = current_df
            for key in _SIDES.values():
                low_degree_df = (
                    current_df.groupBy(key)
                    .count()
                    .filter(F.col("count") < k)
                    .select(key)
                )
                edges_df = join_group_summary(
                    edges_df, low_degree_df, [key], "left_anti"
                )
        members_df = (
            current_df.select(_explode_edge_nodes("count"))
            .groupBy("node_type", "node_id")
            .agg(
                F.count("*").alias("core_partners"), F.sum("count").alias("core_fraud")
            )
        )
        return saved(members_df, "collusion-core")


def _build_payment_graph(
    payments_df: DataFrame, scratch_dir: Folder
) -> tuple[DataFrame, DataFrame, Row]:
    """Return nodes with numeric ids, edges with both endpoints' attributes, and graph statistics.

    A node with more edges than one task should process is a hub and has multiple ``shards``.
    """
    edges_df = (
        payments_df.filter(F.isnotnull("merchant_id"))
        .groupBy(*_SIDES.values())
        .agg(F.count("*").alias("weight"), F.bool_or("is_fraud").alias("fraud"))
    )
    edges_df, edge_count = saved_with(
        edges_df, F.count("*"), "pairs", within=scratch_dir
    )
    edges_per_task = edge_count // get_shuffle_partitions(payments_df.sparkSession) + 1
    nodes_df = (
        edges_df.select(_explode_edge_nodes("weight", "fraud"))
        .groupBy("node_type", "node_id")
        .agg(
            F.sum("weight").alias("strength"),
            F.ceil(F.count("*") / edges_per_task).alias("shards"),
            is_true(F.bool_or("fraud") & (F.col("node_type") == "customer")).alias(
                "is_source"
            ),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    stats_expr = F.struct(
        F.count_if("is_source").alias("sources"),
        F.bool_or(F.col("shards") > 1).alias("has_hubs"),
    )
    nodes_df, graph_stats = saved_with(
        nodes_df, stats_expr, "nodes", within=scratch_dir
    )
    for node_type, key in _SIDES.items():
        endpoint = F.struct("node", "strength", "shards", "is_source").alias(node_type)
        endpoints_df = nodes_df.filter(F.col("node_type") == node_type).select(
            F.col("node_id").alias(key), endpoint
        )
        edges_df = edges_df.join(endpoints_df, key)
    return (
        nodes_df,
        saved(edges_df.select(*_SIDES, "weight"), "edges", within=scratch_dir),
        graph_stats,
    )


def propagate_risk(
    payments_df: DataFrame, rounds: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run personalised PageRank over customers and merchants, restarting at customers with fraud.

    The graph is bipartite, so risk only flows from one side to the other. Each node therefore
    stores its risk for two consecutive rounds, and each hop needs the edges in one direction only.
    Edges are partitioned once, with hub edges sharded; after that only risk scores are shuffled.
    """
    if rounds < 1:
        raise ValueError("rounds must be at least 1")
    spark = payments_df.sparkSession
    with get_shared_folder(spark).scratch(
        "propagation"
    ) as scratch_dir, ExitStack() as cleanup_stack:
        nodes_df, edges_df, graph_stats = _build_payment_graph(payments_df, scratch_dir)
        personalisation = F.col("is_source").cast("int") / max(
            graph_stats["sources"], 1
        )
        join_keys = ["sender", "shard"] if graph_stats["has_hubs"] else ["sender"]

        def build_transitions(sender: str, receiver: str) -> DataFrame:
            transitions_df = edges_df.select(
                F.col(f"{sender}.node").alias("sender"),
                F.pmod(F.xxhash64(f"{receiver}.node"), F.col(f"{sender}.shards")).alias(
                    "shard"
                ),
                (F.col("weight") / F.col(f"{sender}.strength")).alias("share"),
                *(f"{receiver}.{name}" for name in ("node", "shards", "is_source")),
            ).repartition(get_shuffle_partitions(spark), *join_keys)
            cleanup_stack.callback(transitions_df.unpersist)
            return transitions_df.persist()

        def propagate_one_hop(
            risks_df: DataFrame, transitions_df: DataFrame
        ) -> DataFrame:
            messages_df = risks_df.select(
                F.col("node").alias("sender"), "risk", "next_risk", "shards"
            )
            if graph_stats["has_hubs"]:
                shard_ids = F.sequence(F.lit(0), F.col("shards") - 1)
                messages_df = messages_df.withColumn("shard", F.explode(shard_ids))
            contributions_df = transitions_df.join(
                messages_df.drop("shards").hint("shuffle_hash"), join_keys
            )
            restart_term = (1 - damping) * F.max(personalisation)
            return contributions_df.groupBy("node").agg(
                F.max("shards").alias("shards"),
                *(
                    (
                        restart_term + damping * F.sum(F.col(name) * F.col("share"))
                    ).alias(name)
                    for name in ("risk", "next_risk")
                ),
            )

        directions = cycle(
            [
                build_transitions("customer", "merchant"),
                build_transitions("merchant", "customer"),
            ]
        )
        risks_df = nodes_df.filter(F.col("node_type") == "customer").withColumns(
            {"risk": personalisation, "next_risk": (1 - damping) * personalisation}
        )
        for remaining_hops in reversed(range(rounds - 1)):
            risks_df = propagate_one_hop(risks_df, next(directions))
            if remaining_hops % _HOPS_PER_SAVE == 0:
                risks_df = saved(
                    risks_df, f"risks-{remaining_hops}", within=scratch_dir
                )
        current_side_df = risks_df.select("node", F.col("next_risk").alias("risk"))
        other_side_df = propagate_one_hop(risks_df, next(directions)).select(
            "node", "risk"
        )
        result_df = nodes_df.join(current_side_df.union(other_side_df), "node")
        return saved(
            result_df.select("node_type", "node_id", "risk"), "propagated-risk"
        )
