"""Tests for graph operators on graphs that need many iterations to converge or have skewed degrees."""

import random
from collections import Counter

import pytest

from paywarden.operators import components, graphs
from tests.builders import payment, make_payments_df
from tests.comparing import assert_same_rows, collect_rows


def make_customer_chain(
    customer_ids: list[str], frauds: tuple[str, ...] = ()
) -> list[dict]:
    """Build payments for a chain of customers in which each shares one device with the next."""
    return [
        payment(
            f"{customer_id}-{device}",
            customer_id=customer_id,
            device_fingerprint=f"{customer_ids[0]}-{device}",
            is_fraud=customer_id in frauds,
        )
        for i, customer_id in enumerate(customer_ids)
        for device in (i, i + 1)
    ]


@pytest.mark.parametrize("salted_from", [0, components.MOST_BROADCAST_ROWS])
def test_long_chain_forms_one_ring_and_placeholder_devices_are_ignored(
    spark, monkeypatch, salted_from
):
    monkeypatch.setattr(components, "MOST_BROADCAST_ROWS", salted_from)
    customer_ids = random.Random(0).sample([f"c{i:03}" for i in range(300)], 300)
    isolated_rows = [
        payment(
            f"{customer_id}{device}", customer_id=customer_id, device_fingerprint=device
        )
        for customer_id in "xy"
        for device in (None, "", graphs.PLACEHOLDER_DEVICE)
    ]
    rings_df = graphs.find_device_rings(
        make_payments_df(
            spark, *make_customer_chain(customer_ids, ("c007",)), *isolated_rows
        )
    )
    expected = [(customer_id, "c000", 300, 600, 2) for customer_id in customer_ids] + [
        (n, n, 1, 3, 0) for n in "xy"
    ]
    assert_same_rows(collect_rows(rings_df), expected)


def test_fraud_distance_uses_nearest_source_and_breaks_ties_by_smallest_id(spark):
    rows = make_customer_chain(
        ["z", "1", "2", "3", "4", "5", "a"], frauds=("z", "a")
    ) + make_customer_chain(["x", "y"])
    assert collect_rows(
        graphs.compute_fraud_link_distance(make_payments_df(spark, *rows))
    ) == [
        ("1", 1, "z"),
        ("2", 2, "z"),
        ("3", 3, "a"),
        ("4", 2, "a"),
        ("5", 1, "a"),
        ("a", 0, "a"),
        ("x", None, None),
        ("y", None, None),
        ("z", 0, "z"),
    ]


def test_k_core_iteratively_prunes_dangling_path(spark):
    cycle_edges = [("a", "m"), ("a", "m"), ("a", "n"), ("b", "m"), ("b", "n")]
    path_edges = [("b", "m0")] + [
        (f"c{n}", f"m{n + step}") for n in range(4) for step in (0, 1)
    ]
    rows = [
        payment(f"t{i}", customer_id=customer, merchant_id=merchant, is_fraud=True)
        for i, (customer, merchant) in enumerate(cycle_edges + path_edges)
    ]
    assert collect_rows(graphs.collusion_core(make_payments_df(spark, *rows))) == [
        ("customer", "a", 2, 3),
        ("customer", "b", 2, 2),
        ("merchant", "m", 2, 3),
        ("merchant", "n", 2, 2),
    ]


def make_fraud_links_df(spark, edges: list[tuple[str, str]]):
    rows = [
        payment(f"t{i}", customer_id=customer, merchant_id=merchant, is_fraud=True)
        for i, (customer, merchant) in enumerate(edges)
    ]
    return make_payments_df(spark, *rows)


def test_k_core_prunes_long_dangling_path_and_keeps_long_cycle(spark):
    cycle_edges = [(f"{n}", f"{(n + step) % 50}") for n in range(50) for step in (0, 1)]
    path_edges = [("0", "t0")] + [
        (f"t{n}", f"t{n + step}") for n in range(2000) for step in (0, 1)
    ]
    core_df = graphs.collusion_core(
        make_fraud_links_df(spark, cycle_edges + path_edges)
    )
    expected = [
        (node_type, f"{n}", 2, 2)
        for node_type in ("customer", "merchant")
        for n in range(50)
    ]
    assert_same_rows(collect_rows(core_df), expected)


@pytest.mark.parametrize("k", [2, 3])
def test_batched_k_core_pruning_matches_naive_peeling(spark, monkeypatch, k):
    monkeypatch.setattr(graphs, "_LAYERS_PER_AVALANCHE", 2)
    rng = random.Random(k)
    edges = sorted(
        {(f"{rng.randrange(40)}", f"{rng.randrange(40)}") for _ in range(20 * k * k)}
    )
    remaining, previous = {(("customer", a), ("merchant", b)) for a, b in edges}, None
    while remaining != previous:
        previous, degrees = remaining, Counter(
            node for edge in remaining for node in edge
        )
        remaining = {edge for edge in remaining if min(map(degrees.get, edge)) >= k}
    assert 0 < len(remaining) < len(edges)
    actual = collect_rows(graphs.collusion_core(make_fraud_links_df(spark, edges), k))
    assert_same_rows(
        actual, [(*node, degree, degree) for node, degree in degrees.items()]
    )


def spread_risk(rows: list[dict], iterations: int) -> dict[tuple, float]:
    edges = [
        (("customer", r["customer_id"]), ("merchant", r["merchant_id"])) for r in rows
    ]
    edges += [(dst, src) for src, dst in edges]
    out_degree = Counter(src for src, _ in edges)
    seed_nodes = {("customer", row["customer_id"]) for row in rows if row["is_fraud"]}
    initial_risk = risk = {
        node: (node in seed_nodes) / max(len(seed_nodes), 1) for node in out_degree
    }
    for _ in range(iterations):
        incoming_risk = Counter()
        for src, dst in edges:
            incoming_risk[dst] += risk[src] / out_degree[src]
        risk = {
            node: 0.15 * initial_risk[node] + 0.85 * incoming_risk[node]
            for node in out_degree
        }
    return risk


@pytest.mark.parametrize(("rounds", "fraud_share"), [(1, 0.1), (7, 0.1), (2, 0.0)])
def test_risk_propagation_through_hub_matches_brute_force(spark, rounds, fraud_share):
    rng = random.Random(rounds)
    rows = [
        payment(
            f"t{i}",
            customer_id=f"n{rng.randrange(80)}",
            merchant_id=rng.choice(["hub", f"n{rng.randrange(40)}"]),
            is_fraud=rng.random() < fraud_share,
        )
        for i in range(250)
    ]
    actual = collect_rows(graphs.propagate_risk(make_payments_df(spark, *rows), rounds))
    assert_same_rows(
        actual, [(*node, risk) for node, risk in spread_risk(rows, rounds).items()]
    )
    assert sum(risk for *_, risk in actual) == pytest.approx(1 if fraud_share else 0)
