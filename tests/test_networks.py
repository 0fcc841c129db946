from random import Random

import numpy as np
import pytest

from stubmill.networks.accounts import resolve_identities
from stubmill.networks.influence import compute_influence
from stubmill.networks.resale import build_resale_chains
from stubmill.operators.graphs import (
    connected_components,
    compute_page_rank_weights,
    find_roots,
)
from stubmill.session import create_local_df
from stubmill.sources.tables import SALES, USERS
from tests.odd_data import generate_edge_case_rows
from tests.sound_data import sale
from tests.support import (
    assert_rows_equal,
    money,
    measure_shuffle_rows,
    make_staged_df,
    to_sorted_tuples,
)


def test_long_randomly_ordered_path_is_one_component(spark):
    nodes = Random(1).sample(range(100), 100)
    edges = [*zip(nodes, nodes[1:]), (500, 501), (501, 500), (600, 600)]
    components_df = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert_rows_equal(
        components_df, [*((node, 0) for node in range(1, 100)), (501, 500)]
    )


def test_find_roots_handles_deep_and_wide_trees(spark):
    parents = [(node, node - 1) for node in range(1, 70)] + [
        (node, 100) for node in range(101, 140)
    ]
    expected = [
        (node, parent, *((0, node) if node < 100 else (100, 1)))
        for node, parent in parents
    ]
    assert_rows_equal(
        find_roots(create_local_df(spark, parents, "node bigint, parent bigint")),
        expected,
    )


def test_identity_resolution_matches_on_email_or_phone_and_ignores_blanks(spark):
    # These contact details are synthetic.
    users = [
        {"user_id": 1, "email": "kim@example.org", "phone": "n/a"},
        {"user_id": 2, "email": " KIM@example.org ", "phone": "555-0100"},
        {"user_id": 3, "email": "", "phone": "(555) 0100"},
        {"user_id": 4, "email": " ", "phone": "n/a"},
        {"user_id": 5, "email": "5550100", "phone": None},
    ]
    sales = [
        sale(1, buyer_id=1),
        sale(2, buyer_id=3),
        sale(3, buyer_id=4, price_paid=None),
    ]
    expected = [(user_id, 1, 3, money(200)) for user_id in (1, 2, 3)] + [
        (4, 4, 1, money(0)),
        (5, 5, 1, money(0)),
    ]
    assert_rows_equal(
        resolve_identities(
            make_staged_df(spark, USERS, users), make_staged_df(spark, SALES, sales)
        ),
        expected,
    )


def test_resale_links_to_latest_unambiguous_prior_purchase(spark):
    sales = [
        sale(1, seller_id=9, buyer_id=1, sale_at="2026-01-01", price_paid=100),
        sale(1, seller_id=9, buyer_id=1, sale_at="2026-01-01", price_paid=100),
        sale(2, seller_id=9, buyer_id=1, sale_at="2026-01-02", price_paid=10),
        sale(2, seller_id=9, buyer_id=1, sale_at="2026-01-02", price_paid=11),
        sale(3, seller_id=1, buyer_id=2, sale_at="2026-01-03", price_paid=0),
        sale(4, seller_id=2, buyer_id=3, sale_at="2026-01-03"),
        sale(
            5,
            seller_id=2,
            buyer_id=3,
            sale_at="2026-01-04",
            price_paid=75,
            quantity_sold=1,
        ),
    ]
    assert_rows_equal(
        build_resale_chains(make_staged_df(spark, SALES, sales)),
        [(3, 1, 1, 1, 1, None), (5, 1, 3, 1, 2, 1.5)],
    )


def exact_pagerank_scores(trades):
    """Compute exact PageRank scores by solving the linear system directly."""
    user_ids = sorted({user_id for trade in trades for user_id in trade})
    adjacency = np.zeros((len(user_ids), len(user_ids)))
    for buyer, seller in trades:
        adjacency[user_ids.index(seller), user_ids.index(buyer)] += 1
    weights = np.linalg.solve(
        np.eye(len(user_ids)) - 0.85 * adjacency / np.maximum(adjacency.sum(0), 1),
        np.ones(len(user_ids)),
    )
    return dict(zip(user_ids, weights / weights.sum()))


GRAPHS = {
    "odd rows": [
        (row["buyer_id"], row["seller_id"])
        for row in generate_edge_case_rows()["ticket_sales"]
    ],
    "no cycle": [(1, 2), (1, 2), (2, 3), (1, 3), (4, 4), (None, 1)],
    "closed circle": [(1, 2), (2, 3), (3, 2)],
}


@pytest.mark.parametrize("parties", GRAPHS.values(), ids=GRAPHS)
def test_influence_matches_exact_pagerank_within_tolerance(spark, parties):
    rows = [sale(0, buyer_id=buyer, seller_id=seller) for buyer, seller in parties]
    trades = [trade for trade in parties if None not in trade and trade[0] != trade[1]]
    actual = to_sorted_tuples(compute_influence(make_staged_df(spark, SALES, rows)))
    assert {user_id: score for user_id, _, _, score in actual} == pytest.approx(
        exact_pagerank_scores(trades), rel=1e-3
    )
    for user_id, purchases, sales, _ in actual:
        assert [purchases, sales] == [
            sum(trade[role] == user_id for trade in trades) for role in (0, 1)
        ]


def test_influence_is_empty_without_sales(spark):
    assert compute_influence(make_staged_df(spark, SALES, [])).count() == 0


def test_pagerank_converges_on_isolated_cycle_without_reshuffling_edges(
    spark, as_if_large
):
    """Half of 600 nodes have 100 outgoing edges each. A separate two-node cycle needs about 50 iterations."""
    rng = Random(3)
    edges = [
        (node, target, 0.01)
        for node in range(300)
        for target in rng.sample(range(600), 100)
    ]
    edges += [(600, 601, 1.0), (601, 600, 1.0)]
    edges_df = create_local_df(
        spark, edges, "source bigint, target bigint, share double"
    )
    weights, shuffle_rows = measure_shuffle_rows(
        spark, lambda: dict(to_sorted_tuples(compute_page_rank_weights(edges_df)))
    )
    scores = {node: weight / sum(weights.values()) for node, weight in weights.items()}
    assert scores == pytest.approx(
        exact_pagerank_scores([edge[:2] for edge in edges]), rel=1e-3
    )
    assert shuffle_rows < 4 * len(edges)
