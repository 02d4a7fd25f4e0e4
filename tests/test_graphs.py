"""Test view transitions, PageRank, linked accounts and product pairs against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest import mock

import pytest

from tests.compare import collect_as_dict, connect_duckdb, collect_sorted_rows
from tests.logs import event
from tillscope.operators.accounts import linked_accounts
from tillscope.operators.baskets import bought_together, candidate_pairs
from tillscope.operators.journeys import count_view_transitions
from tillscope.operators.pagerank import pagerank
from tillscope.queries.catalog import product_pagerank
from tillscope.queries.journeys import JOURNEY_STEPS_SQL
from tillscope.sources.tables import load_events


def reference_transitions(tables_dir):
    views = connect_duckdb(tables_dir).sql(f"""
        SELECT user_session, product_id FROM {JOURNEY_STEPS_SQL}
        WHERE event_type = 'view' ORDER BY user_session, ts, product_id
        """)
    view_pairs = pairwise(views.fetchall())
    return Counter(
        (a, b)
        for (session, a), (next_session, b) in view_pairs
        if session == next_session and a != b
    )


def reference_pagerank(weights, iterations):
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


@pytest.mark.parametrize("slot_width", [1, 900, 10**9])
def test_transitions_are_independent_of_time_bucket_width(
    spark, awkward_tables, slot_width
):
    edges = collect_sorted_rows(
        count_view_transitions(load_events(spark, awkward_tables), slot_width)
    )
    assert {(a, b): weight for a, b, weight in edges} == reference_transitions(
        awkward_tables
    )


@pytest.mark.parametrize("tables", ["shop_tables", "awkward_tables"])
def test_product_pagerank(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    scores = collect_as_dict(product_pagerank(spark, tables_dir), "product_id", "score")
    assert scores == pytest.approx(
        reference_pagerank(reference_transitions(tables_dir), 20), rel=1e-10
    )


@pytest.mark.parametrize("steps, broadcast_limit", [(1, "10m"), (6, "10m"), (6, "-1")])
@pytest.mark.parametrize(
    "weights",
    [{(0, 1): 3, (0, 2): 1, (1, 3): 2, (4, 0): 1}, {(0, 1): 1, (1, 0): 5, (2, 1): 1}],
    ids=["with_dead_ends", "without_dead_ends"],
)
def test_pagerank_iterations_match_reference(
    spark, configure, weights, steps, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rows = [(*edge, weight) for edge, weight in weights.items()]
    scores = pagerank(
        spark.createDataFrame(rows, "source long, target long, weight long"), steps
    )
    assert collect_as_dict(scores, "node", "score") == pytest.approx(
        reference_pagerank(weights, steps)
    )


def test_links_accounts_across_long_chains_and_large_sessions(events_of):
    rng = random.Random(11)
    ordered_chain = list(range(-5, 300))
    shuffled_chain = rng.sample(range(1000, 2000), 400)
    clique = list(range(2**40, 2**40 + 2000))
    sessions = [
        *pairwise(ordered_chain),
        *pairwise(shuffled_chain),
        clique,
        (5000,),
        (5001, None),
    ]
    rows = [
        event(user=user, session=f"s{n}")
        for n, users in enumerate(sessions)
        for user in users
    ]
    rows += [event(user=user, session=None) for user in (0, 5000)]

    groups = collect_as_dict(
        linked_accounts(events_of(rows)), "user_id", "group_id", "group_size"
    )
    assert groups == {
        user: (min(group), len(group))
        for group in (ordered_chain, shuffled_chain, clique)
        for user in group
    }


def make_purchase_events(baskets):
    return [
        event(kind="purchase", product=product, session=f"s{basket_id}")
        for basket_id, basket in enumerate(baskets)
        for product in basket
    ]


@pytest.mark.parametrize("block_size", [3, 512])
def test_pair_counts_are_exact_for_all_basket_sizes(events_of, block_size):
    rng = random.Random(13)
    baskets = [
        rng.sample(range(120), size) for size in [90, 90, 60, 25, *[1, 2, 3, 5] * 15]
    ]
    pair_counts = defaultdict(int)
    for basket in baskets:
        for pair in combinations(sorted(basket), 2):
            pair_counts[pair] += 1

    pairs = bought_together(events_of(make_purchase_events(baskets)), block_size)
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )
    assert (
        collect_sorted_rows(pairs, "product_a", "product_b", "pair_baskets") == expected
    )


def test_huge_basket_is_counted_without_generating_all_pairs(events_of):
    all_products = range(100_000)
    baskets = [all_products, (7, 9), *((product,) for product in all_products)]
    pairs = bought_together(events_of(make_purchase_events(baskets)))
    assert collect_sorted_rows(pairs) == [
        (7, 9, 2, 3, 3, pytest.approx(2 * len(baskets) / 9))
    ]


def test_large_baskets_with_low_overlap_generate_few_candidates(events_of):
    """Use the rows and columns of a grid as baskets, plus one basket that repeats a pair."""
    baskets = [range(150 * n, 150 * (n + 1)) for n in range(150)]
    baskets += [range(n, 150 * 150, 150) for n in range(150)] + [
        [3, 4, *range(-100, 0)]
    ]
    with mock.patch(
        "tillscope.operators.baskets.candidate_pairs", wraps=candidate_pairs
    ) as spy:
        pairs = bought_together(events_of(make_purchase_events(baskets)))
    assert collect_sorted_rows(pairs, "product_a", "product_b", "pair_baskets") == [
        (3, 4, 2)
    ]
    assert candidate_pairs(*spy.call_args.args).count() <= 10
