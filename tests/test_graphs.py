"""Tests for Markov chains, connected components and co-occurrence against Python/NumPy references."""

import random
from collections import Counter
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from shoptrail.analytics.users import identity_clusters
from shoptrail.operators.components import connected_components
from shoptrail.operators.cooccurrence import find_repeated_pairs
from shoptrail.operators.markov import solve_markov_system
from shoptrail.plans import behaviour, sales
from tests.brute_force import group_by
from tests.support import (
    add_feeds,
    assert_rows_equal,
    run_sql_definition,
    create_df,
    read_rows,
    collect_rows,
    make_session_feeds,
)


def components_of(edges):
    """Return the connected components as sets of nodes. An edge may contain a single node."""
    components = {}
    for edge in edges:
        merged = frozenset().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def expected_clusters(device_rows):
    id_columns = {"user": "user_custom_id", "cookie": "user_domain_id"}
    edges = [
        [(kind, row[name]) for kind, name in id_columns.items() if row[name]]
        for row in device_rows
    ]
    return [
        (*member, min(map(":".join, cluster)), len(cluster))
        for cluster in components_of(edges)
        for member in cluster
    ]


def transition_matrix(transitions, states):
    """Return the transition probability matrix. Transitions outside `states` exit the chain."""
    index = {state: i for i, state in enumerate(states)}
    matrix = np.zeros((len(states), len(states)))
    totals = Counter(source for source, _ in transitions)
    for source, target in transitions:
        if target in index:
            matrix[index[source], index[target]] += 1 / totals[source]
    return matrix


def absorption_probabilities(target_mask, matrix):
    probabilities = target_mask.astype(float)
    for _ in range(1000):
        probabilities = np.where(target_mask, 1.0, matrix @ probabilities)
    return probabilities


@pytest.fixture(scope="module", params=["data_dir", "messy_data_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trail(tables):
    return collect_rows(run_sql_definition(tables, "clean_trail"))


def test_markov_solver_handles_slow_absorption(spark):
    edges = [
        ("a", "b", 1.0),
        ("b", "a", 0.999),
        ("b", "goal", 0.0005),
        ("stuck", "stuck", 0.5),
    ]
    weights = create_df(spark, edges, "state string, other string, weight double")
    constant_rows = [("goal", "win", 1.0), ("stuck", "stay", 3.0)]
    constants = create_df(
        spark, constant_rows, "state string, system string, value double"
    )
    assert_rows_equal(
        solve_markov_system(weights, constants),
        [
            ("a", "win", 0.5),
            ("b", "win", 0.5),
            ("goal", "win", 1.0),
            ("stuck", "stay", 6.0),
        ],
    )


def test_markov_solver_handles_long_path(spark):
    edges = [(str(state + 1), str(state), 1.0) for state in range(500)]
    weights = create_df(spark, edges, "state string, other string, weight double")
    constants = create_df(
        spark, [("0", "", 1.0)], "state string, system string, value double"
    )
    assert_rows_equal(
        solve_markov_system(weights, constants),
        [(str(state), "", 1.0) for state in range(501)],
    )


def test_markov_solver_handles_dense_graph_with_bidirectional_path_and_sink(spark):
    rng = np.random.default_rng(0)
    matrix = np.eye(130, k=1) + np.eye(130, k=-1)
    matrix[:80, :80] += rng.random((80, 80)) * (rng.random((80, 80)) < 0.1)
    matrix[-1] = np.eye(130)[-1]
    matrix *= 0.999 / matrix.sum(axis=1, keepdims=True)
    edges = [(str(i), str(j), matrix[i, j]) for i, j in zip(*np.nonzero(matrix))]
    weights = create_df(spark, edges, "state string, other string, weight double")
    constants = create_df(
        spark, [("0", "", 1.0)], "state string, system string, value double"
    )
    exact = np.linalg.solve(np.eye(130) - matrix, np.eye(130)[0]).tolist()
    assert_rows_equal(
        solve_markov_system(weights, constants),
        [(str(i), "", exact[i]) for i in range(129)],
    )


def test_page_rank_matches_power_iteration(spark, tables, trail):
    paths = sorted({row["page_url_path"] for row in trail})
    transitions = [
        (row["page_url_path"], row["to_path"])
        for row in trail
        if row["to_path"] is not None
    ]
    matrix = transition_matrix(transitions, paths)
    scores = np.full(len(paths), 1 / len(paths))
    for _ in range(300):
        damped_scores = 0.85 * scores @ matrix
        scores = damped_scores + (1 - damped_scores.sum()) / len(paths)
    assert_rows_equal(
        behaviour.page_rank(spark, tables), list(zip(paths, scores.tolist()))
    )


def test_conversion_probability_matches_value_iteration(spark, tables, trail):
    transitions = [
        (r["page_url_path"], r["to_path"])
        for r in trail
        if r["earlier_confirmations"] == 0
    ]
    view_counts = Counter(path for path, _ in transitions)
    target_mask = np.array([path.lower() == "/confirmation" for path in view_counts])
    probabilities = absorption_probabilities(
        target_mask, transition_matrix(transitions, view_counts)
    )
    expected = list(zip(view_counts, view_counts.values(), probabilities.tolist()))
    assert_rows_equal(behaviour.page_conversion_chance(spark, tables), expected)


def test_conversion_probability_is_exact_at_zero_and_one(spark, tmp_path):
    add_feeds(
        tmp_path,
        {**make_session_feeds(one="h F b", two="h a a c"), "geo": [], "device": []},
    )
    result = behaviour.page_conversion_chance(spark, str(tmp_path))
    probabilities = {
        row["page_url_path"]: row["chance"] for row in collect_rows(result)
    }
    assert probabilities == {
        "/home": 0.5,
        "/confirmation": 1.0,
        "/product_a": 0.0,
        "/product_c": 0.0,
    }


def test_removal_effect_matches_removing_each_source(spark, tables):
    summaries = collect_rows(run_sql_definition(tables, "session_summary"))
    sessions = [row for row in summaries if row["user_custom_id"]]
    sessions.sort(key=lambda row: (row["started_at"], row["click_id"]))
    start = object()
    conversion = object()
    transitions = []
    for user_sessions in group_by(sessions, "user_custom_id").values():
        state = start
        for session in user_sessions:
            transitions.append((state, session["utm_source"]))
            state = session["utm_source"]
            if session["converted"]:
                transitions.append((state, conversion))
                state = start
        if state is not start:
            transitions.append((state, None))

    sources = sorted({row["utm_source"] for row in sessions})
    states = [start, conversion, *sources]
    matrix = transition_matrix(transitions, states)
    target_mask = np.array([s is conversion for s in states])
    baseline = absorption_probabilities(target_mask, matrix)[0]
    effects = [
        float(
            1
            - absorption_probabilities(
                target_mask, matrix * [s != source for s in states]
            )[0]
            / baseline
        )
        for source in sources
    ]
    num_conversions = sum(row["converted"] for row in sessions)
    expected = [
        (s, effect, num_conversions * effect / sum(effects))
        for s, effect in zip(sources, effects)
    ]
    assert_rows_equal(sales.source_removal_effect(spark, tables), expected)


def test_graph_contraction_finds_components_with_long_paths(spark):
    chain = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    star = [("hub", f"leaf{n}") for n in range(100)]
    edges = [*chain, *star, ("x", "y"), ("y", "x"), ("x", "x")]
    labels = connected_components(
        create_df(spark, edges, "a string, b string"), single_task_edges=10
    )
    clusters = group_by(collect_rows(labels), "component").values()
    assert {
        frozenset(row["node"] for row in rows) for rows in clusters
    } == components_of(edges)


def test_identity_clusters_match_reference_implementation(spark, tables):
    expected = expected_clusters(read_rows(tables, "raw_device_events"))
    assert_rows_equal(behaviour.identity_clusters(spark, tables), expected)


def test_identity_clusters_match_reference_using_only_contraction(
    spark, data_dir, monkeypatch
):
    contraction_only = partial(connected_components, single_task_edges=0)
    monkeypatch.setattr(
        "shoptrail.analytics.users.connected_components", contraction_only
    )
    expected = expected_clusters(read_rows(data_dir, "raw_device_events"))
    assert_rows_equal(behaviour.identity_clusters(spark, data_dir), expected)


def test_identity_clusters_handle_edge_case_ids(spark, tiny_hot_keys):
    pairs = [
        ("x", None),
        ("", "x"),
        (None, None),
        ("a:b", ":"),
        ("A:b", ":"),
        ("a:b ", ""),
    ]
    pairs += [(f"guest{i}", "kiosk") for i in range(20)]
    device_df = create_df(spark, pairs, "user_custom_id string, user_domain_id string")
    assert_rows_equal(
        identity_clusters(device_df), expected_clusters(collect_rows(device_df))
    )


def test_repeated_pairs_match_brute_force(spark):
    rng = random.Random(0)
    sizes = [40, 30, 30, *(rng.randint(1, 5) for _ in range(60))]
    baskets = [sorted(rng.sample(range(50), size)) for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    assert_rows_equal(
        find_repeated_pairs(
            create_df(spark, basket_items, "basket int, item int"), block_items=4
        ),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count > 1
        ],
    )


def test_repeated_pairs_avoid_pair_explosion_for_large_basket(spark):
    large_basket = spark.range(100_000).selectExpr("0L AS basket", "id AS item")
    basket_items = large_basket.union(
        create_df(spark, [(1, 5), (1, 7)], "basket long, item long")
    )
    assert_rows_equal(find_repeated_pairs(basket_items), [(5, 7, 2, 2, 2)])
