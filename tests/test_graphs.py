"""Tests for connected components and entity resolution, including graphs that break naive algorithms."""

from random import Random

import pytest

from nightmart.feeds import CUSTOMER
from nightmart.operators.components import connected_components
from nightmart.plans.customers import resolve_customer_entities
from tests.building import column, make_df
from tests.comparing import assert_same_rows


def test_components_match_brute_force_on_long_chains_stars_and_random_edges(spark):
    rng = Random(3)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *((node, node + 1) for node in range(-100, 200)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((2500, node) for node in range(2000, 2501)),
        *((rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(250)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        components.update(
            dict.fromkeys(components[a] | components[b], components[a] | components[b])
        )
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a long, b long", edges)), expected
    )


def test_entity_resolution_matches_on_phone_or_both_name_and_address(spark):
    rows = [
        (1, "Acme", "Quay 1", "11"),
        (2, " ACME ", "quay 1", "22"),
        (3, "Other", "Road", "22"),
        (3, "Other", "Lane", "33"),
        (4, None, None, "33"),
        (5, "Acme", "Road", ""),
        (6, "Acme", "", ""),
        (7, "Acme", "", None),
        (8, "É", "x", None),
        (9, "é", "x", None),
    ]
    customers_df = make_df(
        spark, "c_custkey long, c_name string, c_address string, c_phone string", rows
    )
    assert set(customers_df.columns) < set(CUSTOMER.columns)
    matched_rows = [(key, 1, 4) for key in range(1, 5)]
    singleton_rows = [(key, key, 1) for key in range(5, 10)]
    assert_same_rows(
        resolve_customer_entities(customers_df), matched_rows + singleton_rows
    )
