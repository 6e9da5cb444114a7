import pytest

from strata.plans import graph
from tests.oracle import assert_same

CASES = [
    ("run_graph_k_hop_reach", "GRAPH_K_HOP_REACH_SQL"),
    ("run_graph_supernodes", "GRAPH_SUPERNODES_SQL"),
    ("run_graph_rings", "GRAPH_RINGS_SQL"),
    ("run_friend_suggestions", "FRIEND_SUGGESTIONS_SQL"),
    ("run_friend_of_friend_purchases", "FRIEND_OF_FRIEND_PURCHASES_SQL"),
]


@pytest.mark.parametrize("fn,sql", CASES)
def test_graph_matches_sql(spark, odd_root, fn, sql):
    assert_same(getattr(graph, fn)(spark, odd_root), odd_root, getattr(graph, sql))
