"""Fund-flow clusters against a union-find over the same edges."""

import random
from collections import defaultdict

from ledgerwatch import jobs, schema
from ledgerwatch.operators import graph
from tests.helpers import duck_rows


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for user, addr in edges:
        a, b = find(("u", user)), find(("a", addr))
        if a != b:
            parent[a] = b
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    out = {}
    for nodes in members.values():
        users = sorted(n[1] for n in nodes if n[0] == "u")
        n_addr = sum(1 for n in nodes if n[0] == "a")
        for u in users:
            out[u] = (users[0], len(users), n_addr)
    return out


EDGES_SQL = (
    "SELECT DISTINCT user_id, to_address FROM transfers WHERE user_id IS NOT NULL "
    "AND direction = 'withdrawal' AND to_address IS NOT NULL"
)


def test_address_clusters_match_union_find(spark, odd_dir):
    expected = _components(duck_rows(odd_dir, EDGES_SQL))
    got = {r.user_id: (r.cluster_id, r.n_users, r.n_addresses) for r in jobs.address_clusters(spark, odd_dir).collect()}
    assert got == expected


def test_long_shuffled_chain_converges(spark, monkeypatch):
    # A path of 5,000 users, each sharing one address with the next, in random order of ids.
    order = list(range(5000))
    random.Random(5).shuffle(order)
    rows = [(f"U{u:04d}", f"A{i}") for i, u in enumerate(order)]
    rows += [(f"U{u:04d}", f"A{i}") for i, u in enumerate(order[1:])]
    rounds = []
    contract = graph._contract
    monkeypatch.setattr(graph, "_contract", lambda links: rounds.append(1) or contract(links))
    edges = spark.createDataFrame(rows, "user_id string, to_address string")
    labels = {r.user_id: r.label for r in graph.user_components(edges).collect()}
    assert set(labels.values()) == {"U0000"}
    assert len(labels) == 5000
    assert len(rounds) < 20


def test_components_of_loops_and_nulls(spark):
    edges = spark.createDataFrame([(5, 5), (3, 4), (4, 3), (None, 2), (9, 4)], "a long, b long")
    got = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert got == {5: 5, 3: 3, 4: 3, 9: 3}
    assert graph.connected_components(edges.filter("a > 99")).count() == 0


def test_cluster_summary_totals(spark, small_dir):
    clusters = jobs.address_clusters(spark, small_dir).collect()
    summary = {r.cluster_id: r for r in jobs.cluster_summary(spark, small_dir).collect()}
    assert set(summary) == {r.cluster_id for r in clusters}
    flow = dict(
        duck_rows(
            small_dir,
            "SELECT user_id, sum(amount_usd) FROM (SELECT DISTINCT * FROM transfers) WHERE user_id IS NOT NULL "
            "AND direction = 'withdrawal' AND to_address IS NOT NULL GROUP BY user_id",
        )
    )
    by_cluster = defaultdict(int)
    for r in clusters:
        by_cluster[r.cluster_id] += flow.get(r.user_id) or 0
    for cid, total in by_cluster.items():
        assert summary[cid].withdrawn_usd == total


def test_only_shared_addresses_are_searched_for_clusters(spark, monkeypatch):
    # Made-up payments: U1, U2 and U3 are linked by two addresses; the others have one user.
    pairs = [("U1", "a"), ("U2", "a"), ("U2", "b"), ("U3", "b"), ("U3", "c"), ("U4", "d"), ("U4", "d"), ("U4", "e")]
    rows = [(i, u, "n", "withdrawal", "BTC", None, a, None, None) for i, (u, a) in enumerate(pairs)]
    linked = []
    components = graph.user_components
    monkeypatch.setattr(graph, "user_components", lambda edges: linked.append(edges) or components(edges))
    got = {tuple(r) for r in graph.address_clusters(spark.createDataFrame(rows, schema.TRANSFERS)).collect()}
    assert got == {("U1", "U1", 3, 3), ("U2", "U1", 3, 3), ("U3", "U1", 3, 3), ("U4", "U4", 1, 2)}
    assert {r.to_address for r in linked[0].collect()} == {"a", "b"}
