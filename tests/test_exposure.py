"""Steps to confirmed accounts against a plain breadth-first search, on made-up ledgers."""

import random
from collections import defaultdict

import pytest
from ledgerwatch.operators import exposure


def plain_search(edges, sources):
    users, addresses = defaultdict(set), defaultdict(set)
    for a, u in edges:
        users[a].add(u)
        addresses[u].add(a)
    found = {u: (0, u, None) for u in sources if u in addresses}
    reached, hops = set(found), 0
    while reached:
        hops += 1
        following = {}
        for u in reached:
            for a in addresses[u]:
                for v in users[a] - set(found):
                    source, via = following.get(v, (found[u][1], a))
                    following[v] = (min(source, found[u][1]), min(via, a))
        found |= {v: (hops, *x) for v, x in following.items()}
        reached = set(following)
    return {(u, *x) for u, x in found.items()}


def random_graph(seed):
    rng = random.Random(seed)
    return {(f"a{rng.randrange(60)}", f"u{rng.randrange(90)}") for _ in range(130)}, {f"u{rng.randrange(99)}" for _ in range(3)}


def long_chain():
    """Twelve users in a row, a ring at its end, and an address with very many users."""
    edges = {(f"a{i:02}", f"u{i + k:02}") for i in range(12) for k in (0, 1)}
    edges |= {("b1", "u12"), ("b1", "v1"), ("b2", "v1"), ("b2", "v2"), ("b3", "v2"), ("b3", "u12")}
    edges |= {("hot", f"w{i}") for i in range(3000)} | {("hot", "u05"), ("alone", "x")}
    return edges, {"u00", "v9"}


@pytest.mark.parametrize("edges,sources", [random_graph(1), random_graph(2), long_chain(), (set(), {"u"})])
def test_steps_match_a_plain_search(spark, edges, sources):
    table = spark.createDataFrame(sorted(edges), "to_address string, user_id string")
    found = exposure.steps_from(table, spark.createDataFrame([(s,) for s in sources], "user_id string"))
    assert {tuple(r) for r in found.collect()} == plain_search(edges, sources)
