"""Identity clusters against a union-find over the same messages, and over a long made-up chain."""

import os

import pytest

from helpers import duck
from pulsegrid.operators.identity import connected_components
from pulsegrid.plans import engagement
from pulsegrid.plans.activity_sql import PAGE_EVENTS_CTE


def union_find_components(pairs, singles):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for n in singles:
        parent.setdefault(n, n)
    for a, b in pairs:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in parent:
        members.setdefault(find(n), []).append(n)
    return {n: (min(ms), len(ms)) for ms in members.values() for n in ms}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_identity_graph_matches_union_find(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} folder")
    rows = duck(folder).execute(PAGE_EVENTS_CTE + " SELECT mid, uid FROM v WHERE reason IS NULL").fetchall()
    want = union_find_components([("mid:" + m, "uid:" + u) for m, u in rows if u is not None],
                                 ["mid:" + m for m, _ in rows])
    got = {r.node: (r.component, r.component_size)
           for r in engagement.device_identity_graph(spark, folder).collect()}
    assert got == want


def test_long_chain_and_isolated_nodes(spark):
    # A made-up path of 300 nodes in shuffled label order, plus two isolated nodes.
    labels = [f"n{(i * 7919) % 300:04d}" for i in range(300)]
    pairs = list(zip(labels, labels[1:]))
    edges = spark.createDataFrame([(max(a, b), min(a, b)) for a, b in pairs], "hi string, lo string")
    nodes = spark.createDataFrame([(n,) for n in labels + ["x1", "x2"]], "node string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {**{n: "n0000" for n in labels}, "x1": "x1", "x2": "x2"}
