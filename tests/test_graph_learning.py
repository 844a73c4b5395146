import datetime as dt
import random

import pytest

from fieldcheck import load_model
from fieldcheck.operators import graph as G

from sql_compare import duck


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_of_a_long_chain(spark):
    # a path 0-1-2-...-40 split by one missing link, plus isolated nodes
    n = 60
    edges = [(i, i + 1) for i in range(40) if i != 17]
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node long")
    got = {r.node: r.label for r in G.connected_components(nodes, spark.createDataFrame(edges, "src long, dst long")).collect()}
    assert got == union_find(range(n), edges)


def test_territories_match_union_find(spark, odd_dir):
    m = load_model(spark, odd_dir)
    _, techs = duck("SELECT TechnicianID FROM technicians", odd_dir)
    _, pairs = duck(
        "SELECT DISTINCT i.TechnicianID, e.SiteID FROM inspections i "
        "JOIN technicians t ON t.TechnicianID = i.TechnicianID "
        "JOIN equipment e ON e.EquipmentID = i.EquipmentID JOIN sites s ON s.SiteID = e.SiteID",
        odd_dir,
    )
    nodes = [t for (t,) in techs] + [("site", s) for _, s in pairs]
    comp = union_find(
        [("t", t) for (t,) in techs] + [("s", s) for _, s in pairs],
        [(("t", t), ("s", s)) for t, s in pairs],
    )
    del nodes
    groups = {}
    for (t,) in techs:
        groups.setdefault(comp[("t", t)], []).append(t)
    expected = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r.TechnicianID: (r.ComponentID, r.ComponentSize) for r in G.technician_territory_components(m).collect()}
    assert got == expected
