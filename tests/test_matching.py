"""Country identities and near-duplicate names against brute-force Python."""

import re
from collections import defaultdict

from macrolens.functions.text import UNICODE_SPACES
from macrolens.operators import graph, similarity
from macrolens.plans import matching
from macrolens.plans.context import Models


def _norm(x):
    return None if x is None else x.strip(UNICODE_SPACES).upper()


def test_identity_components_match_union_find(spark, sf001):
    m = Models(spark, sf001)
    edges = set()
    for t, c, n in [("proyectos_bid", "cntry_cd", "cntry_nm"), ("cpi_indice", "iso", "country_name"),
                    ("desempleo", "isoalpha3", "country")]:
        for r in m.raw(t).select(c, n).collect():
            code, name = _norm(r[0]), _norm(r[1])
            if code and name and code not in {"NA", "NULL", "N/A", "CNTRY_CD", "ISO",
                                              "COUNTRY_CODE", "ISOALPHA3"}:
                edges.add((code, name))
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for code, name in edges:
        parent[find(("code", code))] = find(("name", name))
    members = defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    want = {}
    for group in members.values():
        label = min(v for t, v in group if t == "code")
        for t, v in group:
            want[(t, v)] = (label, len(group))
    got = {(r["node_type"], r["node_value"]): (r["component"], r["component_size"])
           for r in matching.country_identity_components(spark, sf001).collect()}
    assert got == want


def test_near_duplicates_match_brute_force(spark):
    # Made-up project names.
    names = {
        "P1": "Agua potable rural Norte", "P2": "Agua potable rural Sur",
        "P3": "Rural agua potable Norte", "P4": "Programa de salud", "P5": "Programa de salud",
        "P6": "Carreteras y puentes del valle central", "P7": "Carreteras puentes del valle central",
        "P8": "Energía solar", "P9": None, "Q1": "Agua Potable Rural", "Q2": "Agua Potable Urbana",
        "Q3": "salud", "Q4": "Salud", "Q5": "agua", "Q6": "1234",
    }
    df = spark.createDataFrame([(k, v, "XX") for k, v in names.items()],
                               "project_id string, project_name string, country_code string")

    def keys(s):
        b = sorted(w.lower() for w in re.findall(r"[^\W\d_]+", s or ""))
        return {tuple(b), *(tuple(b[:i] + b[i + 1:]) for i in range(len(b)))} - {()}
    want = {(a, b) for a in names for b in names if a != b and keys(names[a]) & keys(names[b])}
    groups = defaultdict(set)
    for r in similarity.near_duplicate_groups(df).collect():
        groups[r["group_id"], r["projects"], r["first_project"]].add(r["project_id"])
    assert {(a, b) for g in groups.values() for a in g for b in g if a != b} == want
    assert all(len(g) == n > 1 and min(g) == first for (_, n, first), g in groups.items())


def test_names_are_not_repeated_for_each_fingerprint(spark):
    # Made-up project names.
    df = spark.createDataFrame([("P1", "agua potable", "XX"), ("P2", "agua", "XX")],
                               "project_id string, project_name string, country_code string")
    groups = similarity.near_duplicate_groups(df)
    plan = groups._jdf.queryExecution().optimizedPlan().toString().splitlines()
    kept = [above for above, line in zip(plan, plan[1:]) if "Generate explode" in line]
    assert kept and not any("project_name" in line or "country_code" in line for line in kept)
    assert groups.count() == 2


def test_long_chain_of_codes_is_one_identity(spark):
    # Code i and code i + 1 share a name: 500 codes in one chain.
    edges = spark.range(500).selectExpr(
        "explode(array(id, id + 1)) as c", "format_string('N%04d', id) as name").selectExpr(
        "format_string('C%04d', c) as code", "name")
    codes, names = graph.connected_components(edges)
    assert [tuple(r) for r in codes.groupBy("component").count().collect()] == [("C0000", 501)]
    assert names.where("component = 'C0000'").count() == 500
