"""Links between registrations: candidates against a plain search, and known repeats."""

import datetime as dt
import random
import re

from macrolens.operators import linkage
from macrolens.operators.ordered import last_before

SCHEMA = ("project_id string, project_name string, country_code string, approval_date timestamp_ntz, "
          "sector string, total_cost_usd double")
WORDS = [a + b for a in ("ba", "ce", "di", "fo", "gu", "la", "me", "no") for b in ("ra", "sti", "mon", "vel")]


def _keys(name):
    words = sorted(w.lower() for w in re.findall(r"[^\W\d_]+", name or ""))
    return {tuple(words), *(tuple(words[:i] + words[i + 1:]) for i in range(len(words)))} - {()}


def test_candidates_are_the_last_earlier_projects_that_agree(spark):
    # Made-up projects with few names, so that many share one; some values are missing.
    rng = random.Random(4)
    rows = [(f"P{i:03d}", rng.choice(["riego sur", "riego norte", "agua", "Agua", "red vial sur", None, ""]),
             rng.choice(["AA", "BB", None]),
             rng.choice([None, dt.datetime(2000 + rng.randrange(20), 1, 1)]),
             rng.choice(["x", "y", None]), rng.choice([10.0, 20.0, None])) for i in range(120)]
    order = lambda r: (r[3] or dt.datetime.min, r[0])
    want = set()
    for r in rows:
        for key in _keys(r[1]):
            earlier = [o for o in rows if o[2] == r[2] and key in _keys(o[1]) and order(o) < order(r)]
            for sector in {None, r[4]}:
                for cost in {None, r[5]}:
                    same = [o for o in earlier if sector in (None, o[4]) and cost in (None, o[5])]
                    if same:
                        want.add((r[0], max(same, key=order)[0]))
    pairs = linkage.candidate_pairs(spark.createDataFrame(rows, SCHEMA))
    got = [tuple(r) for r in pairs.select("me.project_id", "other.project_id").collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_repeats_are_told_from_projects_that_share_a_name(spark):
    # Made-up projects: R repeats O with a word changed; S only shares the name of T.
    rng = random.Random(9)

    def project(number, name):
        return (number, name, "AA", dt.datetime(1970, 1, 1) + dt.timedelta(days=rng.randrange(19000)),
                f"sector {rng.randrange(12)}", round(10 ** rng.uniform(5, 8), 2))

    rows = []
    for i in range(150):
        words = rng.choices(WORDS, k=6)
        first = project(f"O{i:03d}", " ".join(words))
        words[rng.randrange(6)] = rng.choice(WORDS)
        rows += [first, (f"R{i:03d}", " ".join(words), "AA", first[3] + dt.timedelta(days=rng.randrange(1, 300)),
                         first[4] if i % 10 else None, first[5] if i % 7 else None)]
        name = " ".join(rng.choices(WORDS, k=3))
        rows += [project(f"S{i:03d}", name), project(f"T{i:03d}", name)]
    links = linkage.link_projects(spark.createDataFrame(rows, SCHEMA)).collect()
    likely = {(r["project_id"], r["earlier_project_id"]) for r in links if r["probability"] >= 0.5}
    repeats = {(f"R{i:03d}", f"O{i:03d}") for i in range(150)}
    assert len(likely & repeats) >= 145
    assert len(likely - repeats) <= 5
    assert all(0 <= r["probability"] <= 1 for r in links)


def test_name_keys_are_compared_without_their_projects(spark, monkeypatch):
    compared = []

    def spy(df, *args):
        compared.append(df.dtypes)
        return last_before(df, *args)

    monkeypatch.setattr(linkage, "last_before", spy)
    rows = [(n, "agua potable rural", "AA", None, "a long sector", 1.0) for n in ("P1", "P2")]  # made up
    assert linkage.candidate_pairs(spark.createDataFrame(rows, SCHEMA)).count() == 1
    assert [{kind for _, kind in types} for types in compared] == [{"bigint"}]


def test_no_projects_give_no_links(spark):
    assert linkage.link_projects(spark.createDataFrame([], SCHEMA)).count() == 0
    one = [("P1", "agua", "AA", None, None, None), (None, "agua", "AA", None, None, None)]
    assert linkage.link_projects(spark.createDataFrame(one, SCHEMA)).count() == 0
