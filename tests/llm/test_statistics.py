"""Phrases, ranked search and source mixes against plain loops over the same rows."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from macrolens.llm import mixing
from macrolens.llm.collocations import collocations
from macrolens.llm.search import build_index, rank_documents

DOCS = "doc_id long, text string, lang string, source string, phrase string, n long"


def made_up(rows, seed=3, words="a b c d é the of A\0 \0 x-y 'z".split(" ")):
    """Invented documents of few words, with repeats, blanks and odd signs."""
    rng = random.Random(seed)
    out = [(None, None, None, None), (1, "", "en", "s1"), (2, " \t\n", None, None),
           (3, "the the the the the the the", "en", "s1"), (3, "The\tof,the of", "en", None)]
    for k in range(rows):
        text = "".join(rng.choice(words) + rng.choice(["  ", " ", " ", " ", ". ", "\n", "\t"])
                       for _ in range(rng.choice([0, 1, 5, 40])))
        out.append((10 + k, text, rng.choice(["en", "fr", None, "und", "e\n0\0\n"]),
                    rng.choice(["s1", "s1", "s2", "é", None])))
    return [(*row, "other", 7) for row in out]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# --- phrases ------------------------------------------------------------------

def plain_collocations(rows, min_count, top):
    counts = defaultdict(Counter)
    total = Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = tuple(re.findall("[^ \t]+", piece))
            total[lang or "und"] += len(words)
            for k in range(1, 6):
                for i in range(len(words) - k + 1):
                    counts[lang or "und"][words[i:i + k]] += 1
    out = []
    for lang, found in counts.items():
        kept = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in kept.items() for i in range(len(p))
                   for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= found[p[i:j]]}
        scored = []
        for p, a in kept.items():
            if p not in covered:
                n = total[lang]
                score, _, l, r = min((1000 * a * n // (found[p[:k]] * found[p[k:]]), k,
                                      found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r, n))
        for rank, (s, a, p, l, r, n) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n, -s))
    return sorted(out)


@pytest.mark.parametrize("min_count, top", [(3, 2000), (12, 7)])
def test_phrases_equal_a_plain_count(spark, min_count, top):
    rows = made_up(300)
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    found = collocations(docs, min_count=min_count, top=top).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, min_count, top)
    assert found


def test_no_phrases_without_words(spark):
    empty = spark.createDataFrame([], DOCS)
    assert collocations(empty).count() == 0
    assert collocations(spark.createDataFrame([(1, None, "en", "s", "", 1)], DOCS)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    from macrolens.llm.collocations import score_phrases
    a, n, l, r = 10**12 + 7, 10**15 + 3, 10**13 + 1, 10**12 + 9
    counts = spark.createDataFrame([("en", "a\0b", a), ("en", "a", l), ("en", "b", r)],
                                   "lang string, phrase string, a long")
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    assert score_phrases(counts, totals, 100).first()["score"] == 1000 * a * n // (l * r)


# --- search -------------------------------------------------------------------

def plain_search(docs, items, top):
    def terms(text):
        return re.findall("[^\0-/:-@\\[-`{-\x7f]+", lower(text))

    counts = [(doc[0], Counter(terms(doc[1]))) for doc in docs]
    counts = [(d, c) for d, c in counts if c]
    N, L = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text, *_ in items:
        wanted[item] |= set(terms(text))
    out = []
    for item, words in wanted.items():
        scored = []
        for doc, tf in counts:
            m = 10 + 90 * sum(tf.values()) * N // L
            score = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1)))
                        * (10**9 * tf[t] // (1000 * tf[t] + 8 * m)) for t in words if tf[t])
            if score > 0:
                scored.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score)
                for rank, (score, _, doc) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("top, parts", [(10, 6), (3, 1), (1000, 2)])
def test_search_equals_scoring_every_document(spark, top, parts):
    docs = made_up(900, words=[*"abcdefghij", "the", "É1", "q_r", "Zz"])
    items = [(1, "a the É1", "x"), (2, "zz zz ZZ", "x"), (3, None, "x"), (4, "nowhere", "x"),
             (5, "b", "x"), (5, "c!", "x"), (None, "d e f g h i j r", "x")]
    found = rank_documents(spark.createDataFrame(docs, DOCS).repartition(parts),
                           spark.createDataFrame(items, "item_id int, text string, term string"),
                           top)
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(docs, items, top)


def test_search_of_empty_tables(spark):
    docs, none = spark.createDataFrame(made_up(5), DOCS), spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert rank_documents(none, items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert build_index(none).count() == 0
    assert build_index(docs.where("doc_id = 2")).count() == 0


# --- mixes --------------------------------------------------------------------

def plain_targets(sizes, weights, share, repeats):
    target, open_, total = {}, dict(weights), share * sum(sizes.values())
    while open_:
        level = (total - sum(target.values())) / sum(open_.values())
        full = [s for s, w in open_.items() if repeats * sizes[s] <= level * w]
        if not full:
            return target | {s: level * w for s, w in open_.items()}
        for s in full:
            target[s] = repeats * sizes[s]
            open_.pop(s)
    return target


def test_mix_meets_its_targets(spark):
    rows = made_up(3000)
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    names = docs.select("source").distinct()
    weights = mixing.weigh_in_turn(names, [3, 1, 2])
    order = ["s1", "s2", "é", None]
    assert {tuple(r) for r in weights.collect()} == set(zip(order, [3.0, 1.0, 2.0, 3.0]))
    found = docs.select("doc_id", "source").join(
        mixing.mix_sources(docs, weights).where("doc_id > 9"), "doc_id").collect()
    size = {r[0]: len(re.findall("[^ \t-\r]+", r[1] or "")) for r in rows[5:]}
    sizes = Counter()
    for r in rows:
        sizes[r[3]] += len(re.findall("[^ \t-\r]+", r[1] or ""))
    target = plain_targets(sizes, dict(zip(order, [3, 1, 2, 3])), 1.5, 2)
    taken = Counter()
    for r in found:
        assert r["size"] == size[r["doc_id"]] and r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
        assert r["taken"] in (0, r["size"], 2 * r["size"])
        taken[r["source"]] += r["taken"]
    assert len(found) == 3000
    # The five odd rows above hold 11 words in all.
    assert all(abs(taken[s] - target[s]) <= 23 for s in order)
    again = mixing.mix_sources(docs.repartition(7), weights)
    assert sorted(map(str, again.collect())) == sorted(
        map(str, mixing.mix_sources(docs, weights).collect()))


def test_preferred_documents_are_taken_in_proportion(spark):
    docs = spark.range(20_000).select(
        F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("two words").alias("text"),
        F.when(F.col("id") % 2 == 0, 3).otherwise(1).alias("wish"))
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    taken = mixing.mix_sources(docs, weights, share=0.5, preference="wish")
    even, odd = (taken.where(f"doc_id % 2 = {k}").agg(F.sum("taken")).first()[0] for k in (0, 1))
    assert even + odd == 20_000
    # Expected: 0.75 and 0.25 copies of 10,000 documents of two words.
    assert abs(even - 15_000) < 400


def test_mix_of_nothing(spark):
    weights = spark.createDataFrame([("s", 1.0)], "source string, weight double")
    assert mixing.mix_sources(spark.createDataFrame([], DOCS), weights).count() == 0
    blank = spark.createDataFrame([(1, " ", "en", "s", "", 1)], DOCS)
    assert [tuple(r) for r in mixing.mix_sources(blank, weights).collect()] == [(1, 0, 0, 0.0, 0)]
