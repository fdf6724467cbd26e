"""Exact and near duplicates, components and fingerprints against brute force.

All texts here are made up for the tests.
"""

import hashlib
import random
import re
import uuid

import pyarrow as pa
from pyspark.sql import functions as F

from macrolens.llm import exact_duplicates, near_duplicates
from macrolens.llm.common import hash_words
from macrolens.llm.components import connected_components
from macrolens.llm.fingerprints import chunk_set, containment, edit_probe, from_text
from macrolens.llm.near_duplicates import near_duplicates as find_near_duplicates
from macrolens.session import fresh_dir

SCHEMA = "doc_id long, text string, kept string, component_id string"


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)


def index(spark):
    return exact_duplicates.open_index(spark, f"digests_{uuid.uuid4().hex}",
                                       fresh_dir(spark, "index"), buckets=4)


def shingles(text, size):
    words = (text or "").encode().lower().split()
    count = min(size, len(words))
    return {tuple(words[i:i + count]) for i in range(len(words) - count + 1)} if words else set()


def classes(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    head = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    head[a] = head[b] = min(head[a], head[b])
    return head


def test_exact_duplicates_match_normalised_texts(spark):
    rows = [(5, "one  two"), (2, "one\ttwo"), (9, "one two"), (1, None), (7, ""), (3, " "),
            (4, "one two "), (6, "one two"), (8, "\n\n")]
    found = exact_duplicates.exact_duplicates(frame(spark, rows), index(spark)).collect()
    texts = {i: re.sub("[\x20\x09-\x0d]+", " ", t or "") for i, t in rows}
    assert len(found) == len(rows)
    for row in found:
        same = [i for i in texts if texts[i] == texts[row.doc_id]]
        assert (row.keep_id, row.group_size, row.kept) == (min(same), len(same),
                                                           row.doc_id == min(same))
        assert row.text_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


def test_digest_index_remembers_earlier_batches(spark):
    name = index(spark)
    exact_duplicates.exact_duplicates(frame(spark, [(10, "a"), (11, "b")]), name).count()
    later = exact_duplicates.exact_duplicates(frame(spark, [(1, "a"), (2, "c"), (3, "c")]), name)
    assert {r.doc_id: (r.keep_id, r.kept) for r in later.collect()} == {
        1: (10, False), 2: (2, True), 3: (2, False)}
    assert spark.table(name).count() == 3


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    # Small blocks, so that the large group is compared across blocks.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 400)
    monkeypatch.setattr(near_duplicates, "REPRESENTATIVES", 1)
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefg", k=5))
    base = [word() for _ in range(60)]
    rows = []
    for i in range(40):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(60)] = word()
        rows.append((100 - i, " ".join(copy)))
    rows += [(i, " ".join(word() for _ in range(30))) for i in range(200, 210)]
    rows += [(300, None), (301, ""), (302, " \n"), (303, "Two words"), (304, "two WORDS"),
             (305, "two"), (306, "again " * 5000), (307, "again " * 9)]
    for size, percent in ((3, 85), (5, 80)):
        expected = classes(rows, size, percent)
        found = find_near_duplicates(frame(spark, rows), size, percent).collect()
        assert {r.doc_id: r.component_id for r in found} == expected
        assert {r.doc_id: r.n_shingles for r in found} == {
            i: len(shingles(t, size)) for i, t in rows}
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 400).select(F.col("id").alias("node"), (F.col("id") - 1).alias("head"))
    apart = spark.createDataFrame([(1001, 1000), (1002, 1000), (1000, 1002)], "node long, head long")
    found = connected_components(chain.union(apart)).collect()
    assert {r.node: r.component for r in found} == (
        {i: 0 for i in range(400)} | {i: 1000 for i in (1000, 1001, 1002)})


def test_empty_tables(spark):
    none = frame(spark, [])
    assert find_near_duplicates(none).count() == 0
    assert exact_duplicates.exact_duplicates(none, index(spark)).count() == 0
    assert edit_probe(none).count() == 0


def test_edit_probe_follows_descending_ids(spark):
    rng = random.Random(1)
    rows = [(i * 7, "".join(rng.choices("abc déf\n", k=rng.randrange(600)))) for i in range(50)]
    rows += [(1000, None), (1001, "ß"), (1002, "x" * 50_000)]
    found = {r.doc_id: r for r in edit_probe(frame(spark, rows)).collect()}
    order = sorted(((i, t or "") for i, t in rows), reverse=True)
    assert len(found) == len(rows)
    for at, (doc, text) in enumerate(order):
        after, cut = order[(at + 1) % len(order)][1], len(text) // 3
        edited = text[:len(text) - cut] + after[:cut]
        assert found[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[doc].n_chars == len(text)
        assert found[doc].near_edited == containment(from_text(found[doc].fingerprint),
                                                     chunk_set(edited))


def test_fingerprint_survives_an_insertion():
    rng = random.Random(2)
    text = "".join(rng.choices("abcdefgh ", k=8000))
    moved = text[:3000] + "something new" + text[3000:]
    assert containment(chunk_set(text), chunk_set(moved)) > 0.95
    assert containment(chunk_set(text), chunk_set(text[::-1])) < 0.05
    assert containment(chunk_set(text[:2000]), chunk_set(text)) > 0.9
    assert int(chunk_set(text)["bytes"].sum()) == len(text)


def test_different_words_have_different_hashes():
    rng = random.Random(8)
    words = {"", "\0", "a\0", "x" * 256, "x" * 257, "x" * 5000, "é" * 9}
    words |= {"".join(rng.choices("ab01", k=rng.randrange(1, 30))) for _ in range(40_000)}
    words = sorted(words)
    hashes = hash_words(pa.array(words)).tolist()
    assert len(set(hashes)) == len(words)
    assert hash_words(pa.array(["zz", *words]).slice(1)).tolist() == hashes
    # A word has the same hash wherever it stands.
    assert hash_words(pa.array(words[::-1])).tolist() == hashes[::-1]
