"""Near-duplicates, components and code search against comparing everything."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from corpus import frame, odd_texts, words
from pyspark.sql import functions as F

from carewatch import session
from carewatch.llm import code_search, simhash
from carewatch.llm.components import components


def roots(nodes, pairs):
    """The smallest node that each node can reach."""
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for node in sorted(nodes):
        open_ = [node] if node not in found else []
        while open_:
            at = open_.pop()
            if at not in found:
                found[at] = node
                open_ += near[at]
    return found


def plain_fingerprint(text):
    own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not own:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(own[k:k + 3]).encode(), 42) for k in range(max(1, len(own) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark):
    draw = random.Random(8)
    base = [words(draw, 150) for _ in range(20)]
    texts = [(i, t) for i, t in odd_texts() if i is not None]
    for k in range(200):
        own = draw.choice(base).split(" ")
        own[draw.randrange(len(own))] = "changed"
        texts.append((100 + k, " ".join(own)))
    found = simhash.near_duplicates(frame(spark, texts)).collect()
    prints = {i: plain_fingerprint(t) for i, t in texts}
    assert len(found) == len(texts)
    assert all(r.fingerprint % (1 << 64) == prints[r.doc_id] for r in found)
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = roots(prints, close)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert len(set(expected.values())) < len(prints)


def test_texts_without_an_id(spark):
    found = simhash.near_duplicates(frame(spark, [(None, "x y z"), (3, "x y z"), (None, "other words here")])).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(None, 3), (3, 3), (None, None)}
    assert simhash.near_duplicates(frame(spark, [])).count() == 0


def test_links_of_large_groups_in_parts(spark):
    draw = random.Random(9)
    center = draw.getrandbits(63)
    prints = {center}
    while len(prints) < 400:
        prints.add(center ^ sum(1 << b for b in draw.sample(range(63), draw.randint(1, 5))))
    prints = dict(enumerate(sorted(prints)))
    table = spark.createDataFrame(list(prints.items()), "doc_id long, fingerprint long")
    found = [(r.a, r.b) for r in simhash.links(table, group_rows=50).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 12 for a, b in found)
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert roots(prints, found) == roots(prints, close)


def test_bit_planes_at_any_distance():
    draw = np.random.default_rng(2)
    values = draw.integers(0, 1 << 63, 200, dtype=np.uint64)
    asked = values[:50] ^ (np.uint64(1) << draw.integers(0, 64, 50, dtype=np.uint64))
    for distance in (0, 1, 2, 3, 5, 28, 33):
        block = np.arange(50) % 4
        kept, lanes = simhash.BitPlanes(values).near(asked, block, np.full(50, 0xFFFFFFFFFFFFFFFF, np.uint64), distance)
        found = np.zeros(50, np.uint64)
        found[kept] = lanes
        padded = np.append(values, np.zeros(56, np.uint64))
        for q in range(50):
            near = np.bitwise_count(padded[64 * block[q]:64 * block[q] + 64] ^ asked[q]) <= distance
            assert found[q] == sum(1 << int(k) for k in np.flatnonzero(near))


def test_components(spark):
    draw = random.Random(10)
    pairs = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(1000, 1040)] + [(2000, k) for k in range(2001, 2100)]
    found = {r.node: r.component for r in components(spark.createDataFrame([*pairs, (None, 5)], "a long, b long")).collect()}
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    assert found == roots(linked, pairs)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_nearest_codes(spark):
    draw = random.Random(11)
    centers = [draw.getrandbits(64) for _ in range(6)]
    codes = {k: draw.choice(centers) ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 9))) for k in range(400)}
    codes |= {1000 + k: centers[0] for k in range(60)}
    signed = lambda c: c - (1 << 64) if c >> 63 else c
    rows = [(k, signed(c)) for k, c in codes.items()]
    table = spark.createDataFrame([*rows, rows[0]], "vec_id long, code long")
    asked = [k for k in codes if k % 50 == 0]
    expected = {q: sorted(((codes[q] ^ c).bit_count(), k) for k, c in codes.items() if k != q)[:7] for q in asked}
    for sizes in ({}, {"block_codes": 90, "block_queries": 3}):
        found = defaultdict(list)
        for r in sorted(code_search.nearest(table, table.where("vec_id % 50 = 0"), 7, **sizes).collect()):
            found[r.query_id].append((r.distance, r.vec_id))
        assert found == expected


def test_small_tables_are_searched_in_many_tasks(spark):
    codes = spark.range(8000).select(F.xxhash64("id").alias("code"), F.array("id").alias("ids"))
    codes = session.materialize(codes, "codes")
    found = code_search.search_blocks(codes, codes.select(F.col("code").alias("query")), 1, code_search.BLOCK_CODES, code_search.BLOCK_QUERIES)
    tasks = found.withColumn("task", F.spark_partition_id()).groupBy("task").agg(F.count("*").alias("n"), F.max("distance").alias("far")).collect()
    assert len(tasks) >= 4 and sum(t.n for t in tasks) == 8000 and not any(t.far for t in tasks)
    # Large tables have enough blocks; more parts would only copy their codes.
    assert code_search.block_counts(100 << 20, 2 << 20, 1 << 20, 1 << 14) == (100, 128)


def test_nearest_codes_of_many_components(spark):
    draw = random.Random(12)
    centers = [[draw.choice([-1.0, 1.0]) for _ in range(150)] for _ in range(5)]
    vectors = {k: [-x if draw.random() < 0.05 else x for x in draw.choice(centers)] for k in range(300)}
    vectors |= {500: [], 501: centers[0][:70], 502: centers[0], 503: centers[0]}
    codes = code_search.sign_codes(spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>"), components=150)
    codes = session.materialize(codes, "codes")
    bits = {k: sum(1 << i for i, x in enumerate(v) if x > 0) for k, v in vectors.items()}
    assert {r.vec_id: [w % (1 << 64) for w in r.code] for r in codes.collect()} == {
        k: [b >> 64 * w & ((1 << 64) - 1) for w in range(3)] for k, b in bits.items()}
    for sizes in ({}, {"block_codes": 200, "block_queries": 5}):
        found = defaultdict(list)
        for r in sorted(code_search.nearest(codes, codes.where("vec_id % 50 = 0 or vec_id > 500"), 6, **sizes).collect()):
            found[r.query_id].append((r.distance, r.vec_id))
        assert found == {q: sorted(((bits[q] ^ b).bit_count(), k) for k, b in bits.items() if k != q)[:6]
                         for q in bits if q % 50 == 0 or q > 500}
    assert code_search.nearest(codes.limit(0), codes.limit(0)).count() == 0


def test_vectors_longer_than_stated_are_refused(spark):
    vectors = spark.createDataFrame([(1, [1.0] * 65)], "vec_id long, embedding array<float>")
    with pytest.raises(Exception, match="more than 64 components"):
        code_search.sign_codes(vectors).collect()


def test_fewer_codes_than_wanted_and_odd_vectors(spark):
    rows = [(1, [1.0] * 64), (2, [1.0, None, -1.0]), (3, None), (None, [1.0]), (4, [])]
    codes = code_search.sign_codes(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert {r.vec_id: r.code for r in codes.collect()} == {1: -1, 2: 1, 4: 0}
    found = sorted(tuple(r) for r in code_search.nearest(codes, codes.where("vec_id = 2")).collect())
    assert found == [(2, 1, 4, 1), (2, 2, 1, 63)]
    assert code_search.nearest(codes.limit(0), codes.limit(0)).count() == 0
