"""Dataset manifests, fingerprint classes and whitening against plain versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from telemark.llm import merkle_manifest, simhash_classes, whitening

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, low int, tree string, fingerprint string"
#: Null, empty, blank, repeated and long texts, null ids and sources, and columns whose names the operators use themselves.
ODD = [
    (1, None, "en", "a", 0), (2, "", "en", "a", None), (3, " \n\t", None, None, 3), (4, "One", "en", "", 3), (4, "One", "en", "", 3),
    (None, "a b c d", "en", "a", 7), (None, "A b c d", "en", "a", 7), (7, "x " * 5000, "de", "b", 10000), (8, "ü 漢字 " * 40, "zh", "b", 200), (9, "a b  c\td", "en", "a", 8),
]


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(9)
    rows = [(100 + i, " ".join(draw.choices("amber Birch cedar delta ember".split(), k=draw.randint(1, 30))), "en", "hot" if i % 3 else f"s{i % 17}", i) for i in range(400)]
    for i, text, *rest in rows[:100]:
        rows.append((1000 + i, text.replace("amber", "ember", 1), *rest))
    draw.shuffle(rows)
    return spark.createDataFrame([(*r, "d", 5, "t", "f") for r in rows + ODD], DOCS_SCHEMA)


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str]) -> tuple[list[list[tuple[str, str]]], str]:
    """The siblings of every node up to the top, and the top."""
    proofs, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        starts = range(0, len(nodes), 16)
        for s in starts:
            run = nodes[s : s + 16]
            for j in range(len(run)):
                for leaf in below[s + j]:
                    proofs[leaf].append(("".join(run[:j]), "".join(run[j + 1 :])))
        below = [sum(below[s : s + 16], []) for s in starts]
        nodes = [sha(*nodes[s : s + 16]) for s in starts]
    return proofs, "".join(nodes)


def plain_manifest(rows) -> list[tuple]:
    leaf = lambda r, text: sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.source, r.lang, r.n_chars, text)])
    sources = {}
    for r in rows:
        sources.setdefault(r.source, []).append(r)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    inner = {}
    for s in order:
        sources[s].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
        inner[s] = climb([leaf(r, r.text) for r in sources[s]])
    outer, root = climb([inner[s][1] for s in order])
    out = []
    for s, upper in zip(order, outer):
        for r, proof in zip(sources[s], inner[s][0]):
            digest = leaf(r, r.received_text)
            for left, right in proof + upper:
                digest = sha(left, digest, right)
            out.append((r.doc_id, leaf(r, r.text), inner[s][1], root, sha(*[a + b for a, b in proof + upper]), digest, digest == root))
    return out


def test_manifest_verifies_what_arrived_unchanged(documents):
    received = documents.withColumn("received_text", F.when(F.col("n_chars") % 5 == 0, F.lower("text")).otherwise(F.col("text")))
    got = sorted(map(tuple, merkle_manifest.verify_received(received).collect()), key=repr)
    want = sorted(plain_manifest(received.collect()), key=repr)
    assert got == want and {True, False} == {r[-1] for r in want}


@pytest.mark.parametrize("n", [0, 1, 2, 16, 17, 257])
def test_manifest_of_one_source(spark, n):
    rows = spark.range(n).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("en").alias("lang"), F.lit(1).alias("n_chars"), F.lit("t").alias("text"))
    got = merkle_manifest.verify_received(rows.withColumn("received_text", F.col("text"))).collect()
    assert sorted(map(tuple, got)) == sorted(plain_manifest(rows.withColumn("received_text", F.col("text")).collect())) and all(r.verified for r in got)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_classes(documents):
    rows = documents.collect()
    prints = [plain_fingerprint(r.text) for r in rows]
    reached = {r.doc_id: r.doc_id for r in rows if r.doc_id is not None}
    for _ in rows:
        before = dict(reached)
        for a, f in zip(rows, prints):
            for b, g in zip(rows, prints):
                if None not in (a.doc_id, b.doc_id) and (f ^ g).bit_count() <= 2:
                    reached[a.doc_id] = min(reached[a.doc_id], reached[b.doc_id])
        if before == reached:
            break
    want = [(r.doc_id, f"{f:016x}", reached.get(r.doc_id)) for r, f in zip(rows, prints)]
    assert sorted(map(tuple, simhash_classes.fingerprint_classes(documents).collect()), key=repr) == sorted(want, key=repr)
    assert len(set(reached.values())) < len(reached)
    assert simhash_classes.fingerprint_classes(documents.where("false")).count() == 0


def test_trees_find_all_within_the_radius():
    draw = np.random.default_rng(4)
    # Dense shards: values that differ in a few bits only.
    shards = [np.unique(draw.integers(0, 2**bits, n).astype(np.uint64)) for bits, n in ((10, 300), (3, 8), (60, 50), (1, 1))]
    for shard in shards:
        draw.shuffle(shard)
    values, first = np.concatenate(shards), np.concatenate([[0], np.cumsum([len(s) for s in shards])])
    query, other = simhash_classes.BKForest(values, first).near(np.arange(len(values)), 2)
    shard = np.searchsorted(first, np.arange(len(values)), "right")
    near = (np.bitwise_count(values[:, None] ^ values) <= 2) & (shard[:, None] == shard)
    assert sorted(zip(query.tolist(), other.tolist())) == sorted(zip(*(side.tolist() for side in np.nonzero(near))))


def test_links_of_a_dense_group(spark, monkeypatch):
    monkeypatch.setattr(simhash_classes, "FRONTIER", 100)
    values = np.random.default_rng(7).integers(0, 2**9, 200) | (1 << 62)
    links = simhash_classes.fingerprint_links(spark.createDataFrame([(int(v),) for v in set(values)], "fingerprint long")).distinct().collect()
    assert {frozenset(r) for r in map(tuple, links)} == {frozenset((int(a), int(b))) for a in values for b in values if 0 < int(a ^ b).bit_count() <= 2}


def test_fingerprints_of_sliced_arrays():
    texts = ["a b c", None, " One\ttwo  three four ", "", "one"]
    assert simhash_classes.fingerprints(pa.array(texts).slice(1)).tolist() == [plain_fingerprint(t) for t in texts[1:]]


def test_whitened_vectors(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 16)
    x = np.random.default_rng(5).normal(size=(150, 12)) @ np.diag(np.arange(1, 13)) / 8
    x[20:40] = x[19]
    bad = [(900, None), (901, []), (902, [float("nan")] + [1.0] * 11), (903, [None] + [1.0] * 11), (904, [float("-inf")] * 12), (905, [1.0] * 5)]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(*b, 0) for b in bad]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, n int")).collect()
    whole = np.floor(1024 * x).astype(np.int64) + 100_000
    n, total = len(x), whole.sum(0)
    centred = whole - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    want = centred @ axes / np.sqrt(values)
    found = np.zeros_like(want)
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert r.n == n and r.deviation == int(((n * whole[r.vec_id] - total) ** 2).sum()) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / np.var(whole, 0).sum())
    assert len(got) == 8 * n and np.allclose(found * np.sign((found * want).sum(0)), want, atol=1e-9)


def test_whitening_without_variance(spark):
    make = lambda rows: whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert make([]).count() == 0 and make([(1, None)]).count() == 0 and make([(1, [1.0, 2.0]), (2, [1.0, 2.0])]).count() == 0
    line = {(r.vec_id, r.component): abs(r.whitened) for r in make([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (None, [1.0, 2.0]), (2, [3.0, 2.0])]).collect()}
    assert line == pytest.approx({(1, 1): 1.0, (2, 1): 1.0, (None, 1): 1.0})
