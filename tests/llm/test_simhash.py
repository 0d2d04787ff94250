"""SimHash fingerprints and their links against brute force.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import random
import re
import sys

import pytest
import xxhash

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from conftest import data_dir, spark
from tidecast.llm import components, simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(ids, bits):
    found = list(ids)
    for i, a in enumerate(bits):
        for j in range(i):
            if (a ^ bits[j]).bit_count() <= 4 and found[i] != found[j]:
                low, high = sorted((found[i], found[j]))
                found = [low if f == high else f for f in found]
    return found


def test_every_pair_within_the_radius_shares_a_table():
    draw, masks = random.Random(1), simhash.covering_masks()
    for _ in range(5_000):
        differing = sum(1 << i for i in draw.sample(range(64), 4))
        assert any(m & differing == 0 for m in masks)


@pytest.mark.parametrize("block", [simhash.BLOCK_BYTES, 11])
def test_fingerprints_equal_their_definition(monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK_BYTES", block)
    draw = random.Random(2)
    texts = ["", " \n", "one", "One  two\tTHREE", "a b c d", "É é x y z", "x" * 5000, "a b c d e " * 50]
    texts += [" ".join(draw.choices(["ab", "c", "déf", "G"], k=n)) for n in range(40)]
    assert [simhash.fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def test_components_equal_brute_force_on_texts_and_odd_rows(spark):
    draw = random.Random(3)
    base = draw.choices([f"w{i}" for i in range(500)], k=400)
    texts = [" ".join([*base[:i], "new", *base[i + 1:]]) for i in range(60)]
    texts += [" ".join(draw.choices(base, k=30)) for _ in range(40)] + [None, "", " ", "one two", "ONE two", *texts[:5]]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)],
                                 "doc_id long, text string, bits string, component string")
    got = sorted(simhash.similar_fingerprints(docs).collect())
    bits = [plain_fingerprint(t) for t in texts]
    assert [r["fingerprint"] for r in got] == [f"{b:016x}" for b in bits]
    assert [r["component_id"] for r in got] == brute_components(range(len(texts)), bits)
    assert simhash.similar_fingerprints(docs.limit(0)).count() == 0


def test_rows_without_an_id_keep_their_links(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "e f g h")],
                                 "doc_id long, text string")
    got = simhash.similar_fingerprints(docs).select("doc_id", "component_id").collect()
    assert sorted(map(str, map(tuple, got))) == ["(7, 7)", "(7, 7)", "(None, 7)", "(None, None)"]


@pytest.mark.parametrize("compared", [simhash.COMPARED, 1, 6])
def test_crowded_buckets_lose_no_link(spark, compared):
    draw = random.Random(4)
    values = {draw.getrandbits(64) for _ in range(50)}
    for centre in list(values)[:6]:
        unstable = draw.sample(range(64), 16)
        values |= {centre ^ sum(1 << i for i in unstable if draw.random() < 0.5) for _ in range(40)}
    values = sorted(values)
    nodes = spark.createDataFrame([(simhash._signed(v),) for v in values], "bits long")
    links = simhash.fingerprint_links(nodes, compared)
    found = dict(components.connected_components(links, "a", "b").collect())
    got = [found.get(simhash._signed(v), simhash._signed(v)) for v in values]
    want = brute_components(map(simhash._signed, values), values)
    assert got == want and len(set(got)) > 50


def test_whole_table_equals_brute_force(spark):
    folder = data_dir("sf0.001")
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    got = {r["doc_id"]: r["component_id"] for r in simhash.fingerprint_components(spark, folder).collect()}
    ids = sorted(texts)
    assert [got[i] for i in ids] == brute_components(ids, [plain_fingerprint(texts[i]) for i in ids])
