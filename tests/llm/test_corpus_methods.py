"""What each corpus operator's method promises, on small made-up texts."""

from __future__ import annotations

import os
import random
import sys
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from conftest import spark
from tidecast.llm import decontaminate, fingerprints, pseudonyms, quality, toxicity


def plain_tiles(doc, item):
    """Greedy tiling by comparing all places."""
    doc, item, tiles = list(doc), list(item), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for d in range(len(doc)):
                n = 0
                while i + n < len(item) and d + n < len(doc) and item[i + n] == doc[d + n] is not None:
                    n += 1
                best = max(best, (n, -i, -d))
        n, i, d = best[0], -best[1], -best[2]
        if n < 5:
            return tiles
        tiles.append((d, i, n))
        doc[d:d + n], item[i:i + n] = [None] * n, [None] * n


def test_tiles_equal_those_found_by_comparing_all_places():
    draw = random.Random(1)
    for _ in range(60):
        item = draw.choices(range(draw.choice([2, 30])), k=draw.randint(5, 40))
        doc = []
        for start in draw.choices(range(len(item)), k=3):
            doc += item[start:start + draw.randint(3, 25)] + draw.choices(range(30), k=3)
        got = decontaminate.tile(*(np.array(x, np.uint64) * np.uint64(0x9E3779B97F4A7C15) for x in (doc, item)))
        assert got == plain_tiles(doc, item)


def test_short_items_and_long_repeats_are_found(spark):
    docs = spark.createDataFrame([(1, "we say open the red door now"), (2, "open the door"), (3, "la " * 20_000),
                                  (4, None), (5, "the red"), (6, "door"), (6, "OPEN the  red")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "open the red"), (2, "la " * 1_000), (3, ""), (4, "Door")], "item_id long, text string")
    began = time.time()
    got = sorted((r["doc_id"], r["item_id"], r["matched_words"])
                 for r in decontaminate.benchmark_matches(docs, items).collect())
    assert got == [(1, 1, 3), (1, 4, 1), (2, 4, 1), (3, 2, 1000), (6, 1, 3), (6, 4, 1)]
    assert time.time() - began < 60
    assert decontaminate.benchmark_matches(docs.limit(0), items).count() == 0


def test_fingerprints_hold_exactly_the_hashes_below_the_fraction(spark):
    texts = [" ".join(random.Random(i).choices("abcdefghijklmnop", k=n)) for i, n in enumerate((0, 1, 4, 5, 9, 300, 4000))]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    words = F.filter(F.split("text", " "), lambda w: w != "")
    every = F.transform(F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1))),
                        lambda i: F.shiftrightunsigned(F.xxhash64(F.slice(words, i, 5)), 1))
    for r in rows.select("text", fingerprints.sketch(F.col("text")).alias("got"), every.alias("every")).collect():
        want = {h for h in r["every"] if h < fingerprints.FRACTION * 2**63} if r["text"] else set()
        assert r["got"] == sorted(want)


def test_documents_near_the_cut_are_drawn_with_a_chance_that_rises_with_their_weight(spark):
    rows = spark.range(40_000).withColumn("weight", (F.col("id") % 9 - 4) * quality.TEMPERATURE)
    noisy = quality._noisy(F.col("weight"), F.col("id"), 0.0, quality.TEMPERATURE)
    shares = [r[1] for r in rows.groupBy("weight").agg(F.avg((noisy > 0.4).cast("int"))).orderBy("weight").collect()]
    assert shares == sorted(shares) and shares[0] < 0.05 and 0.3 < shares[4] < 0.7 and shares[-1] > 0.95


@pytest.mark.parametrize("disguised", ["1d10t", "id!ot", "ＩＤＩＯＴ", "ïdíôt", "id​iot", "іdіоt", "IDIOT"])
def test_disguises_fold_to_the_word(disguised):
    assert toxicity.fold(f"You {disguised}!") == " you idiot "


def test_signs_stay_signs_away_from_letters():
    assert toxicity.fold("a$$ for $5, ok!") == " ass for s ok "
    assert toxicity.fold("Well! Done") == " well done "


def test_phrases_and_long_words_are_learned(spark):
    """Texts with made-up insults: one word is harmless in a phrase, one is very long."""
    long, draw = "grumblewort" * 4, random.Random(6)

    def around(phrase: str) -> str:
        usual = draw.choices([f"usual{i}" for i in range(30)], k=8)
        return " ".join([*usual[:4], phrase, *usual[4:]])

    toxic = [around(w) for w in ("blarg", long) for _ in range(60)]
    clean = [around("blarg festival") for _ in range(25)] + [around("day") for _ in range(900)]
    docs = spark.createDataFrame(list(enumerate(toxic + clean)), "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < len(toxic)).cast("int").alias("toxic"))
    lexicon = toxicity.learn_lexicon(docs, labels)
    assert lexicon.weights[" blarg festival "] == 0 and lexicon.weights[f" {long} "] > 1
    new = spark.createDataFrame([(1, around("blarg")), (2, around("blarg festival")), (3, around(long)), (4, None)],
                                "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(new, lexicon).collect()}
    assert min(scores[1], scores[3]) > 0.3 > max(scores[2], scores[4])
    empty = toxicity.learn_lexicon(docs.limit(0), labels)
    assert toxicity.toxicity_scores(docs.limit(0), empty).count() == 0


def test_one_number_has_one_pseudonym_in_every_spelling(spark):
    # Made-up card, phone and account numbers.
    same = [["4539578763621486", "4539 5787 6362 1486", "4539-5787-6362-1486"],
            ["+14155550132", "+1 (415) 555-0132", "+1 415 555 0132", "(415) 555-0132", "415-555-0132"],
            ["+49 171 2345678", "0171 2345678", "01712345678", "+491712345678"],
            ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"], ["GB82 WEST 1234 5698 7654 32"]]
    rows = spark.createDataFrame([(i, v, f"call {v}, or") for i, own in enumerate(same) for v in own],
                                 "number int, value string, text string").coalesce(1)
    found = {}
    for r in rows.select("*", pseudonyms.pseudonymise(F.col("text"), "key").alias("p")).collect():
        got = r["p"]["text"][5:-4]
        assert r["p"]["found"] == 1 and got != r["value"] and len(got) == len(r["value"])
        bare = "".join(c for c in got if c.isalnum())
        found.setdefault(r["number"], set()).add(bare[-9:])
        if r["number"] > 2:
            assert int("".join(str(int(c, 36)) for c in bare[4:] + bare[:4])) % 97 == 1 and bare[:2] == r["value"][:2]
    assert all(len(v) == 1 for v in found.values())


def test_plain_numbers_and_wrong_accounts_stay(spark):
    texts = ["700 000 000 people", "DE88370400440532013000", "AB12 CDEF GHIJ", "1 200 000", "in 2024"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in rows.select(pseudonyms.pseudonymise(F.col("text"), "key")["text"]).collect()] == texts


def test_the_key_is_drawn_once(spark):
    assert pseudonyms.private_key(spark) == pseudonyms.private_key(spark) and len(pseudonyms.private_key(spark)) == 64
