"""The corpus operators against brute force, round trips and held-out labels.

All texts are made up for these tests.
"""

from __future__ import annotations

import datetime
import os
import random
import re
import sys
import time

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

import corpus_pipeline
from conftest import data_dir, spark
from tidecast.llm import (components, decontaminate, fingerprints, main_text, mixing, near_dedup, pseudonyms,
                          quality, sharding, token_rollup, toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, weight string, shard string"


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 6))) for _ in range(n)]


def documents(spark, texts):
    """Rows with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or ""), "own", "own")
                                  for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def odd_docs(spark):
    base = words(1, 60)
    long_text = " ".join(words(2, 120_000))
    return documents(spark, [" ".join(base), " ".join(base), " ".join([*base[:-1], "new"]), " ".join(words(3, 60)),
                             None, "", "  \n", "one two", "One  TWO", long_text, "x" * 5_000_000])


def brute_components(texts):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    found = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((found[i], found[j]))
                found = [low if f == high else f for f in found]
    return found


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rows = sorted(odd_docs.select("doc_id", "text").collect())
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(odd_docs).collect()}
    assert [got[r["doc_id"]]["component_id"] for r in rows] == brute_components([r["text"] for r in rows])
    kept = near_dedup.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == sorted(i for i, r in got.items() if r["kept"])


def test_near_duplicates_in_buckets_with_a_common_passage(spark):
    common = words(5, 60)
    texts = []
    for i in range(40):
        own = words(100 + i, 30)
        texts += [" ".join(common + own), " ".join([*common, *own[:-1], "edited"])]
    got = near_dedup.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == brute_components(texts)


def test_near_duplicates_of_no_rows(spark, odd_docs):
    assert near_dedup.near_duplicates(odd_docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()
    assert dict(got) == {i: 0 for i in range(51)} | {i: 100 for i in range(100, 140)}


def test_quality_selection_agrees_with_labels(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = quality.quality_selection(spark, folder).join(labels, "doc_id")
    right, total = got.agg(F.count_if(F.col("kept") == (F.col("quality") == 1)), F.count("*")).first()
    assert right / total > 0.93


def test_quality_selection_without_labels_keeps_texts_with_words(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    selection, _ = quality.fit_selection(odd_docs, none)
    kept = quality.keep_selected(odd_docs, selection)
    assert kept.columns == odd_docs.columns
    assert sorted(r[0] for r in kept.select("doc_id").collect()) == [0, 1, 2, 3, 7, 8, 9, 10]


def test_tiles_cover_a_rearranged_passage(spark):
    item = words(8, 40)
    swapped = words(9, 30) + item[20:] + words(10, 10) + item[:20] + words(11, 30)
    half = words(12, 30) + item[:20]
    docs = documents(spark, [" ".join(swapped), " ".join(half), " ".join(item).upper(), None, ""])
    bench = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, "too short")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): (r["matched_words"], r["tiles"])
           for r in decontaminate.benchmark_matches(docs, bench).collect()}
    assert got == {(0, 5): (40, 2), (2, 5): (40, 1)}
    clean = decontaminate.drop_contaminated(docs, bench)
    assert clean.columns == docs.columns and sorted(r[0] for r in clean.collect()) == [1, 3, 4]
    assert decontaminate.benchmark_matches(docs, bench.limit(0)).count() == 0


def test_schedule_gives_the_largest_first_to_the_least_loaded():
    assert sharding.schedule([(1, 5), (2, 4), (3, 3), (4, 3), (5, 3)], 2) == {1: 0, 2: 1, 3: 1, 4: 0, 5: 1}


def test_shards_keep_equal_texts_together_and_number_without_gaps(spark):
    docs = documents(spark, [" ".join(words(i // 3, 20)) for i in range(600)] + [None, None, ""])
    rows = sharding.shard_slots(docs).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert len({(texts[r["doc_id"]], r["shard"]) for r in rows}) == len(set(texts.values()))
    for s in range(8):
        own = [r for r in rows if r["shard"] == s]
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    sizes = [sum(r["size"] for r in rows if r["shard"] == s) for s in range(8)]
    assert max(sizes) < 1.1 * min(sizes)
    placed = {r["doc_id"]: r["shard"] for r in sharding.with_shard(docs).collect()}
    assert placed == {r["doc_id"]: r["shard"] for r in rows}
    assert sharding.shard_slots(docs.limit(0)).count() == 0


def test_each_whole_pass_over_a_source_has_its_own_order(spark):
    docs = spark.range(2100).selectExpr("id doc_id", "'a b' text", "if(id < 2000, 'big', 'small') source")
    mixed = mixing.mix_sources(docs, 3.5).filter("row.source = 'small'").collect()
    passes = [{r["row"]["doc_id"]: r["block"] for r in mixed if r["copy"] == c} for c in range(4)]
    assert [len(p) for p in passes[:3]] == [100] * 3 and 40 <= len(passes[3]) <= 60
    assert len({len(set(p.values())) for p in passes[:3]}) == 1 and all(0 <= b < 1024 for p in passes for b in p.values())
    orders = [sorted(p, key=lambda d: (p[d], d)) for p in passes[:3]]
    assert orders[0] != orders[1] != orders[2] != orders[0]


def test_mix_meets_the_repetition_limit(spark):
    docs = spark.createDataFrame([(i, "a b c d", "big" if i < 800 else None if i < 900 else "small")
                                  for i in range(1000)] + [(1000, None, "silent")],
                                 "doc_id long, text string, source string")
    got = {r[0]: r[1] for r in mixing.mix_sources(docs, 2.0).groupBy("row.source").count().collect()}
    assert got["big"] == 800 and got["silent"] == 1
    assert abs(got[None] - 200) <= 2 and abs(got["small"] - 200) <= 2
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    even = mixing.tempered([800, 100], mixing.find_exponent([800, 100], None, 0.6))
    assert mixing.entropy(even) == pytest.approx(0.6, abs=1e-6)


def test_lexicon_scores_agree_with_held_out_labels(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    got = toxicity.document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id")
    hit, wrong, missed = (got.filter(c).count() for c in (
        "predicted = 1 and toxic = 1", "predicted = 1 and toxic = 0", "predicted = 0 and toxic = 1"))
    assert 2 * hit / (2 * hit + wrong + missed) > 0.9


def test_lexicon_folds_disguises_and_respects_exceptions(spark):
    lexicon = toxicity.Lexicon({" idiot": 5.0, toxicity.fold("idiot proof"): 0.0}, (0.0, 2.0, 0.0, -2.0))
    docs = documents(spark, ["you 1dіot", "an idiot proof lock", "a lock", None, ""])
    got = [r["score"] > 0.3 for r in toxicity.toxicity_scores(docs, lexicon).orderBy("doc_id").collect()]
    assert got == [True, False, False, False, False]


def test_fingerprints_estimate_likeness_merge_and_round_trip(spark):
    a, b = words(20, 3000), words(21, 3000)
    rows = spark.createDataFrame([(" ".join(a), " ".join(a[:1000]), " ".join(a[:1500] + b[:1500]), None)],
                                 "a string, part string, half string, none string")
    s = {c: fingerprints.sketch(F.col(c)) for c in rows.columns}
    got = rows.select(
        fingerprints.likeness(s["a"], s["a"]).alias("same"), fingerprints.likeness(s["a"], s["half"]).alias("third"),
        fingerprints.containment(s["part"], s["a"]).alias("inside"),
        fingerprints.likeness(s["none"], s["a"]).alias("none"),
        (fingerprints.from_text(fingerprints.to_text(s["a"])) == s["a"]).alias("back"),
        (fingerprints.merge(s["part"], s["a"]) == s["a"]).alias("merged")).first()
    assert (got["same"], got["inside"], got["none"], got["back"], got["merged"]) == (1.0, 1.0, 0.0, True, True)
    assert abs(got["third"] - 1 / 3) < 0.12


def test_pseudonyms_keep_formats_and_links(spark):
    # Made-up personal data.
    text = "card 4539578763621486, +1 (415) 555-0132, 10.2.33.4, 2024-02-29, jane.d42@mail.example.com"
    rows = spark.createDataFrame([(text,), (text,), ("version 2.0 of 4539578763621487",), (None,), ("",)], "text string")
    got = [r["p"] for r in rows.select(pseudonyms.pseudonymise(F.col("text"), "key").alias("p")).collect()]
    assert got[0] == got[1] and got[0]["found"] == 5
    assert re.fullmatch(r"card \d{16}, \+1 \(\d{3}\) \d{3}-\d{4}, (\d{1,3}\.){3}\d{1,3}, \d{4}-\d\d-\d\d, "
                        r"[a-z]{4}\.[a-z]\d\d@mail\.example\.com", got[0]["text"])
    digits = [int(c) for c in got[0]["text"][5:21]][::-1]
    assert sum(digits[::2] + [2 * d - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0
    assert not any(v in got[0]["text"] for v in ("4539578763621486", "555-0132", "10.2.33.4", "2024-02-29", "jane"))
    assert [g["text"] for g in got[2:]] == ["version 2.0 of 4539578763621487", None, ""]


def test_card_numbers_are_found_beside_other_numbers(spark):
    # Made-up card numbers.
    plain, spaced, long = "4111111111111111", "4111 1111 1111 1111", "6212 3456 7890 1234 569"
    cases = [(f"{plain} 12/27", plain), (f"{spaced} 123", spaced), (f"12 {plain}", plain), (f"12 {spaced} 7", spaced),
             (f"1234 {spaced} 2027", spaced), (f"{plain} {plain}", plain), (f"{spaced} {spaced}", spaced),
             ("3782 822463 10005 1234", "3782 822463 10005"), ("4111-1111-1111-1111-123", "4111-1111-1111-1111"),
             (long, long)]
    rows = spark.createDataFrame(cases, "text string, card string")
    for r in rows.select("*", pseudonyms.pseudonymise(F.col("text"), "key")["text"].alias("got"),
                         pseudonyms.pseudonymise(F.col("card"), "key")["text"].alias("alone")).collect():
        assert r["alone"] != r["card"] and r["got"] == r["text"].replace(r["card"], r["alone"])


def test_dates_and_phone_numbers_keep_their_own_formats(spark):
    # Made-up dates and phone numbers.
    cases = ["12.03.1985", "3.12.1985", "03/12/1985", "12/25/1985", "25-12-1985", "1985/12/25", "+33 1 23 45 67 89",
             "+49 171 2345678", "0171 2345678", "030/1234567", "(030) 1234567", "01 23 45 67 89", "01712345678",
             "555-123-4567", "612 345 678", "912 34 56 78"]
    rows = spark.createDataFrame([(f"on {c}, or", c) for c in cases], "text string, value string").coalesce(1)
    for r in rows.select("value", pseudonyms.pseudonymise(F.col("text"), "key").alias("p")).collect():
        value, got = r["value"], r["p"]["text"][3:-4]
        assert r["p"]["found"] == 1 and got != value
        if re.search(r"\b(19|20)\d\d\b", value):
            assert re.sub(r"\d+", "", got) == re.sub(r"\d+", "", value)
            a, b, c = map(int, re.split("[./-]", got))
            y, m, d = (a, b, c) if a > 31 else (c, a, b) if value == "12/25/1985" else (c, b, a)
            assert datetime.date(y, m, d) and (value != "12/25/1985" or d > 12)
        else:
            assert re.sub(r"\d", "9", got) == re.sub(r"\d", "9", value)
            assert got.startswith(re.match(r"\(?0|\+\d+ |\d", value)[0])


def test_number_permutation_is_one_to_one(spark):
    got = spark.range(49).select(pseudonyms.permute_number(F.col("id"), 7, "k").alias("p")).collect()
    assert sorted(r["p"] for r in got) == list(range(49))


def test_rollup_applies_each_batch_once(spark, tmp_path):
    cols = "doc_id long, tokenizer string, source string, lang string, tokens long"
    rollup = token_rollup.TokenRollup(spark, str(tmp_path))
    first = spark.createDataFrame([(1, "v", "a", "en", 5), (1, "v", "a", "en", 5), (2, "v", "a", None, 7),
                                   (3, "v", "b", "en", 0)], cols)
    change = spark.createDataFrame([(1, "v", "b", "en", 9), (2, "v", "a", None, None), (9, "v", "a", "en", None)], cols)
    assert rollup.totals().count() == 0
    assert [rollup.commit(1, first), rollup.commit(1, change), rollup.commit(2, change), rollup.commit(2, change)] \
        == [True, False, True, False]
    assert [tuple(r) for r in rollup.totals().collect()] == [("v", "b", "en", 2, 9)]


def test_rollup_equals_a_recount_after_many_batches_and_merges(spark, tmp_path):
    cols = "doc_id long, tokenizer string, source string, lang string, tokens long"
    draw = random.Random(5)
    rollup = token_rollup.TokenRollup(spark, str(tmp_path), merge_after=2)
    state = {}
    for batch in range(6):
        rows = [(i, "v", draw.choice([None, "a", "b"]), "en", draw.choice([None, 0, 3, 8]))
                for i in draw.sample(range(12), 7 if batch else 12)]
        assert rollup.commit(batch, spark.createDataFrame(rows, cols))
        state |= {r[0]: r for r in rows}
    want = {}
    for _, tokenizer, source, lang, tokens in state.values():
        if tokens is not None:
            n, total = want.get((tokenizer, source, lang), (0, 0))
            want[tokenizer, source, lang] = (n + 1, total + tokens)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in rollup.totals().collect()} == want
    assert len(rollup._tables()) == 2 and not rollup.commit(0, spark.createDataFrame(rows, cols))


def test_small_batch_reads_only_the_parts_of_its_documents(spark, tmp_path):
    cols = "doc_id long, tokenizer string, source string, lang string, tokens long"
    rollup = token_rollup.TokenRollup(spark, str(tmp_path))
    rollup.commit(1, spark.range(3000).selectExpr("id doc_id", "'v' tokenizer", "'a' source", "'en' lang", "2L tokens"))
    # Every part but that of document 7 becomes unreadable.
    part = spark.range(7, 8).select(token_rollup._part("id", "id")).first()[0]
    for folder in (tmp_path / "entries").glob("table=*/part=*"):
        for file in folder.glob("*.parquet") if folder.name != f"part={part}" else ():
            file.write_text("not a table")
            (folder / f".{file.name}.crc").unlink(missing_ok=True)
    rollup.commit(2, spark.createDataFrame([(7, "v", "a", "en", 5)], cols))
    assert [tuple(r) for r in rollup.totals().collect()] == [("v", "a", "en", 3000, 6003)]


def test_rollup_counts_each_row_without_an_id(spark, tmp_path):
    cols = "doc_id long, tokenizer string, source string, lang string, tokens long"
    rollup = token_rollup.TokenRollup(spark, str(tmp_path))
    rollup.commit(1, spark.createDataFrame([(None, "v", "a", "en", 5), (None, "v", "a", "en", 5),
                                            (None, "v", "a", "en", None), (1, "v", "a", "en", 2)], cols))
    rollup.commit(2, spark.createDataFrame([(None, "v", "a", "en", 7), (1, "v", "a", "en", 3)], cols))
    assert [tuple(r) for r in rollup.totals().collect()] == [("v", "a", "en", 4, 20)]


def test_main_text_leaves_out_what_surrounds_the_article():
    page = """<html><body><header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use
    cookies</div><div id=main><h1>A &amp; B</h1><p>First   long <b>paragraph</b> of the story, told at some length
    <p>Second one<script>var a = "<p>";</script> goes on for a while as well.<ul><li>x</ul></div>
    <div class=comments><p>Nice!</div><form><input>Search</form><footer>&copy;</footer></body></html>"""
    assert main_text.main_text(page).split("\n") == [
        "A & B", "First long paragraph of the story, told at some length",
        "Second one goes on for a while as well.", "x"]
    assert main_text.main_text("") == "" and main_text.main_text("plain text") == "plain text"


RIVER = ["The river rose over night and the lower town was flooded, so the school stayed closed.",
         "By noon the water had gone back, and people began to clean their houses and shops."]
AROUND = ("<div>" + "".join(f"<a href=/{i}>Story number {i}</a> " for i in range(8)) + "</div>",
          "<div><p>Buy new boots today! <a href=/b>Order here</a></p></div><div>All rights reserved by the owner.</div>")


@pytest.mark.parametrize("frame", ["<body>{}</body>", "<body><div>{}</div></body>"])
@pytest.mark.parametrize("body, lines", [
    ("<div><h1>Flood</h1><p>{}</p><p>{}</p></div>", ["Flood", *RIVER]),
    ("<h1>Flood</h1><div><p>{}</p><p>{}</p><p>Yes.</p></div>", ["Flood", *RIVER, "Yes."]),
    ("<div><h1>Flood</h1><div><h2>A</h2><p>{0}</p><p>{1}</p></div><div><h2>B</h2><p>{0}</p><p>{1}</p></div>"
     "<div><h2>C</h2><p>Dry.</p></div></div>", ["Flood", "A", *RIVER, "B", *RIVER, "C", "Dry."])])
def test_main_text_without_an_article_leaves_out_plain_blocks_around_it(frame, body, lines):
    page = frame.format(AROUND[0] + body.format(*RIVER) + AROUND[1])
    assert main_text.main_text(page).split("\n") == lines


@pytest.mark.parametrize("page", [
    '<div class="content has-sidebar"><article>{}</article><div class=sidebar><p>Most read today</div></div>',
    '<div class="elementor-widget-text-editor">{}</div><div class=cookie-notice><p>We use cookies</div>',
    '<form action=/page>{}</form><form><p>Your mail address</form>'])
def test_main_text_is_kept_under_names_of_what_surrounds_it(page):
    text = f'<h1>Flood</h1><p>{RIVER[0]}</p><h2 id="related-work">Before</h2><p>{RIVER[1]}</p>'
    assert main_text.main_text(f"<body>{page.format(text)}</body>").split("\n") == [
        "Flood", RIVER[0], "Before", RIVER[1]]


def test_main_text_in_many_parts_of_one_name_is_kept_and_long_comments_are_not():
    parts = "".join(f"<div class=widget>{x}</div>" for x in ("<h1>Flood</h1>", *(f"<p>{r}</p>" for r in RIVER)))
    assert main_text.main_text(f"<body><div>{parts}</div></body>").split("\n") == ["Flood", *RIVER]
    comments = "".join(f"<p>{r}</p>" for r in RIVER * 2)
    page = f"<body><div><h1>Flood</h1><p>{RIVER[0]}</p></div><div class=comments>{comments}</div></body>"
    assert main_text.main_text(page).split("\n") == ["Flood", RIVER[0]]
    page = f"<body><div class=ad>{RIVER[0]}</div><article><p>Dry.</article></body>"
    assert main_text.main_text(page) == "Dry."


def test_density_chooses_the_main_text_whatever_the_tags():
    story = f"<h1>Flood</h1><p>{RIVER[0]}</p><p>{RIVER[1]}</p>"
    teasers = "<article><p>A dry year.</p></article><article><p>Cold nights.</p></article>"
    for page in (f"<div>{story}</div><div>{teasers}</div>", f"<div>{teasers}</div><article>{story}</article>",
                 f"<article>{story}</article>", f"<div>{story}</div>"):
        assert main_text.main_text(f"<body>{page}</body>").split("\n") == ["Flood", *RIVER]
    # An advert longer than the text under a heading.
    for tag in ("article", "div"):
        page = f"<body><div class=ad>{RIVER[0]}</div><{tag}><h1>Flood</h1><p>Dry.</{tag}></body>"
        assert main_text.main_text(page) == "Flood\nDry."


@pytest.mark.parametrize("tag", ["article", "main"])
def test_main_text_of_every_page_is_the_same_without_its_article_tag(spark, tag):
    pages = spark.read.parquet(data_dir("sf0.01/pages.parquet"), data_dir("odd/pages.parquet"))
    renamed = pages.withColumn("html", F.regexp_replace("html", f"(?i)<(/?){tag}\\b", "<$1div"))
    texts = [sorted((r["page_id"] or 0, r["text"]) for r in main_text.extract_main_text(p).collect())
             for p in (pages, renamed)]
    assert texts[0] == texts[1]


def test_unclosed_tags_take_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        main_text.main_text("<p>" + "<b>x</i><br>" * n)
        return time.process_time() - start

    seconds(100)
    assert seconds(32000) < 30 * seconds(4000)


def test_pipeline_runs_on_odd_tables(spark):
    out = corpus_pipeline.run(spark, data_dir("odd"))
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "shard"]
    assert out.count() > 0 and out.filter("shard is null").count() == 0
