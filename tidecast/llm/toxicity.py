"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, accents and invisible characters dropped,
look-alike letters, digits and signs to the letters they stand for, punctuation
to spaces.  An Aho-Corasick automaton then
finds all lexicon entries at the start of words in one pass.  At each word the
longest entry counts; exception phrases are entries of weight zero, so they
shield what they contain.  The weights' sum, normalised by the text's length,
gives the score.

Lexicon, exceptions and the scale of the score are learned from a bounded
sample of labelled documents: words and word beginnings that are much more
frequent in toxic than in other texts, and longer forms of them and phrases
that begin with them that are not.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidecast.llm.frames import id_and_text
from tidecast.session import cut_lineage

LABELLED_ROWS = 8_000
THRESHOLD = 0.3
BEGINNINGS = range(4, 9)
MIN_TOXIC_DOCS = 3
MIN_DEVIATIONS = 5.0

# Letters written as digits or signs, and Cyrillic and Greek letters that look Latin.
_STANDS_FOR = dict(zip("0134578@", "oieastba", strict=True)) | dict(
    zip("аеорсухіјѕԁԛαενικορτυ", "aeopcyxijsdqaevikoptu", strict=True))
_FOLD = {i: " " for i in range(128) if not chr(i).isalnum()}
_FOLD |= {i: None for i in (*range(0x300, 0x370), 0xAD, *range(0x200B, 0x2010), 0x2060, 0xFEFF)}
_FOLD |= {ord(a): b for a, b in _STANDS_FOR.items()} | {ord(c): " " for c in "«»…–—“”’‘„¿¡·"}


# Signs that stand for a letter only beside or between letters.
_DOLLAR = re.compile(r"(?<=[^\W\d_])\$+|\$+(?=[^\W\d_])")
_STROKE = re.compile(r"(?<=[^\W\d_])!(?=[^\W\d_])")


def fold(text: str) -> str:
    """Folded words, one space before, between and after them."""
    if not text.isascii():
        text = unicodedata.normalize("NFKD", text)
    if "$" in text:
        text = _DOLLAR.sub(lambda m: "s" * len(m[0]), text)
    if "!" in text:
        text = _STROKE.sub("i", text)
    return " " + " ".join(text.lower().translate(_FOLD).split()) + " "


def _entries(folded: str) -> set[str]:
    """Words, closed by a space, and word beginnings of a folded text."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in BEGINNINGS if len(w) >= n}


def _phrases(folded: str, first: set[str]) -> set[str]:
    """Word pairs of which the first word, or a beginning of it, is in ``first``."""
    words = folded.split()
    beginnings = {e[1:] for e in first if not e.endswith(" ")}
    whole = {e.strip() for e in first if e.endswith(" ")}
    telling = {w for w in set(words) if w in whole or any(w[:n] in beginnings for n in BEGINNINGS)}
    return {f" {a} {b} " for a, b in zip(words, words[1:]) if a in telling}


@dataclass(frozen=True)
class Lexicon:
    """Entry weights (0: exception) and the logistic coefficients of the score."""

    weights: dict[str, float]
    coefficients: tuple[float, ...]


def _automaton(weights: dict[str, float]) -> ahocorasick.Automaton | None:
    if not weights:
        return None
    found = ahocorasick.Automaton()
    for entry, weight in weights.items():
        found.add_word(entry, (len(entry), weight))
    found.make_automaton()
    return found


def _features(automaton: ahocorasick.Automaton | None, text: str) -> tuple[float, ...]:
    """The sum of matched weights, normalised by length in two ways, and its logarithm."""
    folded = fold(text)
    longest: dict[int, tuple[int, float]] = {}
    for end, (length, weight) in automaton.iter(folded) if automaton else ():
        longest[end - length] = max(longest.get(end - length, (0, 0.0)), (length, weight))
    total = sum(weight for _, weight in longest.values())
    words = folded.count(" ") - 1
    return total / (words + 10), np.log1p(total), total / np.sqrt(words + 10), 1.0


def _sampled(docs: DataFrame, marked: dict[int, int]) -> DataFrame:
    known = docs.sparkSession.createDataFrame(list(marked.items()), "doc_id long, toxic int")
    return docs.join(F.broadcast(known), "doc_id").filter("text is not null").select("toxic", "text")


def _entry_counts(sample: DataFrame, entries_of: Callable[[str], set[str]]) -> DataFrame:
    """``(entry, toxic, clean)``: in how many toxic and other documents each entry is."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()
        for b in batches:
            for toxic, text in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                counts[toxic].update(entries_of(fold(text.as_py())))
        entries = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(entries, pa.string()), pa.array([counts[1][e] for e in entries], pa.int64()),
             pa.array([counts[0][e] for e in entries], pa.int64())], ["entry", "toxic", "clean"])

    return (sample.mapInArrow(run, "entry string, toxic long, clean long")
            .groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def _choose_entries(sample: DataFrame, toxic_docs: int, clean_docs: int) -> dict[str, float]:
    """Log rate ratios of words and beginnings far more frequent in toxic texts, and their exceptions.

    An exception is a longer form of an entry, or a pair of words of which the
    first has one, that toxic texts don't have more often than others.
    """
    counts = cut_lineage(_entry_counts(sample, _entries))
    rate = (F.col("clean") + 0.5) / (clean_docs + 1)
    expected = rate * toxic_docs
    scored = counts.filter(F.col("toxic") >= MIN_TOXIC_DOCS).select(
        "entry", ((F.col("toxic") - expected) / F.sqrt(expected + 0.25)).alias("deviations"),
        (F.log((F.col("toxic") + 0.5) / (toxic_docs + 1)) - F.log(rate)).alias("weight"))
    chosen = {r["entry"]: r["weight"] for r in
              scored.filter((F.col("deviations") >= MIN_DEVIATIONS) & (F.col("weight") >= 1)).collect()}
    if not chosen:
        return chosen
    begins = [F.substring("entry", 1, n + 1).isin([e for e in chosen if len(e) == n + 1])
              for n in BEGINNINGS if any(len(e) == n + 1 for e in chosen)]
    longer = counts.filter(F.greatest(*begins, F.lit(False), F.lit(False)) & ~F.col("entry").isin(list(chosen)))
    first = set(chosen)
    phrases = _entry_counts(sample, lambda folded: _phrases(folded, first))
    usual = (F.col("clean") >= MIN_TOXIC_DOCS) & (F.col("toxic") <= expected)
    return chosen | {r["entry"]: 0.0 for r in longer.union(phrases).filter(usual).select("entry").collect()}


def _fit_scale(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small ridge penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w)),
                               x.T @ (p - y) + 0.01 * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: Iterable[str] = ()) -> Lexicon:
    """Learn from at most ``LABELLED_ROWS`` rows of ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    The rows are chosen by a hash of the id.  ``exceptions`` are further phrases
    that shield the entries they begin with.  Without toxic labels every score is 0.
    """
    docs = id_and_text(docs)
    marked = {r[0]: r[1] for r in
              labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
              .filter("doc_id is not null and toxic in (0, 1)")
              .groupBy("doc_id").agg(F.max("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(LABELLED_ROWS).collect()}
    toxic = sum(marked.values())
    if not toxic:
        return Lexicon({}, (0.0, 0.0, 0.0, -30.0))
    sample = _sampled(docs, marked)
    weights = _choose_entries(sample, toxic, len(marked) - toxic)
    weights |= {fold(e): 0.0 for e in exceptions}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(weights)
        for b in batches:
            rows = [_features(automaton, t.as_py()) for t in b.column(1)]
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(rows, pa.list_(pa.float64()))], ["toxic", "x"])

    rows = sample.mapInArrow(run, "toxic int, x array<double>").collect()
    if not rows:
        return Lexicon({}, (0.0, 0.0, 0.0, -30.0))
    return Lexicon(weights, _fit_scale(np.array([r["x"] for r in rows]), np.array([r["toxic"] for r in rows])))


def toxicity_scores(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``(doc_id, score)`` of every row, 0 to 1; a null or empty text has no matches."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, w = _automaton(lexicon.weights), np.array(lexicon.coefficients)
        for b in batches:
            x = np.array([_features(automaton, t.as_py() or "") for t in b.column(1)]).reshape(-1, 4)
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))))], ["doc_id", "score"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, score double")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the whole ``documents`` table, a quarter of it held out from learning.

    Returns ``doc_id``, ``held_out`` (the remainder of the id's CRC-32 by 4 is
    2), ``score`` and ``predicted`` (1 from a score of 0.3).
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    lexicon = learn_lexicon(docs, labels.filter(~held_out))
    return toxicity_scores(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
