"""Threshold-scaled document fingerprints, built from column expressions only.

A fingerprint keeps every five-word shingle hash below a fixed fraction of the
hash range, so it is a fair sample of the text's shingles, as large as the text
calls for.  Resemblance, and containment between texts of very unequal length,
follow from the hashes that two fingerprints share, and fingerprints of parts
merge into the fingerprint of the whole set of shingles.

A text of few shingles may keep no hash; each is kept with a chance of
``FRACTION``.  Such a text looks like any other without hashes and unlike all
that have some.  The fraction suits documents of a few hundred words.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
FRACTION = 1 / 2
_BELOW = int(FRACTION * 2**63)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _hash(values: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(values), 1)


def _keep(hashes: Column) -> Column:
    """The sorted hashes that a fingerprint retains."""
    return F.sort_array(F.array_distinct(F.filter(hashes, lambda x: x < _BELOW)))


def sketch(text: Column) -> Column:
    """The fingerprint of a text as a sorted array of hashes.

    Words are lower-cased and separated by white space.  Fewer than five words
    are one shingle; a null text or one without words has an empty fingerprint.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")
    return _let(words, lambda w: _keep(
        F.when(F.size(w) >= SHINGLE_WORDS, F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(1))),
            lambda i: _hash(F.slice(w, i, SHINGLE_WORDS))))
        .when(F.size(w) > 0, F.array(_hash(w))).otherwise(F.array().cast("array<bigint>"))))


def merge(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' shingles together."""
    return F.sort_array(F.array_union(a, b))


def _shared(a: Column, b: Column) -> Column:
    return F.size(F.array_intersect(a, b)).cast("double")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles in common, of all in either; 1 for two empty fingerprints."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(_let(_shared(a, b), lambda both: both / (total - both)))


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the first text's shingles that the second has; 1 if it has none."""
    return F.when(F.size(a) == 0, 1.0).otherwise(_shared(a, b) / F.size(a))


def to_text(hashes: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def from_text(text: Column) -> Column:
    """The fingerprint that :func:`to_text` wrote."""
    return F.transform(F.regexp_extract_all(text, F.lit("[0-9A-F]{16}"), F.lit(0)),
                       lambda h: F.conv(h, 16, 10).cast("long"))
