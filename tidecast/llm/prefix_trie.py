"""The trie of all conversation beginnings, with totals of every subtree.

A node is a distinct sequence of first turns.  The trie is built by halving its
height again and again, as in a van Emde Boas layout: a cut at half depth
leaves an upper trie and a forest of lower ones.  All tries of a level are cut
at once, so the number of passes grows with the logarithm of the longest
conversation.

On the way down, each conversation's prefix at a cut gets its name from the
name at the top of its trie and the turns in between.  On the way up, the
total of each lower trie is grafted onto the nodes above its root.  No step
needs a conversation, or the conversations of a node, in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidecast.operators.ordering import number_within
from tidecast.session import cut_lineage


def _name(*parts: F.Column) -> F.Column:
    """A 16-byte name of some binary parts, the same for equal parts only."""
    return F.substring(F.unhex(F.sha2(F.concat(*parts), 256)), 1, 16)


def _named_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, depth, turn_name, chars)`` of every turn, in order; depth counts from 1."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    named = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        _name(F.unhex(F.sha2(F.encode(role, "UTF-8"), 256)), F.encode(text, "UTF-8")).alias("turn_name"),
        F.char_length(text).cast("long").alias("chars"), role.alias("role"), F.substring(text, 1, 64).alias("start"))
    return cut_lineage(number_within(named, "conv_id", "turn", "role", "start", "turn_name", name="depth")
                       .select("conv_id", "depth", "turn_name", "chars"))


def _spans(named: DataFrame, levels: int) -> list[DataFrame]:
    """Per level ``k``, the names of all complete runs of ``2 ** k`` turns, ``span`` counting from 0."""
    found = [named.select("conv_id", (F.col("depth") - 1).alias("span"), F.col("turn_name").alias("name"))]
    for _ in range(1, levels):
        halves = found[-1].groupBy("conv_id", F.shiftright("span", 1).alias("span")).agg(
            F.min_by("name", "span").alias("a"), F.max_by("name", "span").alias("b"), F.count("*").alias("n"))
        found.append(cut_lineage(halves.filter("n = 2").select("conv_id", "span", _name("a", "b").alias("name"))))
    return found


def _prefixes(ids: DataFrame, spans: list[DataFrame]) -> DataFrame:
    """``(conv_id, depth, name)`` of every prefix of every conversation, the empty one included."""
    cuts = ids.select("conv_id", F.lit(0).cast("long").alias("depth"), _name(F.lit(b"")).alias("name"))
    for span in reversed(spans):
        below = span.filter("span % 2 = 0").select(
            F.col("conv_id").alias("own_id"), F.shiftright("span", 1).alias("at"), F.col("name").alias("turns"))
        both = F.array(F.struct((F.col("depth") * 2).alias("depth"), "name"),
                       F.struct((F.col("depth") * 2 + 1).alias("depth"), _name("name", "turns").alias("name")))
        cuts = (cuts.join(below, (F.col("conv_id") == F.col("own_id")) & (F.col("depth") == F.col("at")), "left")
                .select("conv_id", F.explode(both).alias("cut"))
                .filter("cut.name is not null").select("conv_id", "cut.depth", "cut.name"))
    return cut_lineage(cuts)


def _subtree_totals(nodes: DataFrame, prefixes: DataFrame, levels: int, values: list[str]) -> DataFrame:
    """``nodes`` (name, conv_id, depth and ``values``) with ``values`` summed over each node's subtree."""
    for k in range(levels):
        size = 1 << k
        span = F.shiftright("depth", k + 1)
        roots = nodes.filter(F.col("depth") % (2 * size) == size).select(
            F.col("conv_id").alias("own_id"), span.alias("own_span"), *values)
        above = prefixes.filter(F.col("depth") % (2 * size) < size).select("conv_id", span.alias("span"), "name")
        grafts = (above.join(roots, (F.col("conv_id") == F.col("own_id")) & (F.col("span") == F.col("own_span")))
                  .groupBy(F.col("name").alias("onto")).agg(*(F.sum(v).alias(f"more_{v}") for v in values)))
        nodes = cut_lineage(nodes.join(grafts, F.col("name") == F.col("onto"), "left").select(
            "name", "conv_id", "depth", *((F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values)))
    return nodes


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text), and where each conversation ends.

    Turns are read by ``turn``, nulls first, equal ones by role and text; a null role
    or text counts as empty.  ``conversations`` (conv_id) may name more conversations,
    which have no turns.  Turns without a ``conv_id`` belong to none and are left out.

    A node is known by its ``depth`` and its ``conv_id``, the smallest that begins
    with it.  The first table has ``conv_id``, ``depth``, ``parent_conv_id`` (null
    for the root), ``n_convs`` that begin with the node, ``n_children``, and over
    its subtree, itself included, ``n_leaves`` and ``saved_chars``: the characters
    that need no second copy if every distinct beginning is kept once.  The second has
    ``conv_id`` with the ``node_conv_id`` and ``depth`` of the node it ends at.
    Without conversations both are empty.
    """
    named = _named_turns(turns)
    ids = named.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long")))
    ids = cut_lineage(ids.distinct())
    levels = (named.agg(F.max("depth")).first()[0] or 0).bit_length()
    prefixes = _prefixes(ids, _spans(named, levels)) if levels else cut_lineage(
        ids.select("conv_id", F.lit(0).cast("long").alias("depth"), _name(F.lit(b"")).alias("name")))
    nodes = cut_lineage(prefixes.groupBy("name").agg(F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
                                                     F.count("*").alias("n_convs")))
    above = prefixes.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("parent"))
    linked = cut_lineage(nodes.join(above, ["conv_id", "depth"], "left")
                         .join(named.select("conv_id", "depth", "chars"), ["conv_id", "depth"], "left"))
    children = linked.filter("parent is not null").groupBy(F.col("parent").alias("name")).agg(
        F.count("*").alias("n_children"))
    linked = cut_lineage(linked.join(children, "name", "left").fillna(0, ["n_children", "chars"]))
    weighed = linked.select("name", "conv_id", "depth", F.when(F.col("n_children") == 0, 1).otherwise(0)
                            .cast("long").alias("n_leaves"),
                            ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_chars"))
    totals = _subtree_totals(weighed, prefixes, levels, ["n_leaves", "saved_chars"])
    parents = nodes.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = (linked.join(parents, "parent", "left").join(totals.select("name", "n_leaves", "saved_chars"), "name")
             .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"))
    last = prefixes.groupBy("conv_id").agg(F.max_by("name", "depth").alias("name"))
    ends = last.join(nodes.select("name", F.col("conv_id").alias("node_conv_id"), "depth"), "name").drop("name")
    return found, ends
