"""The trie of conversation prefixes, with totals of every subtree.

Conversations that begin with the same turns share the nodes of those turns, so the
trie shows how much of a conversation set is repeated prefix and need be processed
only once.

A node is known by the digest of its turns.  Digests are made from short stretches of a
conversation, then from stretches of those, so no task needs a whole conversation.
Subtree totals come from tree contraction, which takes a number of rounds that grows
with the logarithm of the tree's size, however deep or broad it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiffin.llm.balance import look_up, numbered
from tiffin.llm.corpus import read_corpus
from tiffin.session import shared_root

#: Turns, or digests of shorter stretches, in one stretch.
STRETCH = 64
#: Conversation ids that are joined to one string before they are hashed.
IDS_IN_PIECE = 4096


def _compress(alive: DataFrame, values: list[str]) -> DataFrame:
    """Links from every node with one child to the end of its chain: the first node
    below it that hasn't exactly one child.

    A link has its ``node``, ``end``, length ``n``, the ``values`` of all that lies in the node's
    subtree but not in the end's, and the node's own ``parent`` and ``above`` sums.
    """
    unary = alive.where("n_below = 1")
    links = unary.select(
        "node", F.col("child").alias("end"), F.lit(1).cast("long").alias("n"), "parent",
        *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values], *[f"above_{v}" for v in values],
    )
    links = links.join(unary.select(F.col("node").alias("end"), F.lit(True).alias("goes_on")).hint("merge"), "end", "left").checkpoint()
    while not links.where("goes_on").isEmpty():
        # A link that goes on skips to the end of the link there, so chains halve.  Such
        # links are equally long, so no two have the same end.
        onward = links.select(F.col("node").alias("end"), F.struct("end", "n", "goes_on", *values).alias("next"))
        longer = links.where("goes_on").join(onward.hint("merge"), "end").withColumns(
            {"end": F.col("next.end"), "goes_on": F.col("next.goes_on")} | {c: F.col(c) + F.col(f"next.{c}") for c in ("n", *values)}
        )
        links = links.where("goes_on is null").unionByName(longer.drop("next")).checkpoint()
    return links.drop("goes_on")


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """Sum values over the subtree of every node, itself included.

    ``tree`` has a unique long ``node``, its ``parent`` (null for a root) and the numbers
    ``values``.  Returns ``node`` and the totals under the same names.

    Each round first compresses chains of nodes with one child into their lower ends,
    then rakes all leaves into their parents.  Less than half of the nodes are left,
    since each that isn't a leaf has two children or more.  Going back through the
    rounds, the total of a chain's end completes those of the nodes on the chain.  Both
    sides of every join grow with the tree, so none is broadcast through the driver.
    """
    shared_root(tree.sparkSession)
    # What was folded between a node and its parent is kept in its ``above`` sums.
    alive = tree.select("node", "parent", *values, *[F.lit(0).cast("long").alias(f"above_{v}") for v in values]).checkpoint()
    totals, chains = alive.select("node", *values).limit(0), []
    while not alive.isEmpty():
        below = alive.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count("*").alias("n_below"), F.min("node").alias("child"), *[F.sum(f"above_{v}").alias(f"below_{v}") for v in values]
        )
        alive = alive.join(below.hint("merge"), "node", "left").fillna(0, ["n_below"]).checkpoint()
        links = _compress(alive, values)
        alive = alive.where("n_below <> 1").select("node", "parent", "n_below", *values, *[f"above_{v}" for v in values])
        if not links.isEmpty():
            # The longest link to an end starts at the top of its chain.
            top = F.struct("parent", *[(F.col(f"above_{v}") + F.col(v)).alias(v) for v in values])
            ends = links.groupBy(F.col("end").alias("node")).agg(F.max_by(top, "n").alias("top"), F.max("n").alias("n")).checkpoint()
            chains.append((links.select("node", "end", *values), ends.select("node", "n")))
            alive = alive.join(ends.drop("n").hint("merge"), "node", "left").withColumns(
                {"parent": F.when(F.col("top").isNull(), F.col("parent")).otherwise(F.col("top.parent"))}
                | {f"above_{v}": F.coalesce(f"top.{v}", f"above_{v}") for v in values}
            ).drop("top").checkpoint()
        leaves = alive.where("n_below = 0")
        totals = totals.union(leaves.select("node", *values))
        given = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            *[F.sum(F.col(v) + F.col(f"above_{v}")).alias(f"given_{v}") for v in values]
        )
        alive = alive.where("n_below > 0").drop("n_below").join(given.hint("merge"), "node", "left").withColumns(
            {v: F.col(v) + F.coalesce(f"given_{v}", F.lit(0)) for v in values}
        ).drop(*[f"given_{v}" for v in values]).checkpoint()
    for links, ends in reversed(chains):
        known = ends.join(totals.hint("merge"), "node").select(F.col("node").alias("end"), "n", F.struct(*values).alias("total")).checkpoint()
        found = look_up(links, known, ["end"]).select("node", *[(F.col(v) + F.col(f"total.{v}")).alias(v) for v in values])
        totals = totals.union(found).checkpoint()
    return totals


def _with_prefixes(turns: DataFrame) -> DataFrame:
    """Add ``prefix``, the digest of a conversation's turns up to each ``depth``."""
    turns = turns.withColumn("stretch", F.floor((F.col("depth") - 1) / STRETCH))
    here = Window.partitionBy("conv_id", "stretch").orderBy("depth")
    turns = turns.withColumn("prefix", F.sha2(F.array_join(F.collect_list("digest").over(here), ","), 256))
    if (turns.agg(F.max("depth")).first()[0] or 0) > STRETCH:
        # Whole stretches are to the stretches before them what turns are to turns.
        whole = turns.where((F.col("depth") > 0) & (F.col("depth") % STRETCH == 0))
        whole = whole.select("conv_id", (F.col("stretch") + 1).alias("depth"), F.col("prefix").alias("digest")).checkpoint()
        before = _with_prefixes(whole).select("conv_id", F.col("depth").alias("stretch"), F.col("prefix").alias("before"))
        turns = turns.join(before, ["conv_id", "stretch"], "left").withColumn(
            "prefix", F.when(F.col("before").isNull(), F.col("prefix")).otherwise(F.sha2(F.concat_ws(",", "before", "prefix"), 256))
        ).drop("before")
    return turns.drop("stretch")


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each node's ids, whose pieces follow each other in order."""
    node, ids = None, hashlib.sha256()
    for batch in batches:
        done = []
        for at, piece in zip(batch["node"], batch["ids"]):
            if at == node:
                ids.update(b",")
            else:
                done.append((node, ids.hexdigest()))
                node, ids = at, hashlib.sha256()
            ids.update(piece.encode())
        yield pd.DataFrame([x for x in done if x[0] is not None], columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame([(node, ids.hexdigest())], columns=["node", "ends_sha256"])


def _ends_sha256(ends: DataFrame) -> DataFrame:
    """Per ``node``, the SHA-256 of its ascending, comma-joined ``conv_id`` values.

    A digest has to see its ids one after the other.  They are sorted and joined to
    long strings by many tasks, so that the one which hashes a node has few rows to read.
    """
    placed = numbered(ends, "node", "conv_id")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    pieces = placed.groupBy("node", F.floor(F.col("number") / IDS_IN_PIECE).alias("piece")).agg(ids.alias("ids"))
    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInPandas(_hashed, "node long, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Build the trie of conversations from ``turns``.

    ``turns`` has a row per conversation (``conv_id``) and ``depth``: its turns from 1 without
    gaps, each with a ``digest`` and a ``size``, and a row of depth 0 that stands for no turns.
    Returns one row per node, the root included: ``conv_id`` (the smallest of its members,
    the conversations that begin with its turns), ``depth``, ``parent_conv_id`` (the parent's
    conv_id), ``n_convs`` (members), ``n_children``, ``n_leaves`` (nodes without children in
    its subtree), ``saved_tokens`` (the size that members repeat there) and ``ends_sha256``
    (of the members that end at this node).
    """
    shared_root(turns.sparkSession)
    turns = _with_prefixes(turns.checkpoint()).checkpoint()
    nodes = turns.groupBy("depth", "prefix").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.first("size").alias("size")
    ).withColumn("node", F.monotonically_increasing_id()).checkpoint()
    groups = nodes.select("depth", "prefix", "n", "node", F.col("conv_id").alias("first_conv"))
    placed = look_up(turns.select("conv_id", "depth", "prefix"), groups, ["depth", "prefix"]).select("conv_id", "depth", "node", "first_conv").checkpoint()
    # A node's parent is where its smallest member was one turn before.
    parents = placed.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"), F.col("first_conv").alias("parent_conv_id"))
    tree = nodes.drop("prefix").join(parents.hint("merge"), ["conv_id", "depth"], "left").checkpoint()
    children = tree.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = tree.join(children.hint("merge"), "node", "left").fillna(0, ["n_children"]).withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n") - 1) * F.col("size"),
    }).checkpoint()
    totals = subtree_totals(tree, ["n_leaves", "saved_tokens"])
    ends = _ends_sha256(placed.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("last.node", "conv_id"))
    return tree.drop("n_leaves", "saved_tokens").join(totals.hint("merge"), "node").join(ends.hint("merge"), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", F.col("n").alias("n_convs"), "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def rebuilt_conversations(conversations: DataFrame, lends: int = 5, heads: int = 9) -> DataFrame:
    """Conversations that start like another one, as ``turns`` of a trie.

    A conversation c takes its first h turns from conversation c - c % ``lends``, as far as
    that has them, and keeps its own after the first h; h is the CRC-32 of its decimal
    id modulo ``heads``.  Turns are in the order of ``turn``, nulls first; equal ones are
    ordered by a digest of role and text.  A null role or text counts as empty.  Rows without
    a ``conv_id`` are left out.
    """
    shared_root(conversations.sparkSession)
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    entries = conversations.where("conv_id is not null").select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    entries = numbered(entries, "conv_id", "turn", "digest").drop("turn")
    convs = entries.groupBy("conv_id").agg(F.min("number").alias("start"), F.count("*").alias("n")).withColumns({
        "source": F.col("conv_id") - F.col("conv_id") % lends, "h": F.crc32(F.col("conv_id").cast("string").cast("binary")) % heads,
    }).checkpoint()
    lenders = convs.select(F.col("conv_id").alias("source"), F.col("n").alias("has"))
    convs = convs.join(lenders, "source", "left").withColumn("taken", F.least("h", F.coalesce("has", F.lit(0)))).drop("has").checkpoint()
    entries = look_up(entries, convs, ["conv_id"]).withColumn("at", F.col("number") - F.col("start")).checkpoint()
    first = entries.where(F.col("at") < heads - 1).select(F.col("conv_id").alias("source"), "at", "digest", "size")
    parts = [
        convs.select("conv_id", F.lit(0).cast("long").alias("depth"), F.lit("").alias("digest"), F.lit(0).cast("long").alias("size")),
        convs.select("conv_id", "source", "h").join(first, "source").where("at < h").select("conv_id", F.col("at") + 1, "digest", "size"),
        entries.where("at >= h").select("conv_id", F.col("at") - F.col("h") + F.col("taken") + 1, "digest", "size"),
    ]
    return parts[0].union(parts[1]).union(parts[2])


def conversation_trie(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The prefix trie of all conversations, rebuilt so that they share beginnings."""
    return prefix_trie(rebuilt_conversations(read_corpus(spark, corpus_dir, "conversations")))
