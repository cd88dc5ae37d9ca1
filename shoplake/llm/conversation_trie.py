"""The trie of all conversations: what they share from their first turn on.

Training on conversations that begin alike repeats work. The trie has one node
per distinct beginning, so a node's members share everything up to it.

A node is known by a hash of its turns that can be extended turn by turn, so
beginnings are compared without ever being written out. Totals over a node's
subtree come from a rollup in bands of fixed height. Each node adds its values
to its ancestors within its band only. Then the top nodes of all bands form a
trie that is flatter by the height of a band; it is rolled up the same way, and
the completed totals flow back into the band above. So a row is copied at most
``BAND`` times, and the number of rounds is the logarithm of the depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import stored
from shoplake.operators.numbering import positions

#: Levels of the trie that a node's values climb in one round.
BAND = 16
#: Turns whose hashes one task combines at a time.
RUN = 1024
#: Conversation ids put into one text at a time.
IDS = 10_000

_NO_IDS = hashlib.sha256(b"").hexdigest()


def _node(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def _hashed_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns as conv, depth (from 1), a, b (two hashes of place and content) and words."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
        F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    numbered = positions(rows, [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")], ["conv"], "depth")
    return numbered.select(
        "conv", F.col("depth").cast("long").alias("depth"),
        F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b"), "words",
    )


def _combined(turns: DataFrame, longest: int, run: int) -> DataFrame:
    """Replace a and b by their combination over all turns up to this one.

    Conversations are cut into runs, so that even a huge one is spread over
    tasks; the hashes of whole runs are combined the same way.
    """
    turns = turns.withColumn("run", F.floor((F.col("depth") - 1) / run))
    upto = Window.partitionBy("conv", "run").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    inside = turns.withColumns({c: F.bit_xor(c).over(upto) for c in ("a", "b")})
    if longest <= run:
        return inside.drop("run")
    whole = turns.groupBy("conv", (F.col("run") + 1).alias("depth")).agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    before = _combined(whole, -(-longest // run), run).select("conv", F.col("depth").alias("run"), F.col("a").alias("a0"), F.col("b").alias("b0"))
    return inside.join(before, ["conv", "run"], "left").withColumns(
        {c: F.col(c).bitwiseXOR(F.coalesce(f"{c}0", F.lit(0))) for c in ("a", "b")}
    ).drop("run", "a0", "b0")


def _subtree_sums(paths: DataFrame, nodes: DataFrame, sums: list[str], deepest: int, band: int) -> DataFrame:
    """Add up the columns ``sums`` over the subtree of every node: node and the sums.

    ``paths`` has every conversation's nodes (conv, depth from 0, node);
    ``nodes`` has one row per node with one of its conversations.
    """
    steps = paths.groupBy("conv", F.floor(F.col("depth") / band).alias("band")).agg(
        F.sort_array(F.collect_list(F.struct("depth", "node"))).alias("steps")
    )

    def climb(rows: DataFrame) -> DataFrame:
        """Give the sums of rows (conv, band, n) to the first n nodes of the conversation in the band."""
        found = rows.join(steps, ["conv", "band"]).select(F.explode(F.slice("steps", 1, F.col("n"))).alias("s"), *sums)
        return found.select("s.node", *sums)

    def added(rows: DataFrame) -> DataFrame:
        return rows.groupBy("node").agg(*[F.sum(c).alias(c) for c in sums])

    depth = F.col("depth")
    inside = climb(nodes.select("conv", F.floor(depth / band).alias("band"), (depth % band + 1).cast("int").alias("n"), *sums))
    if deepest < band:
        return added(inside)
    inside = stored(added(inside), "band-sums")
    tops = nodes.filter(depth % band == 0).select("node", "conv", F.floor(depth / band).alias("depth"))
    higher = paths.filter(depth % band == 0).select("conv", F.floor(depth / band).alias("depth"), "node")
    complete = _subtree_sums(higher, tops.join(inside, "node"), sums, deepest // band, band)
    below = tops.join(complete, "node").select("conv", (depth - 1).alias("band"), F.lit(band).alias("n"), *sums)
    return added(inside.select("node", *sums).union(climb(below)))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its texts, joined by commas; rows come sorted by node."""

    def rows(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({
            "a": [key[0] for key, _ in done], "b": [key[1] for key, _ in done], "ends_sha256": [d.hexdigest() for _, d in done],
        })

    current, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
            if (a, b) == current:
                digest.update(b",")
            else:
                if current:
                    done.append((current, digest))
                current, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        if done:
            yield rows(done)
    if current:
        yield rows([(current, digest)])


def _end_digests(ends: DataFrame) -> DataFrame:
    """Digest of the ascending ids of the conversations that end at each node.

    A digest has to see a node's ids in order. So that the one task that does
    this for a very common conversation has little to read, ids are first
    joined into long texts, each over a fixed range of ids.
    """
    joined = ends.groupBy("node", F.floor(F.col("conv") / IDS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv")).cast("array<string>"), ",").alias("ids")
    )
    ordered = joined.select("node.a", "node.b", "range", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "range")
    return ordered.mapInArrow(_digests, "a long, b long, ends_sha256 string").select(_node(F.col("a"), F.col("b")).alias("node"), "ends_sha256")


def _with_parents(nodes: DataFrame, total: int) -> DataFrame:
    """Add parent_conv_id, the conv_id of each node's parent.

    Parents of more than a thousandth of all nodes, of which there are fewer
    than a thousand, are broadcast, so their children stay where they are.
    """
    parents = nodes.filter("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    many = 1000 * F.col("n_children") > total
    near = nodes.join(F.broadcast(parents.filter(many).drop("n_children")), "parent", "left")
    far = near.filter("parent_conv_id is null").drop("parent_conv_id").join(parents.filter(~many).drop("n_children"), "parent", "left")
    return near.filter("parent_conv_id is not null").unionByName(far)


def prefix_trie(
    turns: DataFrame,
    ids: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    band: int = BAND,
    run: int = RUN,
) -> DataFrame:
    """All distinct beginnings of conversations, and what their members share.

    Returns one row per node: conv_id (its smallest member), depth (turns),
    parent_conv_id (null at the root), n_convs (members), n_children, n_leaves
    (childless nodes in its subtree, itself included), saved_tokens (words that
    need no repeated training: each node's last text counts once for every
    member but the first, summed over the subtree) and ends_sha256 (digest of
    the ascending ids, joined by commas, of members that end here).

    ``ids`` may list more conversations (in ``conv_col``), which count even
    without turns. Turns are ordered by number, null first; those that share a
    number stand in a fixed order of their contents. Null roles and texts count
    as empty. Turns without a conversation belong to none and are left out. Texts
    and conversations may be of any length. Without conversations there are no
    nodes. Other columns do not matter.
    """
    rows = stored(_hashed_turns(turns, conv_col, turn_col, role_col, text_col), "conversation-turns")
    convs = rows.select("conv")
    if ids is not None:
        convs = convs.union(ids.select(F.col(conv_col).cast("long")).filter(F.col(conv_col).isNotNull()))
    deepest = rows.agg(F.max("depth")).first()[0] or 0
    none = F.lit(0).cast("long")
    before = _node(F.col("a").bitwiseXOR(F.col("own_a")), F.col("b").bitwiseXOR(F.col("own_b")))
    own = rows.withColumns({"own_a": F.col("a"), "own_b": F.col("b")})
    paths = stored(
        _combined(own, deepest, run).select("conv", "depth", _node(F.col("a"), F.col("b")).alias("node"), before.alias("parent"), "words")
        .union(convs.distinct().select("conv", none, _node(none, none), F.lit(None).cast("struct<a: long, b: long>"), none)),
        "conversation-paths",
    )
    nodes = paths.groupBy("node").agg(
        F.min("conv").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.max("words").alias("words"),
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = stored(
        nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long"))), "trie-nodes"
    )
    own_values = nodes.select(
        "node", F.col("conv_id").alias("conv"), "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    sums = _subtree_sums(paths.select("conv", "depth", "node"), own_values, ["n_leaves", "saved_tokens"], deepest, band)
    ends = _end_digests(paths.groupBy("conv").agg(F.max_by("node", "depth").alias("node")))
    return _with_parents(nodes, nodes.count()).join(sums, "node").join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_NO_IDS)).alias("ends_sha256"),
    )
