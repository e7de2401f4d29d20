"""The prefix trie of a table of conversations: what a prompt cache would share.

A node stands for the conversations that begin with the same turns.

1. Every turn becomes a hash of its place, role and text.  The hashes of a
   conversation up to some turn, combined by exclusive or, name that beginning.
2. Equal conversations collapse into one weighted sequence, with the list of
   those that end there.  From then on only one of each is worked on.
3. Sequences that are no beginning of another are the trie's leaves.
4. Nodes are the beginnings of the sequences, with summed weights.

A node belongs to the conversation that names it, its smallest.  Conversations
own their nodes from some depth down to their end, so sums over a subtree need
only one total per sequence and no pairs of nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.storage import keep

# Turns of a conversation that one task takes in order; longer ones are stitched together.
STRETCH = 4096
# Conversation ids that are listed together: ids in a range of this size.
LISTED = 1 << 16
NODE = ["depth", "x", "y"]


def _running(turns: DataFrame, stretch: Column, order: list, totals: dict[str, tuple[Column, str]]) -> DataFrame:
    """Add running totals within each conversation, up to and with each row.

    `totals` maps a name to an aggregate and the operator that joins two of
    its results.  Stretches of a conversation are worked on apart from each
    other, so that one with very many turns is no task of its own.
    """
    turns = turns.withColumn("stretch", stretch)
    here = Window.partitionBy("conv_id", "stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    ends = turns.groupBy("conv_id", "stretch").agg(*(total.alias(f"{name}_end") for name, (total, _) in totals.items()))
    earlier = {"sum": F.sum, "xor": F.bit_xor}
    carried = ends.select("conv_id", "stretch", *(
        F.coalesce(earlier[kind](f"{name}_end").over(before), F.lit(0)).alias(f"{name}_before") for name, (_, kind) in totals.items()))
    added = turns.join(carried, ["conv_id", "stretch"])
    for name, (total, kind) in totals.items():
        own, old = total.over(here), F.col(f"{name}_before")
        added = added.withColumn(name, own + old if kind == "sum" else own.bitwiseXOR(old))
    return added.drop("stretch", *(f"{name}_before" for name in totals))


def _beginnings(conversations: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth, the hashes x and y of the turns so far, those before it, and its text's length."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = keep(conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), F.char_length(text).cast("long").alias("chars"),
        F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b")), "turns")
    first = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 60)))
    placed = _running(turns, first, [F.asc_nulls_first("turn"), "role", "a", "b"], {"depth": (F.count("*"), "sum")})
    placed = keep(placed.select("conv_id", "depth", "chars", F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b")), "turns")
    named = _running(placed, F.floor(F.col("depth") / STRETCH), ["depth"], {"x": (F.bit_xor("a"), "xor"), "y": (F.bit_xor("b"), "xor")})
    return named.select("conv_id", "depth", "x", "y", F.col("x").bitwiseXOR(F.col("a")).alias("x_before"),
                        F.col("y").bitwiseXOR(F.col("b")).alias("y_before"), "chars")


def _sequences(ends: DataFrame) -> DataFrame:
    """Equal conversations as one: its node, smallest conv_id, number, and the digest of the ids that end there.

    Ids are listed in ranges first.  A digest reads a node's lists one after
    the other, so a conversation with very many copies needs no more memory.
    """
    ids = F.array_sort(F.collect_list("conv_id"))
    lists = ends.groupBy(*NODE, F.floor(F.col("conv_id") / LISTED).alias("part")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"),
        F.array_join(F.transform(ids, lambda i: i.cast("string")), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, first, n, digested = None, None, 0, None
        for batch in batches:
            done = []
            for *key, own, count, text in zip(*(batch.column(c).to_pylist() for c in (*NODE, "conv_id", "n", "ids"))):
                if key == node:
                    digested.update(b"," + text.encode())
                    n += count
                    continue
                if node is not None:
                    done.append((*node, first, n, digested.hexdigest()))
                node, first, n, digested = key, own, count, hashlib.sha256(text.encode())
            yield _rows(done)
        if node is not None:
            yield _rows([(*node, first, n, digested.hexdigest())])

    return lists.repartition(*NODE).sortWithinPartitions(*NODE, "part") \
        .mapInArrow(digest, "depth long, x long, y long, conv_id long, n long, ends_sha256 string")


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 6
    kinds = [pa.int64()] * 5 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*NODE, "conv_id", "n", "ends_sha256"])


def prefix_trie(conversations: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie, from the root at depth 0, which every conversation belongs to.

    conv_id is the smallest conversation that begins with the node's turns and
    parent_conv_id that of the node above (null for the root).  n_convs counts
    the node's conversations, n_children the nodes right below, n_leaves the
    childless nodes of its subtree, itself included.  saved_tokens adds up,
    over the subtree, the characters of each node's last text for every
    conversation but the first.  ends_sha256 is the digest of the ids that end
    at the node, ascending and joined by commas (of nothing if none does).

    `conversations` has conv_id, turn, role and text.  Turns follow by number,
    null first, equal numbers by role and then by a hash of the text; repeated
    rows are turns of their own.  A null role or text is empty; rows with a null
    conv_id are left out.  `conv_ids` may name more conversations, which have no
    turns if they are not in the table.  Without any there is no node.
    """
    turns = keep(_beginnings(conversations), "beginnings")
    ends = turns.groupBy("conv_id").agg(
        F.max("depth").alias("depth"), F.max_by("x", "depth").alias("x"), F.max_by("y", "depth").alias("y"))
    if conv_ids is not None:
        named = conv_ids.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct()
        ends = named.join(ends, "conv_id", "full").fillna(0, NODE)
    sequences = keep(_sequences(ends), "sequences")

    # A sequence that goes on in another one is no leaf.
    own = turns.join(sequences.select("conv_id", "n"), "conv_id")
    inner = own.select((F.col("depth") - 1).alias("depth"), F.col("x_before").alias("x"), F.col("y_before").alias("y")).distinct()
    leaves = sequences.join(inner, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = sequences.select("conv_id", "n").join(leaves, "conv_id", "left").fillna(0, ["leaf"])
    long = lambda v: F.lit(v).cast("long")
    root = weighted.select("*", long(0).alias("depth"), long(0).alias("x"), long(0).alias("y"),
                           long(None).alias("x_before"), long(None).alias("y_before"), long(0).alias("chars"))
    members = keep(turns.join(weighted, "conv_id").unionByName(root), "members")

    nodes = keep(members.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n_convs"), F.sum("leaf").alias("n_leaves"),
        F.max("x_before").alias("x_before"), F.max("y_before").alias("y_before"),
        ((F.sum("n") - 1) * F.max("chars")).alias("saved")), "nodes")

    # A subtree holds all that its sequences own, except what its own conversation owns further up.
    owned = nodes.groupBy("conv_id").agg(F.sum("saved").alias("owned")).where("owned > 0")
    below = members.select("conv_id", *NODE).join(owned, "conv_id").groupBy(*NODE).agg(F.sum("owned").alias("below"))
    summed = _running(nodes, F.floor(F.col("depth") / STRETCH), ["depth"], {"so_far": (F.sum("saved"), "sum")})

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("x_before").alias("x"), F.col("y_before").alias("y")) \
        .agg(F.count("*").alias("n_children"))
    counted = keep(
        summed.join(below, NODE, "left").join(children, NODE, "left").join(sequences.select(*NODE, "ends_sha256"), NODE, "left").select(
            *NODE, "conv_id", "x_before", "y_before", "n_convs", F.coalesce("n_children", long(0)).alias("n_children"), "n_leaves",
            (F.coalesce("below", long(0)) - F.col("so_far") + F.col("saved")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")), "nodes")
    return _with_parents(counted).select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add the conversation of the node above.

    Nodes with very many children, at most a thousand of them, are broadcast;
    the others are joined, and none of those has more than a thousandth of all nodes.
    """
    many = nodes.count() // 1000
    above = nodes.where("n_children > 0").select(
        (F.col("depth") + 1).alias("depth"), F.col("x").alias("x_before"), F.col("y").alias("y_before"),
        F.col("conv_id").alias("parent_conv_id"), "n_children")
    link = ["depth", "x_before", "y_before"]
    large = F.broadcast(above.where(F.col("n_children") > many).drop("n_children"))
    small = above.where(F.col("n_children") <= many).drop("n_children")
    return nodes.join(large, link).unionByName(nodes.where("depth > 0").join(large, link, "left_anti").join(small, link)) \
        .unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
