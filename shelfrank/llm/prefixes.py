"""What conversations share: the trie of their first turns.

A turn is known by a fixed-width id, the big-endian hash of its role and text, so a
conversation is a byte string.  Conversations are sorted by these strings and cut into
ranges of bounded size, and each task puts one range into an adaptive radix tree
(``radix``).  Only depths at the end of a turn are nodes of the result.

A range holds all conversations below most of its nodes, so their figures are final.  Only
prefixes of its first and last conversation can continue in a neighbouring range; these
few nodes are passed on as parts and added up, however many conversations they have.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfrank.llm import radix
from shelfrank.sources.checkpoints import materialize

#: Bytes of a turn's id.
WIDTH = 16
#: Turns that one tree holds on average.
TREE_TURNS = 65_536

_PART = ("edge boolean, id binary, up array<binary>, conv_id long, depth int, parent_id binary, parent_conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long, last_chars long, first_end long, ends string")
_PART_ARROW = pa.schema([
    ("edge", pa.bool_()), ("id", pa.binary()), ("up", pa.list_(pa.binary())), ("conv_id", pa.int64()),
    ("depth", pa.int32()), ("parent_id", pa.binary()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
    ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("last_chars", pa.int64()),
    ("first_end", pa.int64()), ("ends", pa.string())])


def sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, as ``id1, id2, chars``.

    Turns without a number come first; equal numbers are ordered by role, then by the first 64
    characters of the text.  A NULL role or text is empty, and rows without a conversation are
    left out.  A conversation is one row, with 24 bytes a turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    ids = [F.xxhash64(F.lit(n), role, text).alias(f"id{n}") for n in (1, 2)]
    one = turns.where("conv_id IS NOT NULL").select(
        "conv_id", F.struct("turn", role.alias("role"), F.substring(text, 1, 64).alias("begin"), *ids,
                            F.char_length(text).alias("chars")).alias("t"))
    in_order = F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t["id1"], t["id2"], t["chars"]))
    return one.groupBy("conv_id").agg(in_order.alias("turns"))


def _tree(rows: Iterator[tuple[int, bytes, np.ndarray]]) -> tuple[radix.Node, list[bytes]]:
    """The tree of conversations sorted by key and id, and the first and last key.

    A key's value has the ids of its conversations and the lengths of its turns."""
    root, edges = radix.Node(b""), []
    for key, same in groupby(rows, key=lambda r: r[1]):
        same = list(same)
        radix.insert(root, key, ([r[0] for r in same], same[0][2]))
        edges = [edges[0] if edges else key, key]
    return root, edges


def _prefix_ids(key: bytes) -> list[bytes]:
    """Identities of all prefixes of a key that end with a turn, the empty one first."""
    digest, ids = hashlib.blake2b(digest_size=16), []
    for at in range(0, len(key) + 1, WIDTH):
        ids.append(digest.digest())
        digest.update(key[at:at + WIDTH])
    return ids


class _Walk:
    """Visits a tree from its leaves up and lists its nodes as rows of ``_PART``."""

    def __init__(self, root: radix.Node, edges: list[bytes]):
        self.edges = [(key, _prefix_ids(key)) for key in dict.fromkeys(edges)]
        self.rows: list[tuple] = []
        self.visit(root)

    def on_edge(self, key: bytes) -> list[bytes] | None:
        """Identities by depth along an edge of the range that ``key`` begins, if there is one."""
        return next((ids for edge, ids in self.edges if edge.startswith(key)), None)

    def visit(self, root: radix.Node) -> None:
        # Entries: node, key of its branching point, and what its children came to.
        stack, done = [(root, b"", None)], {}
        while stack:
            node, above, seen = stack.pop()
            key = above + node.path
            if seen is None:
                stack.append((node, above, True))
                stack += [(below, key + bytes([byte]), None) for byte, below in node.children()]
                continue
            parts = [done.pop(id(below)) for _, below in node.children()]
            done[id(node)] = self.close(node, key, len(above), parts)

    def close(self, node: radix.Node, key: bytes, start: int, parts: list[tuple]) -> tuple:
        """Lists the nodes between a branching point and ``key``, deepest first.

        Gives (conversations, smallest, lengths of turns, nodes without a listed parent,
        leaves, saved) of what lies below the branching point."""
        ends, chars = node.value or ([], None)
        n = len(ends) + sum(p[0] for p in parts)
        smallest = min([*ends[:1], *(p[1] for p in parts)], default=None)
        chars = parts[0][2] if chars is None and parts else chars
        waiting = [row for p in parts for row in p[3]]
        leaves, saved = sum(p[4] for p in parts), sum(p[5] for p in parts)
        first = -(-start // WIDTH) if start else 0
        for depth in range(len(key) // WIDTH, first - 1, -1):
            own = key[:depth * WIDTH]
            here = ends if len(own) == len(key) else []
            ids = self.on_edge(own)
            last = int(chars[depth - 1]) if depth else 0
            text = ",".join(map(str, here))
            if ids is None:
                leaves = leaves or 1
                saved += (n - 1) * last
                children = len(waiting)
                for row in waiting:
                    self.rows.append((*row[:6], smallest, *row[7:]))
                waiting = [(False, None, None, smallest, depth, None, None, n, children, leaves, saved, None, None,
                            hashlib.sha256(text.encode()).hexdigest())]
                continue
            # What lies below is final, but this node may have more elsewhere.
            self.rows += [(*row[:5], ids[depth], None, *row[7:]) for row in waiting]
            up = [ids[depth - (1 << k)] for k in range(depth.bit_length())]
            self.rows.append((True, ids[depth], up, smallest, depth, up[0] if up else None, None, n, len(waiting),
                              leaves, saved, last, here[0] if here else None, text if here else None))
            waiting, leaves, saved = [], 0, 0
        return n, smallest, chars, waiting, leaves, saved


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of one range of conversations."""
    def rows() -> Iterator[tuple[int, bytes, np.ndarray]]:
        for batch in batches:
            ids, chars = batch.column("ids"), batch.column("chars")
            for n, conv in enumerate(batch.column("conv_id").to_pylist()):
                yield conv, ids[n].values.to_numpy().astype(">i8").tobytes(), chars[n].values.to_numpy()

    root, edges = _tree(rows())
    if edges:
        found = _Walk(root, edges).rows
        for a in range(0, len(found), 10_000):
            columns = zip(*found[a:a + 10_000])
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _PART_ARROW)],
                                             schema=_PART_ARROW)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists of ids, which arrive in order and are read one by one."""
    node, digest = None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"id": pa.array([node], pa.binary()), "ends_sha256": [digest.hexdigest()]})

    for batch in batches:
        for own, ends in zip(batch.column("id").to_pylist(), batch.column("ends")):
            if own == node:
                digest.update(b",")
            else:
                if node is not None:
                    yield done()
                node, digest = own, hashlib.sha256()
            digest.update(ends.as_py().encode())
    if node is not None:
        yield done()


def _edge_nodes(parts: DataFrame) -> DataFrame:
    """The nodes that several ranges may share, with the sums of their parts."""
    edge = parts.where("edge")
    nodes = materialize(edge.groupBy("id").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent_id").alias("parent_id"),
        F.first("up").alias("up"), F.sum("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
        F.first("last_chars").alias("last_chars")))
    more = nodes.groupBy(F.col("parent_id").alias("id")).agg(F.count(F.lit(1)).alias("more"))
    nodes = nodes.join(more, "id", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    below = nodes.select(
        "id", "up", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_leaves")).cast("long").alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("last_chars")).alias("saved_tokens"))
    # Sums over subtrees: after round k, a node has those of all nodes less than 2^k turns below it.
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    for k in range(deepest.bit_length()):
        own = F.struct("id", "up", "n_leaves", "saved_tokens")
        above = F.struct(F.get("up", F.lit(k)).alias("id"), F.lit(None).cast("array<binary>").alias("up"), "n_leaves",
                         "saved_tokens")
        below = below.select(F.explode(F.array(own, above)).alias("s")).select("s.*").where("id IS NOT NULL") \
            .groupBy("id").agg(F.first("up", ignorenulls=True).alias("up"), F.sum("n_leaves").alias("n_leaves"),
                               F.sum("saved_tokens").alias("saved_tokens"))
    lists = edge.where("ends IS NOT NULL").select("id", "first_end", "ends")
    digests = lists.repartition("id").sortWithinPartitions("id", "first_end") \
        .mapInArrow(_digests, "id binary, ends_sha256 string")
    return materialize(nodes.drop("up", "n_leaves", "saved_tokens", "more").join(below.drop("up"), "id")
                       .join(digests, "id", "left")
                       .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations, ``conv_id, turns`` with the turns as
    ``id1, id2, chars``; a conversation without turns belongs to the root alone.

    ``conv_id`` is the smallest conversation that begins so and ``depth`` its number of turns;
    ``parent_conv_id`` is that of the node one turn shorter.  ``n_convs`` conversations begin so,
    ``n_children`` nodes are one turn longer, ``n_leaves`` nodes below have no longer one.
    ``saved_tokens`` adds up, over the subtree, the characters of the last turn that need not be
    read again, and ``ends_sha256`` is the digest of the conversations that end here.  An empty
    table has no nodes; a conversation's id must not repeat.
    """
    rows = materialize(conversations.select("conv_id", F.flatten(F.transform(
        "turns", lambda t: F.array(t["id1"], t["id2"]))).alias("ids"), F.col("turns.chars").alias("chars")))
    turns = rows.agg(F.sum(F.size("chars") + 1)).first()[0] or 0
    ranges = math.ceil(turns / TREE_TURNS) or 1
    parts = materialize(rows.repartitionByRange(ranges, "ids", "conv_id").sortWithinPartitions("ids", "conv_id")
                        .mapInArrow(_parts, _PART))
    edges = _edge_nodes(parts)
    columns = ["conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
               "saved_tokens", "ends_sha256"]
    parents = edges.select(F.col("id").alias("parent_id"), F.col("conv_id").alias("found"))
    inner = parts.where("NOT edge").withColumnRenamed("ends", "ends_sha256")
    below_edges = inner.where("parent_id IS NOT NULL").unionByName(edges, allowMissingColumns=True) \
        .join(parents, "parent_id", "left").withColumn("parent_conv_id", F.col("found"))
    return inner.where("parent_id IS NULL").select(*columns).unionByName(below_edges.select(*columns))
