"""The tree of shared conversation beginnings.

Conversations that begin with the same turns share nodes, so the tree tells how much
a cache of prefixes saves. Each shard of conversations is indexed vertically: for
each turn at a position, a bitset of the conversations that have it there. Walking
down from a node, its bitset intersected with the next position's postings gives the
children; set bits count members, and those that end there form the node's end list.
A node is named by a digest of its path, so the shards' nodes add up.

A node's smallest member owns it, and so owns all nodes from some depth to its end.
Hence each distinct node of a subtree is counted once, through its owner, in plain
sums over members: no walk over the merged tree is needed.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailflow.llm.batches import pieces_of
from retailflow.llm.components import checkpointed

#: Turns of one piece of a conversation, and of one shard, at most.
PIECE_TURNS, SHARD_TURNS = 1_000, 100_000
#: Pieces of one shard, which is the width of its bitsets.
SHARD_PIECES = 4_096
#: A node with more than this share of all nodes as children is sent to every task; so there are no more than 1,000.
HEAVY_SHARE = 0.001
#: Ids that are sorted and joined at once, at most.
ID_RANGE = 10_000

PIECES = "conv_id long, start long, path binary, before long, turns binary, chars array<long>, last boolean"
NODES = "node binary, parent binary, depth long, before long, chars long, n_convs long, smallest long, shared long, leaves long, ends array<long>"
EMPTY_HASH = hashlib.sha256(b"").hexdigest()
ROOT = b""
TURN = 32  # bytes of a turn's digest


def child_of(path: bytes, turn: bytes) -> bytes:
    """The digest that names the node one turn further."""
    return hashlib.blake2b(path + turn, digest_size=16).digest()


def batches_of(rows: Iterator[tuple], schema: str, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches."""
    kinds = {"long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_(), "string": pa.string(), "array<long>": pa.list_(pa.int64())}
    names, types = zip(*[column.split(" ") for column in schema.split(", ")])

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(zip(*held), types)], names=names)

    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch(held)
            held = []
    if held:
        yield batch(held)


def cut_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns sorted by conversation, as pieces that each know the path before them.

    A row without a turn only says that its conversation exists.
    """

    def pieces() -> Iterator[tuple]:
        conv, start, path, before, turns, chars = None, 0, ROOT, 0, [], []
        for batch in batches:
            for conv_id, turn, n_chars in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != conv or (turn is not None and len(turns) == PIECE_TURNS):
                    if conv is not None:
                        yield conv, start, path, before, b"".join(turns), chars, conv_id != conv
                    if conv_id != conv:
                        conv, start, path, before = conv_id, 0, ROOT, 0
                    else:
                        for t in turns:
                            path = child_of(path, t)
                        start, before = start + len(turns), before + sum(chars)
                    turns, chars = [], []
                if turn is not None:
                    turns.append(turn)
                    chars.append(n_chars)
        if conv is not None:
            yield conv, start, path, before, b"".join(turns), chars, True

    return batches_of(pieces(), PIECES, 1_000)


def bits(members: int) -> Iterator[int]:
    """Places of the set bits."""
    while members:
        low = members & -members
        yield low.bit_length() - 1
        members ^= low


def shard_nodes(pieces: list[dict]) -> Iterator[tuple]:
    """The nodes of one shard, depth first, each with its members' sums."""
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ending: dict[int, int] = defaultdict(int)
    roots: dict[tuple[int, bytes, int], int] = defaultdict(int)
    turns = []
    for i, piece in enumerate(pieces):
        packed, start = piece["turns"], piece["start"]
        turns.append([packed[at : at + TURN] for at in range(0, len(packed), TURN)])
        for position, turn in enumerate(turns[i], start):
            postings[position, turn] |= 1 << i
        if piece["last"]:
            ending[start + len(turns[i])] |= 1 << i
        roots[start, piece["path"], piece["before"]] |= 1 << i

    def node(path: bytes, parent: bytes | None, depth: int, before: int, chars: int, members: int) -> tuple:
        own = [pieces[i] for i in bits(members)]
        shared = sum(max(0, p["shared"] - before) for p in own)
        ends = [pieces[i]["conv_id"] for i in bits(members & ending.get(depth, 0))]
        return path, parent, depth, before, chars, len(own), min(p["conv_id"] for p in own), shared, sum(p["leaf"] for p in own), ends

    for (start, path, before), members in roots.items():
        if start == 0:
            yield node(ROOT, None, 0, 0, 0, members)
        todo = [(path, start, before, members)]
        while todo:
            path, depth, before, members = todo.pop()
            rest = members
            while rest:
                first = (rest & -rest).bit_length() - 1
                at = depth - start
                if at == len(turns[first]):  # it ends here, or goes on in its next piece
                    rest ^= 1 << first
                    continue
                turn, chars = turns[first][at], pieces[first]["chars"][at]
                child = members & postings[depth, turn]
                rest &= ~child
                name = child_of(path, turn)
                yield node(name, path, depth + 1, before, chars, child)
                todo.append((name, depth + 1, before + chars, child))


def nodes_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def nodes() -> Iterator[tuple]:
        held, size = [], 0
        for batch in batches:
            for part in pieces_of(batch):
                for piece in part.to_pylist():
                    held.append(piece)
                    size += len(piece["chars"])
                    if size >= SHARD_TURNS or len(held) == SHARD_PIECES:
                        yield from shard_nodes(held)
                        held, size = [], 0
        if held:
            yield from shard_nodes(held)

    return batches_of(nodes(), NODES)


def hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node's joined ids, which come in ranges, in order."""

    def digests() -> Iterator[tuple]:
        node, running = None, None
        for batch in batches:
            for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if own != node:
                    if running:
                        yield node, running.hexdigest()
                    node, running = own, hashlib.sha256(ids.encode())
                else:
                    running.update(f",{ids}".encode())
        if running:
            yield node, running.hexdigest()

    return batches_of(digests(), "node binary, ends_sha256 string")


def end_digests(nodes: DataFrame) -> DataFrame:
    """`ends_sha256` of each node where a conversation ends.

    Ranges of ids are sorted and joined in many tasks; one task reads only a node's
    joined ranges, since the digest is sequential.
    """
    ends = nodes.select("node", F.explode("ends").alias("conv_id"))
    ranges = ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return ranges.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(hash_ends, "node binary, ends_sha256 string")


def turn_digest(role: str, text: str) -> Column:
    """32 bytes that tell apart all pairs of role and text; a null counts as empty."""
    role_text, text_text = F.coalesce(F.col(role), F.lit("")), F.coalesce(F.col(text), F.lit(""))
    return F.unhex(F.sha2(F.concat(F.char_length(role_text).cast("string"), F.lit(":"), role_text, text_text), 256))


def merged(nodes: DataFrame) -> DataFrame:
    """The shards' nodes, added up."""
    return nodes.groupBy("node").agg(
        *[F.any_value(c).alias(c) for c in ("parent", "depth", "before", "chars")],
        *[F.sum(c).alias(c) for c in ("n_convs", "shared", "leaves")],
        F.min("smallest").alias("smallest"), F.sum(F.size("ends")).alias("n_ends"),
    )


def with_parents(nodes: DataFrame) -> DataFrame:
    """Add `n_children` and `parent_conv_id`.

    A parent of many children would fill one task of a join, so such parents, of
    which there are few, go to every task.
    """
    total = nodes.count()
    children = nodes.where("parent is not null").groupBy("parent").agg(F.count("*").alias("n_children"))
    parents = checkpointed(children.join(nodes.select(F.col("node").alias("parent"), F.col("smallest").alias("parent_conv_id")), "parent"))
    heavy = F.broadcast(parents.where(F.col("n_children") > HEAVY_SHARE * total).select("parent", "parent_conv_id"))
    light = parents.where(F.col("n_children") <= HEAVY_SHARE * total).select("parent", "parent_conv_id")
    placed = nodes.join(heavy, "parent").unionByName(nodes.join(heavy, "parent", "left_anti").where("parent is not null").join(light, "parent"))
    placed = placed.unionByName(nodes.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return placed.join(parents.select(F.col("parent").alias("node"), "n_children"), "node", "left").fillna(0, ["n_children"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct beginning of a conversation, the empty one included.

    turns: conv_id (a whole number), turn, role, text. Turns go by number, null
    first; equal numbers go by role and the text's digest. Null roles and texts count
    as empty; repeated rows are turns of their own. Rows without conv_id are left
    out. conversations: conv_id of those that exist even without turns. Further
    columns are ignored. Without any conversation there is no row.

    conv_id: smallest member. depth: turns of the beginning. parent_conv_id: smallest
    member of the beginning one turn shorter. n_convs: members. n_children: next turns.
    n_leaves: beginnings that continue this one, or are it, and have no children.
    saved_tokens: code points that a cache of beginnings saves here and below: each
    one's members but one, times the length of its last text. ends_sha256: digest of
    the comma-joined ids of members that end here.

    A conversation of any length is cut into pieces, so none fills a task.
    """
    role = F.coalesce(F.col("role"), F.lit(""))
    given = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), turn_digest("role", "text").alias("digest"), F.char_length(F.coalesce("text", F.lit(""))).cast("long").alias("chars"),
        F.col("turn").cast("long").alias("turn"), role.alias("role"),
    )
    if conversations is not None:
        known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        given = given.unionByName(known, allowMissingColumns=True)
    ordered = given.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "digest")
    pieces = checkpointed(ordered.select("conv_id", "digest", "chars").mapInArrow(cut_conversations, PIECES))

    first = merged(pieces.selectExpr("*", "0L as shared", "0 as leaf").mapInArrow(nodes_of, NODES))
    owners = first.groupBy(F.col("smallest").alias("conv_id")).agg(F.min_by("before", "depth").alias("found_before"), F.max((F.col("n_convs") == F.col("n_ends")).cast("int")).alias("leaf"))
    whole = pieces.groupBy("conv_id").agg(F.sum(F.aggregate("chars", F.lit(0).cast("long"), lambda a, b: a + b)).alias("all_chars"))
    shares = whole.join(owners, "conv_id", "left").select("conv_id", F.coalesce("found_before", "all_chars").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))

    walked = checkpointed(pieces.join(shares, "conv_id").mapInArrow(nodes_of, NODES))
    nodes = with_parents(checkpointed(merged(walked))).join(end_digests(walked), "node", "left")
    return nodes.select(
        F.col("smallest").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        F.col("shared").alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(EMPTY_HASH)).alias("ends_sha256"),
    )
