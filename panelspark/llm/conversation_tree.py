"""The tree of turns that conversations have in common from their beginning on.

A node is a sequence of first turns; conversations that begin with it are its
members.  A model that keeps what it computed for a node needs the node's text
only once, however many members go on from there.

Conversations are sorted by their turns over all tasks.  A sample gives the
conversations at which the order is split into shards.  Only nodes on the way
to these splitters can have members in several shards: together they are the
skeleton, a small tree that every task knows.  A task finishes all other nodes
of its sorted shard in one pass, and passes on partial sums for the skeleton,
which are then added up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.storage import broadcast_if_small, in_small_batches, stored

#: Conversations in a shard, unless that takes more than ``MOST_SHARDS``.
SHARD_CHATS = 50_000
MOST_SHARDS = 10_000
#: Conversations looked at to choose each splitter.
SAMPLED = 10
#: Bytes of a turn's digest; a path is the digests of a conversation's turns.
DIGEST = 16
#: Members that end at a node of the skeleton are passed on in lists of this many.
LISTED = 1000

NODE_TYPE = (
    "path binary, parent_path binary, ends string, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved_tokens long, words long, ends_sha256 string"
)
NODE = [part.split()[0] for part in NODE_TYPE.split(", ")]


def conversations_of(turns: DataFrame) -> DataFrame:
    """Rows of turns as one row per conversation: ``conv_id`` and ``turns``, an array of ``role`` and ``text``.

    Turns go by number, null first; those with the same number by role and
    text.  Null roles and texts become empty.  Rows without ``conv_id`` are
    left out.
    """
    one = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(one)).alias("turns"))
    return listed.withColumn("turns", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))))


@dataclass
class Node:
    path: bytes
    words: int = 0
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    digest: object = None
    finished: list[dict] = field(default_factory=list)
    """Child nodes that wait for this node's smallest member."""

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def shard_nodes(chats: Iterable[tuple[int, bytes, int, list[int]]], skeleton: set[bytes]) -> Iterator[dict]:
    """The nodes of sorted conversations: ``shard``, ``path``, ``conv_id`` and the number of words of each turn.

    Nodes outside the skeleton come whole, those of the skeleton as this
    shard's share without what lies in other skeleton nodes below them.
    """
    open_nodes: list[Node] = []

    def listed(node: Node) -> Iterator[dict]:
        if node.ends:
            yield {"path": node.path, "ends": ",".join(map(str, node.ends)), "conv_id": node.ends[0]}
            node.ends = []

    def close() -> Iterator[dict]:
        node = open_nodes.pop()
        row = {"conv_id": node.conv_id, "depth": len(node.path) // DIGEST, "n_convs": node.n_convs, "n_children": node.n_children}
        if node.path in skeleton:
            yield from listed(node)
            yield {**row, "path": node.path, "n_leaves": node.n_leaves, "saved_tokens": node.saved_tokens, "words": node.words}
            return
        row["n_leaves"] = node.n_leaves or 1
        row["saved_tokens"] = node.saved_tokens + (node.n_convs - 1) * node.words
        row["ends_sha256"] = (node.digest or hashlib.sha256()).hexdigest()
        for child in node.finished:
            yield {**child, "parent_conv_id": node.conv_id}
        parent = open_nodes[-1]
        parent.add(node.conv_id, node.n_convs)
        parent.n_children += 1
        parent.n_leaves += row["n_leaves"]
        parent.saved_tokens += row["saved_tokens"]
        if parent.path in skeleton:
            yield {**row, "parent_path": parent.path}
        else:
            parent.finished.append(row)

    current = None
    for shard, path, conv_id, words in chats:
        while open_nodes and not (shard == current and path.startswith(open_nodes[-1].path)):
            yield from close()
        current = shard
        open_nodes = open_nodes or [Node(b"")]
        for depth in range(len(open_nodes), len(path) // DIGEST + 1):
            open_nodes.append(Node(path[: depth * DIGEST], int(words[depth - 1])))
        node = open_nodes[-1]
        node.add(conv_id, 1)
        if node.path in skeleton:
            node.ends.append(conv_id)
            if len(node.ends) == LISTED:
                yield from listed(node)
        elif node.digest is None:
            node.digest = hashlib.sha256(str(conv_id).encode())
        else:
            node.digest.update(f",{conv_id}".encode())
    while open_nodes:
        yield from close()


def _prefix(path: Column, turns: Column) -> Column:
    return F.substring(path, F.lit(1), (turns * DIGEST).cast("int"))


def _summed_up(shares: DataFrame, ends: DataFrame) -> DataFrame:
    """The nodes of the skeleton from the shares of all shards. There are at most as many as turns in all splitters."""

    def with_all_above(nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("path", F.explode(F.transform(F.sequence(F.lit(0), F.col("depth").cast("int")), lambda d: _prefix(F.col("path"), d))))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    own = shares.groupBy("path", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("words").alias("words"), *sums)
    members = with_all_above(own).groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"))
    below = own.where("depth > 0").groupBy(_prefix(F.col("path"), F.col("depth") - 1).alias("path")).agg(F.count("*").alias("n_below"))
    nodes = own.drop("conv_id", "n_convs").join(members, "path").join(below, "path", "left")
    nodes = nodes.withColumn("n_children", F.col("n_children") + F.coalesce("n_below", F.lit(0)))
    nodes = nodes.withColumns(
        {
            "n_leaves": F.col("n_leaves") + (F.col("n_children") == 0).cast("long"),
            "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words"),
        }
    )
    nodes = stored(nodes.select("path", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), "skeleton")
    subtrees = with_all_above(nodes).groupBy("path").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    parents = nodes.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path, digest = None, None
        for batch in batches:
            for row in batch.itertuples():
                if row.path == path:
                    digest.update(f",{row.ends}".encode())
                    continue
                if digest:
                    yield pd.DataFrame({"path": [path], "ends_sha256": [digest.hexdigest()]})
                path, digest = row.path, hashlib.sha256(row.ends.encode())
        if digest:
            yield pd.DataFrame({"path": [path], "ends_sha256": [digest.hexdigest()]})

    ended = ends.select("path", "conv_id", "ends").repartition("path").sortWithinPartitions("path", "conv_id")
    ended = ended.mapInPandas(digests, "path binary, ends_sha256 string")
    return (
        nodes.drop("n_leaves", "saved_tokens")
        .join(subtrees, "path")
        .join(ended, "path", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
        .withColumn("parent_path", F.when(F.col("depth") > 0, _prefix(F.col("path"), F.col("depth") - 1)))
        .join(parents, "parent_path", "left")
    )


def turn_tree(chats: DataFrame, shard_chats: int = SHARD_CHATS) -> DataFrame:
    """One row per node of the tree of ``chats``, which has distinct ``conv_id`` and ``turns`` (array of ``role``, ``text``).

    A node is named by ``depth``, its number of turns, and ``conv_id``, its
    smallest member; ``parent_conv_id`` is its parent's (null for the root).
    ``n_convs`` counts members, ``n_children`` children, ``n_leaves`` the nodes
    without children at or below it.  ``saved_tokens`` adds up, for all nodes
    at or below it, the words of the node's last text times its members but
    one.  ``ends_sha256`` is the digest of the ids of members that have no
    further turn, ascending and joined by commas.  A conversation without turns
    belongs to the root only.  Without conversations there are no nodes.  A
    conversation's digests, 20 bytes a turn, must fit in a task.
    """
    digest = F.transform("turns", lambda t: F.md5(F.concat(F.length(t.role).cast("string"), F.lit(":"), t.role, t.text)))
    words = F.transform("turns", lambda t: F.size(F.array_remove(F.split(t.text, r"[\x20\x09-\x0D]+"), "")))
    paths = stored(chats.where("conv_id is not null").select("conv_id", F.unhex(F.array_join(digest, "")).alias("path"), words.alias("words")), "conversation-paths")

    shards = min(MOST_SHARDS, -(-paths.count() // shard_chats) or 1)
    sample = paths.select("path", "conv_id").orderBy(F.xxhash64("conv_id"), "conv_id").limit(SAMPLED * shards).collect() if shards > 1 else []
    sample = sorted((bytes(r.path), r.conv_id) for r in sample)
    splitters = [sample[i * len(sample) // shards] for i in range(1, shards)]
    skeleton = {b""} | {path[:end] for path, _ in splitters for end in range(DIGEST, len(path) + 1, DIGEST)}
    known = paths.sparkSession.sparkContext.broadcast((splitters, skeleton))

    @F.pandas_udf("int")
    def shard_of(path: pd.Series, conv_id: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(known.value[0], key) for key in zip(map(bytes, path), conv_id)], dtype="int32")

    def nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for row in shard_nodes((chat for b in batches for chat in zip(b["shard"], b["path"], b["conv_id"].tolist(), b["words"])), known.value[1]):
            rows.append(row)
            if len(rows) == 10_000:
                yield pd.DataFrame(rows, columns=NODE, dtype=object)
                rows = []
        yield pd.DataFrame(rows, columns=NODE, dtype=object)

    dealt = in_small_batches(paths).withColumn("shard", shard_of("path", "conv_id")).repartition(shards, "shard")
    found = stored(dealt.sortWithinPartitions("shard", "path", "conv_id").select("shard", "path", "conv_id", "words").mapInPandas(nodes, NODE_TYPE), "conversation-nodes")
    skeleton_nodes = stored(_summed_up(found.where("path is not null and ends is null"), found.where("ends is not null")), "skeleton-nodes")
    above = skeleton_nodes.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above"))
    whole = found.where("path is null").join(broadcast_if_small(above), "parent_path", "left").withColumn("parent_conv_id", F.coalesce("above", "parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    return whole.select(columns).unionByName(skeleton_nodes.select(columns))
