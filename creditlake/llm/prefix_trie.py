"""The trie of all conversations: which openings they share, and what sharing them saves.

Every turn becomes a digest, and a conversation the sequence of its turns' digests. The
conversations are cut into ranges of the sequences' order. A task sorts its range as a
padded matrix of turn numbers; two neighbours share as many turns as columns come before
their first change, and each node of the trie is a run of neighbours. Nodes that reach
over the border of a range are added up afterwards; everything that is counted is a sum
over conversations, so it doesn't matter where a range ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditlake.llm.tables import written

DIGEST_BYTES = 16
#: Turns that a range holds on average, and columns of the matrix that are sorted at once.
RANGE_TURNS = 500_000
COLUMNS = 16
#: Ids of ended conversations that are joined into one text.
JOINED_IDS = 1000

NODES = (
    "range int, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string, node binary, parent binary, ends array<string>"
)
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, ``path`` (the turns' digests in order) and ``sizes`` (bytes of each turn's text)."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct(
        "turn", role.alias("role"), F.left(text, F.lit(64)).alias("start"), digest.alias("digest"), F.octet_length(text).alias("bytes")
    )
    grouped = turns.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    paths = grouped.select(
        "conv_id",
        F.unhex(F.array_join("turns.digest", "")).alias("path"),
        F.transform("turns", lambda t: t["bytes"].cast("long")).alias("sizes"),
    )
    if conversations is None:
        return paths
    silent = conversations.select("conv_id").where("conv_id is not null").distinct().join(paths, "conv_id", "left_anti")
    return paths.unionByName(silent.select("conv_id", F.lit(b"").alias("path"), F.lit([]).cast("array<long>").alias("sizes")))


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """How many turns two paths have in common from the start; -1 if one is missing."""
    if a is None or b is None:
        return -1
    n = min(len(a), len(b)) // DIGEST_BYTES
    left, right = (np.frombuffer(x, np.uint8, n * DIGEST_BYTES).reshape(n, DIGEST_BYTES) for x in (a, b))
    changed = (left != right).any(axis=1)
    return int(changed.argmax()) if changed.any() else n


def sorted_paths(turns: np.ndarray, lengths: np.ndarray, conv: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of paths given as turn numbers one after the other, equal ones by
    ``conv``, and how many turns each shares with the one before it."""
    starts = np.cumsum(lengths) - lengths

    def matrix(rows: np.ndarray, first: int) -> np.ndarray:
        column = first + np.arange(COLUMNS)
        at = np.minimum(starts[rows][:, None] + column, len(turns) - 1)
        return np.where(column < lengths[rows][:, None], turns[at] if len(turns) else -1, -1)

    by_id = np.argsort(conv, kind="stable")
    last_block = np.maximum(lengths - 1, 0)[by_id] // COLUMNS
    by_block = by_id[np.argsort(last_block, kind="stable")]
    ends = np.cumsum(np.bincount(last_block))
    order = np.zeros(0, np.int64)
    for block in reversed(range(len(ends))):  # shorter paths come before longer ones that they begin
        order = np.concatenate((by_block[ends[block - 1] if block else 0 : ends[block]], order))
        order = order[np.lexsort(matrix(order, block * COLUMNS).T[::-1])]
    shared = np.zeros(len(order), np.int64)
    same = np.arange(1, len(order))
    for first in range(0, len(ends) * COLUMNS, COLUMNS):
        after = matrix(order[same], first)
        changed = np.logical_or.accumulate((matrix(order[same - 1], first) != after) | (after < 0), axis=1)
        shared[same] += (~changed).sum(axis=1)
        same = same[~changed[:, -1]]
    return order, shared


def trie_of_range(paths: pa.Table, before: int, after: int) -> pa.Table:
    """The nodes of one range of paths.

    ``before`` and ``after`` are the turns that its first path shares with the range
    before, and its last with the one after; -1 if there is none. A node that also lies in
    another range has a digest of its path in ``node`` and counts of this range only. A
    node below such a one names it in ``parent``.
    """
    number = paths["range"][0].as_py()
    conv = paths["conv_id"].to_numpy()
    digests = paths["path"].to_pylist()
    sizes = paths["sizes"].combine_chunks()
    lengths = np.array([len(x) // DIGEST_BYTES for x in digests], np.int64)
    every = np.frombuffer(b"".join(digests), f"S{DIGEST_BYTES}")
    order, shared = sorted_paths(np.unique(every, return_inverse=True)[1], lengths, conv)
    size_at = np.cumsum(lengths) - lengths
    sizes = sizes.flatten().to_numpy()
    conv, lengths, size_at = conv[order], lengths[order], size_at[order]
    first_path, last_path = digests[order[0]], digests[order[-1]]
    whole = shared.copy()  # shared with the conversation before, wherever that lies
    whole[0] = before
    follows = np.append(shared[1:], after)

    # one cell for each conversation and each node on its path, the root included
    cells = lengths + 1
    row = np.repeat(np.arange(len(cells)), cells)
    depth = np.arange(len(row)) - np.repeat(np.cumsum(cells) - cells, cells)
    size = np.where(depth > 0, sizes[np.minimum(size_at[row] + depth - 1, len(sizes) - 1)] if len(sizes) else 0, 0)
    # what a conversation saves below a node: the texts there that it shares with the one before
    repeated = np.append(0, np.cumsum(np.where(depth <= whole[row], size, 0)))
    saved = repeated[np.cumsum(cells)[row]] - repeated[:-1]

    by_depth = np.argsort(depth, kind="stable")
    row, depth, saved = row[by_depth], depth[by_depth], saved[by_depth]
    starts = np.flatnonzero((depth > np.where(row > 0, shared[row], -1)))
    stops = np.append(starts[1:], len(row))
    first, last, at = row[starts], row[stops - 1], depth[starts]
    ended = np.add.reduceat((lengths[row] == depth).astype(np.int64), starts)
    smallest = np.minimum.reduceat(conv[row], starts)
    counts = [
        stops - starts,
        np.add.reduceat(((whole[row] <= depth) & (depth < lengths[row])).astype(np.int64), starts),
        np.add.reduceat((follows[row] < lengths[row]).astype(np.int64), starts),
        np.add.reduceat(saved, starts),
    ]
    # the parent is the last node one turn higher that starts no later
    place = at * (len(conv) + 1) + first
    parent = np.maximum(np.searchsorted(place, place - len(conv) - 1, side="right") - 1, 0)
    early, late = (first == 0) & (at <= before), (last == len(conv) - 1) & (at <= after)
    prefixes = {}
    for side, path, reach in ((early, first_path, before), (late, last_path, after)):
        so_far = hashlib.blake2b(digest_size=DIGEST_BYTES)
        names = {0: so_far.digest()}
        for d in range(1, min(reach, len(path) // DIGEST_BYTES) + 1):
            so_far.update(path[(d - 1) * DIGEST_BYTES : d * DIGEST_BYTES])
            names[d] = so_far.digest()
        prefixes |= {int(n): names[int(at[n])] for n in np.flatnonzero(side)}
    node = [prefixes.get(n) for n in range(len(at))]
    above = [prefixes.get(p) if d else None for p, d in zip(parent.tolist(), at.tolist())]
    ids = list(map(str, conv.tolist()))
    joined = [ids[a : a + n] for a, n in zip(first.tolist(), ended.tolist())]
    sha = [None if name else hashlib.sha256(",".join(x).encode()).hexdigest() for name, x in zip(node, joined)]
    ends = [[",".join(x[k : k + JOINED_IDS]) for k in range(0, len(x), JOINED_IDS)] if name else None for name, x in zip(node, joined)]
    up = pa.array(smallest[parent], mask=(at == 0) | np.array([x is not None for x in above], bool))
    columns = [np.full(len(at), number, np.int32), at, smallest, up, *counts, pa.array(sha, "string")]
    columns += [pa.array(node, "binary"), pa.array(above, "binary"), pa.array(ends, pa.list_(pa.string()))]
    return pa.table(columns, [c.split()[0] for c in NODES.split(", ")])


def _hashed_ends(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 of its comma-joined texts, which are read one after the other."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, so_far = None, hashlib.sha256()
        for batch in batches:
            done = []
            for name, text in zip(batch["node"].to_pylist(), batch["text"].to_pylist()):
                if name != node:
                    if node is not None:
                        done.append((node, so_far.hexdigest()))
                    node, so_far = name, hashlib.sha256(text.encode())
                else:
                    so_far.update(b"," + text.encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in done], t) for k, t in enumerate(("binary", "string"))], ["node", "ends_sha256"])
        if node is not None:
            yield pa.RecordBatch.from_arrays([pa.array([node], "binary"), pa.array([so_far.hexdigest()])], ["node", "ends_sha256"])

    sorted_ends = ends.repartition("node").sortWithinPartitions("node", "range", "part")
    return sorted_ends.mapInArrow(digests, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    A node of depth d stands for a sequence of d turns, equal in role and text, with which
    n_convs conversations begin; conv_id is the smallest of them. The root has depth 0 and
    every conversation. parent_conv_id is the parent's conv_id, n_children counts the
    nodes one turn longer, n_leaves the nodes below without children (the node itself, if
    it has none). saved_tokens are the bytes that needn't be read again when each text
    below the node is read once and not for every conversation. ends_sha256 is the SHA-256
    of the ids of the conversations that end here, ascending and joined by commas.

    Turns are ordered by ``turn``, null first; equal ones by role, by the text's first 64
    characters and by digest. Repeated rows all count. A null role or text counts as empty; rows without a conv_id are left out.
    ``conversations`` (conv_id) may name conversations without any turn, which end at the
    root. Without conversations there are no rows. Other columns are ignored. One task
    holds the digests of a conversation and of a range; equal conversations may lie in
    several ranges.
    """
    spark = turns.sparkSession
    paths = written(conversation_paths(turns, conversations), "conversation-paths")
    total = paths.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // range_turns))
    dealt = paths.repartitionByRange(ranges, "path", "conv_id").withColumn("range", F.spark_partition_id())
    dealt = written(dealt, "conversation-ranges")

    shared = F.udf(shared_turns, "long")
    borders = dealt.groupBy("range").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    in_order = Window.orderBy("range")  # one row for each range
    borders = borders.withColumn("last", F.lag("last").over(in_order))
    before = sorted((r["range"], r["before"]) for r in borders.select("range", shared("last", "first").alias("before")).collect())
    reach = {r: (b, after) for (r, b), after in zip(before, [b for _, b in before[1:]] + [-1])}

    def nodes_of(paths: pa.Table) -> pa.Table:
        return trie_of_range(paths, *reach[paths["range"][0].as_py()])

    nodes = written(dealt.groupBy("range").applyInArrow(nodes_of, NODES), "trie-nodes")
    parts = nodes.where("node is not null")
    ends = parts.select("node", "range", F.posexplode("ends").alias("part", "text"))
    empty = hashlib.sha256().hexdigest()
    joint = written(
        parts.groupBy("node")
        .agg(F.min("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in COUNTS], F.min("parent").alias("parent"))
        .join(_hashed_ends(ends), "node", "left")
        .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(empty))),
        "trie-joint-nodes",
    )
    named = joint.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *COUNTS, "ends_sha256"]
    # children look up their parent within their range, so that no parent has all its children in one task
    in_range = parts.select("range", F.col("node").alias("parent")).distinct().join(named, "parent")
    below = nodes.where("node is null and parent is not null").drop("parent_conv_id").join(in_range, ["range", "parent"])
    return (
        nodes.where("node is null and parent is null").select(columns)
        .union(below.select(columns))
        .union(joint.join(named, "parent", "left").select(columns))
    )
