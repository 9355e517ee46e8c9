"""The tree of shared beginnings of conversations.

A node stands for a distinct sequence of first turns; its members are all
conversations that start with it.  The tree says how much of a corpus is the
same beginning again, as in training data where one dialogue was continued in
several ways.

The tree is peeled from its greatest depth up.  At every depth, the
conversations that end there join the nodes that survived from below.  Equal
ones merge into nodes, which is when their figures are complete.  Then every
node loses its last turn and goes on as a part of its parent.  A row never holds
a turn's text, only digests of sequences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.tables import stored

ROOT = b""
#: What a part of a node knows: first member, members, children, leaves below, saving below.
PARTS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
PART_SCHEMA = ", ".join(f"{c} bigint" for c in PARTS)
PATH_SCHEMA = "depth int, path array<binary>, sizes array<bigint>"
NODE_SCHEMA = f"depth int, node binary, parent binary, {PART_SCHEMA}"


def gather_turns(turns: DataFrame) -> DataFrame:
    """One row per conv_id with turns: array of (turn, digest, size), from rows
    of (conv_id, turn, role, text).

    Ordered by turn, NULL first, equal ones by role and digest.  NULL role or
    text is empty; size is the number of code points of the text.  Rows without
    conv_id belong to no conversation and are left out."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"), F.length(text).cast("long").alias("size"))
    return (
        turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .withColumn("turns", F.transform("turns", lambda t: F.struct(t["turn"], t["digest"], t["size"])))
    )


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation with the digest and the last turn's size of every beginning."""
    for batch in batches:
        depth, paths, sizes = [], [], []
        for turns in batch.column(1).to_pylist():
            path = [ROOT]
            for t in turns or []:
                path.append(hashlib.blake2b(path[-1] + t["digest"], digest_size=20).digest())
            depth.append(len(path) - 1)
            paths.append(path)
            sizes.append([0, *(t["size"] for t in turns or [])])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(depth, pa.int32()), pa.array(paths, pa.list_(pa.binary())),
             pa.array(sizes, pa.list_(pa.int64()))],
            names=["conv_id", "depth", "path", "sizes"],
        )


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of rows with one node, in order, as one comma-joined text each."""
    for batch in batches:
        node, first, text = [], [], []
        for n, i in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if node and node[-1] == n:
                text[-1].append(str(i))
            else:
                node.append(n)
                first.append(i)
                text.append([str(i)])
        yield pa.RecordBatch.from_arrays(
            [pa.array(node, pa.binary()), pa.array(first, pa.int64()), pa.array(map(",".join, text), pa.string())],
            names=["node", "first", "ids"],
        )


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the texts of each node, joined by commas, read in order."""
    node, state = None, None
    for batch in batches:
        done = []
        for n, ids in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
            if state is not None and n == node:
                state.update(b"," + ids.encode())
                continue
            if state is not None:
                done.append((node, state.hexdigest()))
            node, state = n, hashlib.sha256(ids.encode())
        yield _hash_rows(done)
    if state is not None:
        yield _hash_rows([(node, state.hexdigest())])


def _hash_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
        names=["node", "ends_sha256"],
    )


def _ended_ids(sequences: DataFrame) -> DataFrame:
    """node and ends_sha256 for every node at which conversations end.

    The ids of a common sequence are joined in many tasks; the one task that
    hashes them, which must go in order, reads a row per run."""
    ends = sequences.select(F.element_at("path", -1).alias("node"), "conv_id")
    runs = (
        ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
        .mapInArrow(_joined_ids, "node binary, first bigint, ids string")
    )
    return (
        runs.repartition("node").sortWithinPartitions("node", "first")
        .mapInArrow(_hashed_ids, "node binary, ends_sha256 string")
    )


def _peel_here(batches: Iterator[pa.RecordBatch], floor: int) -> Iterator[pa.RecordBatch]:
    """Peel a few conversations down to depth ``floor`` within one task: nodes
    deeper than that, and with depth ``floor`` what survives of them."""
    at_depth: dict[int, dict[bytes, list]] = {}

    def join(depth: int, path: list, sizes: list, part: tuple) -> None:
        """A part of a node: first member, members, children, leaves, saving."""
        node = at_depth.setdefault(depth, {}).setdefault(path[depth], [path, sizes, *part[:1], 0, 0, 0, 0])
        node[2] = min(node[2], part[0])
        for i in range(1, 5):
            node[2 + i] += part[i]

    for batch in batches:
        for row in batch.to_pylist():
            join(row["depth"], row["path"], row["sizes"], tuple(row[c] for c in PARTS))
    out = []
    for depth in range(max(at_depth, default=floor), floor, -1):
        for key, (path, sizes, first, members, children, leaves, saved) in at_depth.pop(depth, {}).items():
            part = first, members, children, max(leaves, 1), saved + (members - 1) * sizes[depth]
            out.append((depth, key, path[depth - 1], None, None, *part))
            join(depth - 1, path, sizes, (first, members, 1, *part[3:]))
    for path, sizes, *part in at_depth.get(floor, {}).values():
        out.append((floor, None, None, path[: floor + 1], sizes[: floor + 1], *part))
    names = ["depth", "node", "parent", "path", "sizes", *PARTS]
    kinds = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64()), *[pa.int64()] * 5]
    for i in range(0, len(out), 10_000):
        columns = zip(*out[i : i + 10_000], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def prefix_tree(conversations: DataFrame, task_turns: int = 20_000) -> DataFrame:
    """All nodes of the tree over conversations (conv_id, turns), the latter as
    from :func:`gather_turns`; NULL or empty turns make a member of the root only.

    Returns conv_id (smallest member), depth, parent_conv_id (NULL for the
    root), n_convs, n_children, n_leaves (childless nodes in the subtree, itself
    included), saved_tokens (over the subtree, every node's members but one
    times the size of its last turn) and ends_sha256 (of the comma-joined,
    ascending ids of the members that end at the node).  Each row is a
    conversation of its own, also where a conv_id repeats.  Without
    conversations there is no node.

    Every depth is one round of Spark.  Few conversations are very long, and a
    round each for their last turns would take most of the time: depths beyond
    which all conversations together have at most ``task_turns`` turns are
    peeled in one task."""
    keys = conversations.select(F.col("conv_id").cast("long"), "turns")
    sequences = stored(keys.mapInArrow(_sequences, f"conv_id bigint, {PATH_SCHEMA}"), "turn-sequences")
    ended = stored(
        sequences.groupBy(F.element_at("path", -1).alias("node"))
        .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
             *[F.first(c).alias(c) for c in ("depth", "path", "sizes")])
        .select("depth", "path", "sizes", "conv_id", "n_convs",
                *[F.lit(0).cast("long").alias(c) for c in PARTS[2:]]),
        "ended-conversations",
    )
    turns_at = {r.depth: r.turns for r in ended.groupBy("depth").agg(F.sum(F.col("depth") + F.lit(1)).alias("turns")).collect()}
    floor = beyond = 0
    for depth in sorted(turns_at, reverse=True):
        beyond += turns_at[depth]
        if beyond > task_turns:
            floor = depth
            break
    deep = stored(
        ended.filter(F.col("depth") > floor).coalesce(1).mapInArrow(
            lambda batches: _peel_here(batches, floor),
            f"depth int, node binary, parent binary, path array<binary>, sizes array<bigint>, {PART_SCHEMA}",
        ),
        "deep-nodes",
    )
    of_node = ["depth", "node", "parent", *PARTS]
    nodes = deep.filter("node is not null").select(of_node)
    alive = deep.filter("node is null").select("path", "sizes", *PARTS)
    for depth in range(floor, -1, -1):
        here = alive.unionByName(ended.filter(F.col("depth") == depth).drop("depth"))
        merged = stored(
            here.groupBy(F.col("path")[depth].alias("node"))
            .agg(F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in PARTS[1:]],
                 F.first("path").alias("path"), F.first("sizes").alias("sizes"))
            .withColumns({
                "depth": F.lit(depth),
                "parent": F.col("path")[depth - 1] if depth else F.lit(None).cast("binary"),
                "n_leaves": F.greatest("n_leaves", F.lit(1)),
                "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("sizes")[depth],
            }),
            "merged-nodes",
        )
        nodes = nodes.unionByName(merged.select(of_node))
        alive = merged.select(
            F.slice("path", 1, max(depth, 1)).alias("path"), F.slice("sizes", 1, max(depth, 1)).alias("sizes"),
            "conv_id", "n_convs", F.lit(1).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        )
    parents = nodes.filter("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")
    )
    none = hashlib.sha256(b"").hexdigest()
    return nodes.join(parents, "parent", "left").join(_ended_ids(sequences), "node", "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", *PARTS[1:],
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"),
    )
