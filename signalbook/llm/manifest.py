"""Merkle manifest of a dataset: one root digest, and for every row the proof that it belongs to it.

Rows are leaves of one tree per group; the trees' roots are the leaves of a last tree. The trees are hashed
by time-forward processing. Every node has a label that follows those of its children. A digest is sent to
its parent over a priority queue ordered by label, so that a node finds all its children at the head of the
queue when its turn comes. Inside a block of leaves that queue is a heap; between blocks it is a table that
Spark sorts and deals by label. A sweep in the reverse order then hands every node the part of the proof
that lies above it, down to the leaves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbook.llm.ordering import numbered
from signalbook.sources.sinks import reuse

#: Consecutive nodes that are hashed into one.
FANOUT = 16
#: Levels that one task hashes at a time, and the leaves below them.
LEVELS = 3
BLOCK = FANOUT**LEVELS
#: Characters of a digest.
WIDTH = 64

PATH = pa.list_(pa.struct([("place", pa.int32()), ("siblings", pa.string())]))
NODES = pa.schema([("grp", pa.string()), ("n", pa.int64()), ("pos", pa.int64()), ("node", pa.string())])
PATHS = pa.schema([("grp", pa.string()), ("pos", pa.int64()), ("path", PATH)])
NODES_DDL = "grp string, n long, pos long, node string"
PATHS_DDL = "grp string, pos long, path array<struct<place:int,siblings:string>>"


def row_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a row: each field as its length in UTF-8 bytes, a colon and its text, or a dash if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(parts: Sequence[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def height(n: int) -> int:
    """Levels above ``n`` nodes until one remains."""
    levels = 0
    while n > 1:
        n, levels = -(-n // FANOUT), levels + 1
    return levels


def sweep(nodes: Sequence[str], levels: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The digest ``levels`` above ``nodes``, and (level, index, children's digests) of each node in between.

    A node's label is (place of its last leaf, level). Once the leaves up to some place have been read, all
    messages to nodes labelled up to there are in the queue.
    """
    queue: list[tuple[int, int, int, str]] = []
    done = []
    top = nodes[0]

    def send(level: int, index: int, value: str) -> None:
        last = min((index // FANOUT + 1) * FANOUT**level, len(nodes)) - 1
        heappush(queue, (last, level, index, value))

    for at, leaf in enumerate(nodes if levels else ()):
        send(1, at, leaf)
        while queue and queue[0][0] <= at:
            last, level, index, _ = queue[0]
            children = []
            while queue and queue[0][:2] == (last, level):
                children.append(heappop(queue)[3])
            top = digest(children)
            done.append((level, index // FANOUT, children))
            if level < levels:
                send(level + 1, index // FANOUT, top)
    return top, done


def without(children: Sequence[str], place: int) -> str:
    return "".join(children[:place]) + "".join(children[place + 1 :])


def handed_down(done: list[tuple[int, int, list[str]]], above: list[tuple[int, str]]) -> Iterator[tuple[int, list[str], list[tuple[int, str]]]]:
    """(first leaf, leaves, path above them) of each lowest node, walking ``done`` of :func:`sweep` backwards.

    A path lists (own place, siblings' digests) from the node up to the root.
    """
    held = {done[-1][:2]: above} if done else {}
    for level, index, children in reversed(done):
        path = held.pop((level, index))
        if level == 1:
            yield index * FANOUT, children, path
            continue
        for place in range(len(children)):
            held[level - 1, index * FANOUT + place] = [(place, without(children, place)), *path]


def folded(value: str, path: Sequence[tuple[int, str]]) -> str:
    """The digest at the end of ``path`` that follows from ``value`` at its start."""
    for place, siblings in path:
        value = digest([siblings[: place * WIDTH], value, siblings[place * WIDTH :]])
    return value


def _block(group: pa.Table) -> tuple[pa.Table, int, int]:
    """A block's rows in order, their group's size and the levels to hash."""
    n = group.column("n")[0].as_py()
    return group.sort_by("pos"), n, min(LEVELS, height(n))


def _hash_block(group: pa.Table) -> pa.Table:
    rows, n, levels = _block(group)
    top, _ = sweep(rows.column("node").to_pylist(), levels)
    return pa.table([[rows.column("grp")[0].as_py()], [-(-n // FANOUT**levels)], [rows.column("pos")[0].as_py() // BLOCK], [top]], schema=NODES)


def _path_of(above: pa.Table) -> list[tuple[int, str]]:
    return [(step["place"], step["siblings"]) for step in above.column("path")[0].as_py()]


def _extend_paths(group: pa.Table, above: pa.Table) -> pa.Table:
    rows, _, levels = _block(group)
    _, done = sweep(rows.column("node").to_pylist(), levels)
    first, paths = rows.column("pos")[0].as_py(), {0: _path_of(above)}
    for start, children, path in handed_down(done, paths[0]):
        paths.update((start + place, [(place, without(children, place)), *path]) for place in range(len(children)))
    listed = [[{"place": place, "siblings": siblings} for place, siblings in path] for path in paths.values()]
    return pa.table([rows.column("grp").slice(0, len(paths)), pa.array([first + at for at in paths], pa.int64()), pa.array(listed, PATH)], schema=PATHS)


def _prove(group: pa.Table, above: pa.Table) -> pa.Table:
    rows, n, levels = _block(group)
    leaves, found = rows.column("node").to_pylist(), rows.column("found").to_pylist()
    out: list[tuple[str, str, str] | None] = [None] * len(leaves)
    _, done = sweep(leaves, levels)
    path = _path_of(above)
    if not done:  # a lone leaf is its group's root
        out[0] = leaves[0], digest([s for _, s in path]), folded(found[0] or leaves[0], path)
    for start, children, path in handed_down(done, path):
        rest, sound = "".join(s for _, s in path), digest(children)
        top, root = folded(sound, path[: height(n) - 1]), folded(sound, path)
        for place in range(len(children)):
            siblings, now = without(children, place), found[start + place]
            out[start + place] = top, digest([siblings, rest]), folded(now, [(place, siblings), *path]) if now else root
    subroot, proof, reached = zip(*out)
    return pa.table({"id": rows.column("id"), "leaf": rows.column("node"), "subroot": subroot, "proof_sha256": proof, "folded_root": reached})


def _blocks(nodes: DataFrame):
    return nodes.groupBy("grp", F.floor(F.col("pos") / BLOCK).alias("block"))


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes``, the tops of their blocks, the tops of these in blocks, and so on to one top for each group."""
    rounds = [nodes]
    while (rounds[-1].agg(F.max("n")).first()[0] or 0) > 1:
        rounds.append(reuse(_blocks(rounds[-1].select(*NODES.names)).applyInArrow(_hash_block, NODES_DDL)))
    return rounds


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Paths of the nodes of ``rounds[0]``, given those of ``rounds[-1]``."""
    for nodes in reversed(rounds[:-1]):
        above = reuse(_blocks(nodes.select(*NODES.names)).cogroup(above.groupBy("grp", "pos")).applyInArrow(_extend_paths, PATHS_DDL))
    return above


def dataset_manifest(rows: DataFrame, id_col: str, group_col: str, fields: Sequence[Column], found_fields: Sequence[Column] | None = None) -> DataFrame:
    """(id, leaf, subroot, root, proof_sha256, folded_root, verified) of every row.

    ``fields`` are what the manifest records of a row, ``found_fields`` what is there now (the same if not
    given). Leaves of a group are ordered by id, null first, and equal ids by digest; every 16 consecutive
    nodes become one until ``subroot`` remains. The groups' roots, ordered by group (null first), become
    ``root`` in the same way. ``proof_sha256`` is the digest of all siblings from the leaf to the root,
    ``folded_root`` the root that follows from the row as it is now and these siblings; the row is verified if
    that is ``root``. Null and empty fields give different leaves. Repeated rows are leaves of their own. Very
    long texts only cost hashing. An empty table gives an empty result. Other columns are ignored.
    """
    leaf = row_digest(fields)
    now = row_digest(found_fields) if found_fields is not None else leaf
    name = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = reuse(rows.select(F.col(id_col).alias("id"), name.alias("grp"), leaf.alias("node"), now.alias("now")).select(
        "id", "grp", "node", F.when(F.col("now") != F.col("node"), F.col("now")).alias("found")))
    rounds = _climb(numbered(leaves, "grp", ["id", "node"]))
    tops = rounds[-1].select(F.lit("").alias("grp"), F.col("grp").alias("name"), "node")
    groups = _climb(reuse(numbered(tops, "grp", ["name"])))
    root = groups[-1].select("node").first()

    start = groups[-1].select("grp", "pos", F.array().cast(PATHS_DDL.rpartition("path ")[2]).alias("path"))
    named = groups[0].select("name", "pos").join(_descend(groups, start).select("pos", "path"), "pos")
    above = _descend(rounds[1:] or rounds, named.select(F.col("name").alias("grp"), F.lit(0).cast("long").alias("pos"), "path"))
    kind = leaves.schema["id"].dataType.simpleString()
    proved = _blocks(rounds[0].select(*NODES.names, "id", "found")).cogroup(above.groupBy("grp", "pos")).applyInArrow(
        _prove, f"id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    top = F.lit(root["node"] if root else None).cast("string")
    return proved.select("id", "leaf", "subroot", top.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == top).alias("verified"))
