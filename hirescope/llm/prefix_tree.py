"""The tree of conversation openings that are shared, with totals per node.

Conversations that start alike share nodes, and a model server or a trainer
computes a shared node once; the tree tells how much that saves. Conversations
are sorted by their turns and dealt to ranges, so each shard holds one stretch
of the tree. A shard gives its turns dense ids and packs them into a double
array: ``BASE[node] + id`` is the child's slot if ``CHECK`` there names the node.

Only nodes on the first and last path of a shard can reach into its neighbours.
All others are finished there; those two paths, with what their open nodes have
gathered, go on to the next round as if they were conversations, until one shard
holds them all. So neither the root nor a very common opening passes through
one task with all its conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.storage import written_table

PATHS_PER_SHARD = 4096
KEY_BYTES = 16
WORDS = r"[^\x20\x09-\x0D]+"

# Conversation ids joined to one text at a time when a sequence's ids are hashed.
IDS_PER_CHUNK_BITS = 12

# Copies of the open nodes, so that a parent of very many children is no hot key.
PARENT_COPIES = 16

NO_ONE = hashlib.sha256(b"").hexdigest()
_NEVER = np.iinfo(np.int64).max

# A path: 16 bytes a turn, words a turn, and what its nodes from depth ``skip`` on
# have gathered: smallest member, members, finished children, leaves and savings.
PATH = ("keys binary, words array<int>, skip int, conv array<long>, n array<long>, "
        "children array<long>, leaves array<long>, saved array<long>, ends array<string>")
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
        "n_leaves long, saved_tokens long, ends_sha256 string, key binary, parent_key binary")


def gathered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, as keys and word counts.

    Needs ``conv_id, turn, role, text``. A null role or text counts as empty; turns
    without a number come first, and turns of one number by role and text hash.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    said = F.struct(
        "turn", role.alias("role"),
        F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
                      .cast("binary"))).alias("key"),
        F.regexp_count(text, F.lit(WORDS)).alias("words"))
    return (conversations.where("conv_id is not null").select("conv_id", said.alias("said"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
            .select("conv_id", F.transform("said", _key_and_words).alias("turns")))


def _key_and_words(turn: Column) -> Column:
    return F.struct(turn["key"].alias("key"), turn["words"].alias("words"))


class DoubleArray:
    """A trie of dense turn ids, packed from paths that stand in sorted order."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.base = np.zeros(16, np.int64)
        self.check = np.full(16, -1, np.int64)
        self.check[0] = 0
        self._free_from = 1
        first = np.cumsum(lengths) - lengths
        at = np.zeros(len(lengths), np.int64)
        for depth in range(int(lengths.max(initial=0))):
            live = np.flatnonzero(lengths > depth)
            parent, turn = at[live], ids[first[live] + depth]
            new = np.ones(len(live), dtype=bool)
            new[1:] = (parent[1:] != parent[:-1]) | (turn[1:] != turn[:-1])
            parents, turns = parent[new], turn[new]
            begins = np.flatnonzero(np.diff(parents, prepend=-1))
            for node, children in zip(parents[begins].tolist(), np.split(turns, begins[1:])):
                self._place(node, children)
            at[live] = self.base[parent] + turn

    def _place(self, node: int, turns: np.ndarray) -> None:
        """Give ``node`` the first base at which all its children's slots are free."""
        offsets = turns - turns.min()
        span = int(offsets.max()) + 1
        free = self._free_from + np.flatnonzero(
            self.check[self._free_from:self._free_from + 1024] < 0)[:64]
        self._grow(self._free_from + 1024 + span)
        fits = (self.check[free[:, None] + offsets] < 0).all(axis=1)
        if fits.any():
            slot = int(free[fits.argmax()])
        else:
            slot = 1 + int(np.flatnonzero(self.check >= 0)[-1])
            self._grow(slot + span)
        self.base[node] = slot - turns.min()
        self.check[slot + offsets] = node
        while self._free_from < len(self.check) and self.check[self._free_from] >= 0:
            self._free_from += 1

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.concatenate([self.base, np.zeros(more, np.int64)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int64)])

    def walk(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The slots that each path passes, its root first; -1 beyond the trie."""
        first, begin = np.cumsum(lengths) - lengths, np.cumsum(lengths + 1) - lengths - 1
        slots = np.zeros(len(ids) + len(lengths), np.int64)
        at = np.zeros(len(lengths), np.int64)
        for depth in range(int(lengths.max(initial=0))):
            live = np.flatnonzero(lengths > depth)
            child = self.base[at[live]] + ids[first[live] + depth]
            known = (at[live] >= 0) & (child >= 0) & (child < len(self.check))
            known[known] = self.check[child[known]] == at[live][known]
            at[live] = np.where(known, child, -1)
            slots[begin[live] + depth + 1] = at[live]
        return slots


def _flat(table: pa.Table, name: str) -> np.ndarray:
    column = table.column(name).combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False)


def _prefix_keys(keys: bytes) -> list[bytes]:
    """A digest of every prefix of a path, that of no turns first."""
    state, found = hashlib.md5(), []
    for start in range(0, len(keys) + 1, KEY_BYTES):
        found.append(state.digest())
        state.update(keys[start:start + KEY_BYTES])
    return found


def shard_nodes(paths: pa.Table, last: bool, later: bool) -> tuple[list[tuple], list[tuple]]:
    """Finished nodes of one shard of sorted paths, and the paths that stay open.

    ``last`` finishes every node. ``later`` rounds also name each node by the key
    under which its children of earlier rounds look for it.
    """
    keys = paths.column("keys").to_pylist()
    lengths = np.array([len(k) // KEY_BYTES for k in keys], dtype=np.int64)
    dense: dict[bytes, int] = {}
    ids = np.array([dense.setdefault(k[i:i + KEY_BYTES], len(dense)) for k in keys
                    for i in range(0, len(k), KEY_BYTES)], dtype=np.int64)
    trie = DoubleArray(ids, lengths)
    slots = trie.walk(ids, lengths)
    size = len(trie.check)
    begin = np.cumsum(lengths + 1) - lengths - 1
    depth_of = np.arange(len(slots)) - np.repeat(begin, lengths + 1)

    depth = np.zeros(size, np.int64)
    depth[slots] = depth_of
    words = np.zeros(size, np.int64)
    words[slots[depth_of > 0]] = _flat(paths, "words")
    conv, ends = np.full(size, _NEVER), np.full(size, NO_ONE, dtype=object)
    n, children, leaves, saved = (np.zeros(size, np.int64) for _ in range(4))
    gathered = slots[depth_of >= np.repeat(paths.column("skip").to_numpy(), lengths + 1)]
    np.minimum.at(conv, gathered, _flat(paths, "conv"))
    for total, name in ((n, "n"), (children, "children"), (leaves, "leaves"), (saved, "saved")):
        np.add.at(total, gathered, _flat(paths, name))
    said = _flat(paths, "ends")
    ended = said != NO_ONE
    ends[gathered[ended]] = said[ended]

    path_slots = [slots[begin[i]:begin[i] + lengths[i] + 1] for i in (0, len(keys) - 1)]
    is_open = np.zeros(size, dtype=bool)
    if not last:
        is_open[np.concatenate(path_slots)] = True
    nodes = np.unique(slots)
    by_depth = nodes[np.argsort(depth[nodes], kind="stable")]
    edges = np.searchsorted(depth[by_depth], np.arange(depth[by_depth[-1]] + 2))
    for k in range(len(edges) - 2, -1, -1):
        level = by_depth[edges[k]:edges[k + 1]]
        level = level[~is_open[level]]
        leaves[level] += children[level] == 0
        saved[level] += (n[level] - 1) * words[level] if k else 0
        if k:
            above = trie.check[level]
            np.minimum.at(conv, above, conv[level])
            np.add.at(children, above, 1)
            for total in (n, leaves, saved):
                np.add.at(total, above, total[level])

    key_of = {}
    if later or not last:
        for row in range(len(keys)) if later else (0, len(keys) - 1):
            key_of.update(zip(slots[begin[row]:begin[row] + lengths[row] + 1].tolist(),
                              _prefix_keys(keys[row])))
    done = []
    for slot in nodes[~is_open[nodes]].tolist():
        parent = int(trie.check[slot]) if depth[slot] else None
        waits = parent is not None and is_open[parent]
        done.append((int(conv[slot]), int(depth[slot]),
                     None if parent is None or waits else int(conv[parent]), int(n[slot]),
                     int(children[slot]), int(leaves[slot]), int(saved[slot]), ends[slot],
                     key_of[slot] if later else None, key_of[parent] if waits else None))
    rest = []
    if not last:
        shared = 0
        for row, own in zip(sorted({0, len(keys) - 1}), path_slots):
            held = own[shared:]
            rest.append((keys[row], paths.column("words")[row].as_py(), shared,
                         *(x[held].tolist() for x in (conv, n, children, leaves, saved, ends))))
            both = min(len(path_slots[0]), len(path_slots[1]))
            shared = int((path_slots[0][:both] == path_slots[1][:both]).sum())
    return done, rest


def _round(paths: DataFrame, last: bool, later: bool) -> DataFrame:
    """``node`` of each finished node and ``path`` of each path that stays open."""
    schema = pa.schema([("node", _arrow(NODE)), ("path", _arrow(PATH))])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = (pa.Table.from_batches([b]) for b in batches)
        if last:
            whole = list(tables)
            tables = iter([pa.concat_tables(whole)] if whole else [])
        for table in tables:
            step = max(1, len(table)) if last else PATHS_PER_SHARD
            for start in range(0, len(table), step):
                done, rest = shard_nodes(table.slice(start, step), last, later)
                nodes, opened = (
                    pa.array([dict(zip([f.name for f in schema.field(c).type], r)) for r in rows],
                             schema.field(c).type)
                    for c, rows in (("node", done), ("path", rest)))
                yield pa.RecordBatch.from_arrays(
                    [pa.concat_arrays([nodes, pa.nulls(len(opened), nodes.type)]),
                     pa.concat_arrays([pa.nulls(len(nodes), opened.type), opened])],
                    schema=schema)

    ranged = paths.coalesce(1) if last else paths.repartitionByRange("keys")
    return ranged.sortWithinPartitions("keys").mapInArrow(
        shards, f"node struct<{_typed(NODE)}>, path struct<{_typed(PATH)}>")


def _typed(fields: str) -> str:
    return ", ".join(":".join(f.split(" ")) for f in fields.split(", "))


def _arrow(fields: str) -> pa.DataType:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    kinds |= {f"array<{k}>": pa.list_(v) for k, v in kinds.items()}
    return pa.struct([(name, kinds[kind]) for name, kind in
                      (f.split(" ") for f in fields.split(", "))])


def distinct_paths(turns: DataFrame) -> DataFrame:
    """Each distinct sequence of turns once, with its members and a digest of their ids.

    The digest covers all ids in order, which only one pass in order can compute;
    ids are joined to chunks first, so a sequence of very many conversations is a
    few rows and never held whole.
    """
    keyed = turns.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: F.hex(t["key"])), "").alias("path"),
        F.transform("turns", lambda t: t["words"]).alias("words"))
    chunks = (keyed.groupBy("path", F.shiftright("conv_id", IDS_PER_CHUNK_BITS).alias("chunk"))
              .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"),
                   F.any_value("words").alias("words"))
              .select("path", "chunk", "words", F.get("ids", F.lit(0)).alias("conv"),
                      F.size("ids").cast("long").alias("n"),
                      F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns, current, digest = ["path", "words", "conv", "n", "ends"], None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if current and current[0] == row["path"]:
                    current[3] += row["n"]
                    digest.update(b",")
                else:
                    if current:
                        done.append([*current, digest.hexdigest()])
                    current = [row["path"], row["words"], row["conv"], row["n"]]
                    digest = hashlib.sha256()
                digest.update(row["ids"].encode())
            yield _batch(columns, done)
        if current:
            yield _batch(columns, [[*current, digest.hexdigest()]])

    def _batch(columns: list[str], rows: list[list]) -> pa.RecordBatch:
        kinds = [pa.string(), pa.list_(pa.int32()), pa.int64(), pa.int64(), pa.string()]
        return pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], columns)

    one = (chunks.repartition("path").sortWithinPartitions("path", "chunk")
           .mapInArrow(digests, "path string, words array<int>, conv long, n long, ends string"))
    none = F.array(F.lit(0).cast("long"))
    return one.select(F.unhex("path").alias("keys"), "words", F.size("words").alias("skip"),
                      F.array("conv").alias("conv"), F.array("n").alias("n"),
                      none.alias("children"), none.alias("leaves"), none.alias("saved"),
                      F.array("ends").alias("ends"))


def prefix_tree(turns: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns``.

    ``turns`` has ``conv_id`` (long, distinct, not null) and ``turns`` as
    ``gathered_turns`` gives them, none included. Returns ``conv_id`` (smallest
    member), ``depth`` (turns), ``parent_conv_id`` (null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes from here down),
    ``saved_tokens`` (words that members after the first need not repeat, from here
    down) and ``ends_sha256`` (of the ids that end here). No conversations, no rows.
    """
    paths = written_table(distinct_paths(turns), "tree-paths")
    finished, later = [], False
    while True:
        last = paths.count() <= PATHS_PER_SHARD
        found = written_table(_round(paths, last, later), "tree-nodes")
        finished.append(found.where("node is not null").select("node.*"))
        if last:
            break
        paths, later = found.where("path is not null").select("path.*"), True
    columns = [c for c in finished[0].columns if c not in ("key", "parent_key")]
    if not later:
        return finished[0].select(columns)
    nodes = finished[0]
    for more in finished[1:]:
        nodes = nodes.union(more)
    opened = nodes.where("key is not null").select(
        F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"),
        F.explode(F.sequence(F.lit(0), F.lit(PARENT_COPIES - 1))).alias("_copy"))
    copy = F.pmod(F.xxhash64("conv_id"), F.lit(PARENT_COPIES)).cast("int")
    waiting = nodes.where("parent_key is not null").withColumn("_copy", copy)
    named = waiting.join(opened, ["parent_key", "_copy"]).withColumn("parent_conv_id",
                                                                     F.col("_parent"))
    return nodes.where("parent_key is null").select(columns).union(named.select(columns))
