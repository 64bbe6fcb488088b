"""What conversations have in common from their start: a tree of shared prefixes with counts and savings.

A turn is a key of 16 bytes, a conversation the keys of its turns in order. Sorted by these keys, conversations are cut
into runs, each of which fits in memory as a radix tree. A run knows all about a prefix unless its first or last
conversation begins with it: neighbouring runs may hold more of those. These few open prefixes are added up over all
runs at the end. So a turn or conversation that very many share is spread over as many runs as it needs.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.radix_tree import RadixTree
from ledgerline.llm.shared import saved

TURN_BYTES = 16
RUN_CONVERSATIONS = 20_000
RUN_BYTES = 16 << 20
BATCH_ROWS = 10_000
PIECE_IDS = 1000
WORD = r"[^ \x09-\x0D]+"
NO_ENDS = hashlib.sha256().hexdigest()
COUNTS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
FOUND = (", ".join(f"{name} long" for name in COUNTS)
         + ", ends_sha256 string, node binary, parent binary, words long, ids array<long>")


def turn_keys(conversations: DataFrame) -> DataFrame:
    """One row per conv_id with ``turns`` in order: the key of role and text, and the words of the text.

    Turns are ordered by ``turn``, null first, then by role and key. A null role or text is empty. Rows without a
    conv_id belong to no conversation. Texts stay where they are; only their keys are brought together.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    own = F.struct("turn", role.alias("role"), F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("key"),
                   F.regexp_count(text, F.lit(WORD)).alias("words"))
    return (conversations.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(own)).alias("turns"))
            .select("conv_id", F.transform("turns", lambda turn: F.struct(turn.key.alias("key"), turn.words.alias("words"))).alias("turns")))


class Ends(NamedTuple):
    """The conversations of a run with one key: its place in the run, their ids, and the words of each turn."""

    place: int
    key: bytes
    ids: array
    words: list[int]


def _digest(ids: array) -> str:
    return hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def _prefix_keys(key: bytes) -> list[bytes]:
    """A key of fixed length for every prefix of a conversation, from the empty one on."""
    keys = [bytes(TURN_BYTES)]
    for start in range(0, len(key), TURN_BYTES):
        keys.append(hashlib.md5(keys[-1] + key[start:start + TURN_BYTES]).digest())
    return keys


def run_nodes(run: list[Ends]) -> Iterator[dict]:
    """The prefixes of a run: finished ones, and open ones (with a ``node`` key) with what this run adds to them.

    The parent of a finished prefix may be open; then ``parent`` names it.
    """
    tree, first_keys, last_keys = RadixTree(), _prefix_keys(run[0].key), _prefix_keys(run[-1].key)
    for ends in run:
        tree.insert(ends.key, ends)
    # For each tree node, of all below it: conversations, smallest id, leaves, savings, first and last place, and
    # finished nodes that wait for their parent.
    sums: dict[int, list] = {}
    for node, number, above, start in tree.upwards():
        own = sums.pop(number, None) or [0, None, 0, 0, len(run), -1, []]
        ends = node.value
        if ends:
            own = _joined(own, [len(ends.ids), ends.ids[0], 0, 0, ends.place, ends.place, []])
        n, first, leaves, saving, low, high, waiting = own
        end = start + len(node.path)
        lowest = -(-start // TURN_BYTES)
        for depth in range(end // TURN_BYTES, lowest - 1, -1):
            at_end = ends if depth * TURN_BYTES == end else None
            words = run[low].words[depth - 1] if depth else 0
            row = {"conv_id": first, "depth": depth, "n_convs": n, "n_children": len(waiting)}
            for child in waiting:
                child["parent_conv_id"] = first
            if low and high < len(run) - 1:
                leaves, saving = leaves + (not waiting), saving + (n - 1) * words
                row |= {"n_leaves": leaves, "saved_tokens": saving, "ends_sha256": _digest(at_end.ids) if at_end else NO_ENDS}
                yield from waiting
                waiting = [row]
            else:
                keys = last_keys if low else first_keys
                key = keys[depth]
                for child in waiting:
                    yield child | {"parent": key, "parent_conv_id": None}
                yield row | {"n_leaves": leaves, "saved_tokens": saving, "node": key, "words": words,
                             "parent": keys[depth - 1] if depth else None}
                for i in range(0, len(at_end.ids) if at_end else 0, PIECE_IDS):
                    yield {"conv_id": at_end.ids[i], "node": key, "ids": at_end.ids[i:i + PIECE_IDS].tolist()}
                leaves, saving, waiting = 0, 0, []
        sums[above] = _joined(sums.get(above), [n, first, leaves, saving, low, high, waiting])


def _joined(a: list | None, b: list) -> list:
    if not a or a[1] is None:
        return b
    a[6].extend(b[6])
    return [a[0] + b[0], min(a[1], b[1]), a[2] + b[2], a[3] + b[3], min(a[4], b[4]), max(a[5], b[5]), a[6]]


def _runs(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Rows of prefixes from conversations in the order of their keys and ids, in runs of up to ``most``."""
    schema = pa.schema([*((name, pa.int64()) for name in COUNTS), ("ends_sha256", pa.string()), ("node", pa.binary()),
                        ("parent", pa.binary()), ("words", pa.int64()), ("ids", pa.list_(pa.int64()))])
    run, held, size = [], 0, 0

    def finished() -> Iterator[pa.RecordBatch]:
        rows = []
        for row in run_nodes(run):
            rows.append(row)
            if len(rows) == BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    for batch in batches:
        for conversation, key, words in zip(*(batch.column(name) for name in ("conv_id", "key", "words"))):
            key = key.as_py()
            if not run or run[-1].key != key:
                run.append(Ends(len(run), key, array("q"), words.as_py()))
                size += len(key)
            run[-1].ids.append(conversation.as_py())
            held += 1
            if held == most or size > RUN_BYTES:
                yield from finished()
                run, held, size = [], 0, 0
    if run:
        yield from finished()


def _totals(table: pa.Table) -> pa.Table:
    """Open prefixes with the numbers of the open ones below them added, and their parents' conv_id."""
    nodes = table.to_pandas().sort_values("depth", ignore_index=True)
    above = pd.Index(nodes["node"]).get_indexer(nodes["parent"])
    depth = nodes["depth"].to_numpy()
    children, leaves, saved_tokens, n, words, first = (
        nodes[name].to_numpy(np.int64, copy=True) for name in ("n_children", "n_leaves", "saved_tokens", "n_convs", "words", "conv_id"))
    bounds = np.searchsorted(depth, np.arange(depth.max() + 2))
    for level in range(int(depth.max()), -1, -1):
        own = slice(bounds[level], bounds[level + 1])
        leaves[own] += children[own] == 0
        saved_tokens[own] += (n[own] - 1) * words[own]
        if level:
            for total, value in ((children, np.ones_like(leaves[own])), (leaves, leaves[own]), (saved_tokens, saved_tokens[own])):
                np.add.at(total, above[own], value)
    parents = pa.array(first[above], pa.int64(), mask=depth == 0)
    return pa.table([first, depth, parents, n, children, leaves, saved_tokens, pa.array(nodes["node"], pa.binary())],
                    names=[*COUNTS, "node"])


def _streamed_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """node and the digest of its ids, from pieces in order; ids are never held together."""
    node = digest = None
    for batch in batches:
        for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids")):
            if own != node:
                if digest:
                    yield pa.record_batch({"node": [node], "ends": [digest.hexdigest()]})
                node, digest, comma = own, hashlib.sha256(), ""
            digest.update((comma + ",".join(map(str, ids.as_py()))).encode())
            comma = ","
    if digest:
        yield pa.record_batch({"node": [node], "ends": [digest.hexdigest()]})


def prefix_nodes(keyed: DataFrame, run_conversations: int = RUN_CONVERSATIONS) -> DataFrame:
    """One row per distinct prefix of the conversations in ``keyed`` (conv_id and turns, see ``turn_keys``).

    The empty prefix is the root, at depth 0; a conversation belongs to every prefix that it starts with. conv_id is the
    smallest of a prefix's conversations and parent_conv_id that of the prefix one turn shorter. n_convs counts the
    conversations, n_children the prefixes one turn longer, n_leaves the prefixes under this one, itself included,
    that nothing continues. saved_tokens are the words that need no second reading if each shared turn is read once:
    for every prefix from here on, the words of its last turn times its conversations but one. ends_sha256 is the digest of
    the ids of the conversations that end here, ascending and joined by commas.

    No conversations give no rows. Equal conversations count each. The keys of one conversation's turns, 16 bytes each,
    must fit in a task; its texts needn't. The prefixes open between runs, a few for every ``run_conversations``, are
    added up in one task.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _runs(batches, run_conversations)

    keys = saved(keyed.select("conv_id", F.unhex(F.array_join("turns.key", "")).alias("key"), F.col("turns.words").alias("words")),
                 "turn-keys")
    order = ["key", "conv_id"]
    found = saved(keys.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(runs, FOUND), "prefixes")
    digests = (found.filter("ids is not null").select("node", "conv_id", "ids").repartition("node")
               .sortWithinPartitions("node", "conv_id").mapInArrow(_streamed_digests, "node binary, ends string"))
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    shared = (found.filter("node is not null and ids is null").groupBy("node", "parent", "depth", "words")
              .agg(F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in sums)))
    top = saved(shared.groupBy().applyInArrow(_totals, ", ".join(f"{name} long" for name in COUNTS) + ", node binary"), "shared-prefixes")
    whole = found.filter("node is null")
    inner = whole.filter("parent is null").select(*COUNTS, "ends_sha256")
    below = (whole.filter("parent is not null").drop("node", "parent_conv_id")
             .join(top.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent"))
    open_nodes = top.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_ENDS)))
    return inner.unionByName(below.select(*COUNTS, "ends_sha256")).unionByName(open_nodes.select(*COUNTS, "ends_sha256"))


def conversation_prefixes(conversations: DataFrame) -> DataFrame:
    """The tree of prefixes that the rows of ``conversations`` (conv_id, turn, role, text) share; see ``prefix_nodes``."""
    return prefix_nodes(turn_keys(conversations))
