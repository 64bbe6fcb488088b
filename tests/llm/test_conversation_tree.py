"""Prefix trees of conversations against a plain count of every prefix."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from ledgerline.llm.conversation_tree import COUNTS, conversation_prefixes, prefix_nodes, turn_keys
from ledgerline.llm.radix_tree import RadixTree

ROWS = "conv_id long, turn int, role string, text string, node string"
WORD = re.compile("[^\x20\x09-\x0d]+")


def expected(rows):
    turns = defaultdict(list)
    for conversation, turn, role, text, _ in rows:
        if conversation is not None:
            turns[conversation].append((-1 if turn is None else turn, role or "", text or ""))
    whole = {i: tuple((role, text) for _, role, text in sorted(own)) for i, own in turns.items()}
    members = defaultdict(list)
    for i, own in whole.items():
        for depth in range(len(own) + 1):
            members[own[:depth]].append(i)
    children = defaultdict(list)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    sums = {}
    for prefix in sorted(members, key=len, reverse=True):
        below = [sums[child] for child in children[prefix]]
        words = len(WORD.findall(prefix[-1][1])) if prefix else 0
        sums[prefix] = (sum(leaves for leaves, _ in below) or 1, sum(saved for _, saved in below) + (len(members[prefix]) - 1) * words)
    for prefix, own in members.items():
        ends = ",".join(str(i) for i in sorted(own) if len(whole[i]) == len(prefix))
        yield (min(own), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(own), len(children[prefix]), *sums[prefix],
               hashlib.sha256(ends.encode()).hexdigest())


def made_up_rows(rng):
    """Made-up conversations with few different turns, so that many share a start, some of them whole."""
    rows = [(i, turn, rng.choice(["user", "assistant"]), rng.choice(["hi there", "yes", "no  way\nat all", ""]), "clash")
            for i in range(400) for turn in range(rng.randint(1, 5))]
    rows += [(1000 + i, turn, "user", "always the same", "clash") for i in range(150) for turn in range(3)]
    rows += [(5000 + i, turn, "user", "long", "clash") for i in range(3) for turn in range(60 + i)]
    return rows + rows[:3] + [(7000, None, None, None, None), (7001, None, "", "", None), (7001, None, "user", "first", None), (None, 1, "user", "lost", None)]


@pytest.mark.parametrize("size", [1, 7, 20_000])
def test_prefixes_equal_plain_count(spark, size):
    rows = made_up_rows(random.Random(size))
    got = prefix_nodes(turn_keys(spark.createDataFrame(rows, ROWS)), size).collect()
    assert sorted(map(repr, [tuple(r[c] for c in (*COUNTS, "ends_sha256")) for r in got])) == sorted(map(repr, expected(rows)))


def test_no_conversations(spark):
    assert conversation_prefixes(spark.createDataFrame([], ROWS)).count() == 0


def test_radix_tree_holds_all_keys():
    rng, tree = random.Random(4), RadixTree()
    keys = {rng.randbytes(rng.choice([0, 1, 2, 2, 3])) for _ in range(5000)}
    for key in rng.sample(sorted(keys), len(keys)):
        tree.insert(key, key)
    found, ends = [], {}
    for node, number, above, start in tree.upwards():
        found += [node.value] if node.value is not None else []
        assert node.value is None or len(node.value) == start + len(node.path)
        ends[above] = ends.get(above, 0) + 1
    assert sorted(found) == sorted(keys)
