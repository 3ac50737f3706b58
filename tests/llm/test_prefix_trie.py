import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from speechframe.llm import prefix_trie
from tests.llm.helpers import empty_like, rows

SCHEMA = "conv_id long, turn long, role string, text string, node string, depth int, parent string, kids long"


def by_hand(conversations):
    """The nodes of ``{id: [(role, text), ...]}``, one prefix at a time."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
    out = []
    for node, convs in members.items():
        ends = ",".join(map(str, sorted(c for c in convs if len(conversations[c]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(convs), len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], digest))
    return sorted(out, key=repr)


def table(spark, conversations):
    data = [(c, i, r, t, None, None, None, None) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(0).shuffle(data)
    return spark.createDataFrame(data, SCHEMA)


@pytest.fixture(scope="module")
def conversations():
    """Invented turns: shared openings, copies, a very long conversation and its copy."""
    rng = random.Random(4)
    said = [("user", "hé"), ("user", "hello 😀"), ("assistant", "hello"), ("", "assistanthello"), ("assistant", "")]
    out = {i: [rng.choice(said[: 2 + d % 4]) for d in range(rng.randint(1, 7))] for i in range(300)}
    out |= {i: out[0] for i in range(300, 400)}
    long = [("user", str(i)) for i in range(40)]
    return out | {500: long, 501: long[:30] + said, 502: [("user", f"only {i}") for i in range(40)]}


def test_nodes_match_a_trie_by_hand(spark, conversations):
    found = prefix_trie.prefix_trie(table(spark, conversations))
    assert rows(found) == by_hand(conversations)


def test_conversations_without_turns_end_at_the_root(spark, monkeypatch):
    some = {3: [("a", "x")], 12: [], 7: []}
    named = spark.createDataFrame([(3,), (12,), (7,), (12,), (None,)], "conv_id long")
    assert rows(prefix_trie.prefix_trie(table(spark, some), named)) == by_hand(some)
    assert rows(prefix_trie.prefix_trie(empty_like(table(spark, some)), named.where("conv_id = 7"))) == by_hand({7: []})
    assert rows(prefix_trie.prefix_trie(empty_like(table(spark, some)))) == []


def test_null_turns_come_first_and_null_texts_are_empty(spark):
    data = [(1, 2, "b", None), (1, None, None, "a"), (None, 1, "x", "x"), (2, 5, "", "a"), (2, 6, "b", "")]
    found = prefix_trie.prefix_trie(spark.createDataFrame(data, "conv_id long, turn long, role string, text string"))
    assert rows(found) == by_hand({1: [("", "a"), ("b", "")], 2: [("", "a"), ("b", "")]})


def test_totals_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    n, rounds = 100, []
    monkeypatch.setattr(prefix_trie, "cut_lineage", lambda df: rounds.append(1) or df.checkpoint())
    chain = spark.range(n).select(
        F.col("id").cast("string").alias("node"),
        F.when(F.col("id") > 0, (F.col("id") - 1).cast("string")).alias("parent"),
        (F.col("id") < n - 1).cast("long").alias("kids"),
        F.col("id").alias("value"),
    )
    found = {r.node: r.value for r in prefix_trie.subtree_totals(chain, ["value"]).collect()}
    assert found == {str(i): sum(range(i, n)) for i in range(n)}
    assert len(rounds) < 40
