"""Manifests, conversation tries and benchmark overlap, compared with plain Python on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from meterline.llm import conversation_trie, decontamination, jobs, merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(*values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return sha("".join("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """A tree's root, and for every node what stands before and after it on each level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(places):
            first = place - place % fanout
            run = nodes[first : first + fanout]
            paths[i].append(("".join(run[: place - first]), "".join(run[place - first + 1 :])))
            places[i] = place // fanout
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3, 16])
def test_manifest_matches_plain_trees(spark, fanout):
    rows = [(i, "big", f"text é {i}") for i in range(70)] + [(100, None, None), (101, "", ""), (102, "a", "x"), (103, "a", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("root", F.lit("clash"))
    leaves = docs.withColumn("leaf", merkle.row_digest("doc_id", "source", "text"))
    changed = F.when(F.col("doc_id") % 7 == 0, F.lit("0" * 64)).otherwise(F.col("leaf"))
    got = merkle.audited(merkle.manifest(leaves.withColumn("offered", changed), fanout), "offered").collect()

    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    trees = {source: tree([leaf(*r) for r in some], fanout) for source, some in groups.items()}
    order = sorted(trees, key=lambda s: (s is not None, s or ""))
    root, tops = tree([trees[s][0] for s in order], fanout)
    expected = {}
    for source, top in zip(order, tops):
        for row, path in zip(groups[source], trees[source][1]):
            expected[row[0]] = trees[source][0], sha("".join(a + b for a, b in path + top)), row[0] % 7 != 0
    assert {r.doc_id: (r.subroot, r.proof_sha256, r.verified) for r in got} == expected
    assert {r.root for r in got} == {root} and all(r.verified == (r.folded_root == root) for r in got)


def test_manifest_of_odd_tables(spark):
    schema = "doc_id long, source string, leaf string"
    assert merkle.manifest(spark.createDataFrame([], schema)).count() == 0
    lone = merkle.manifest(spark.createDataFrame([(None, None, "ab")], schema)).first()
    assert (lone.subroot, lone.root, lone.path) == ("ab", "ab", [])
    repeated = merkle.manifest(spark.createDataFrame([(1, "s", "ab")] * 3 + [(None, "s", None)], schema))
    assert repeated.count() == 4 and repeated.select("root").distinct().count() == 1


def plain_trie(conversations: dict) -> Counter:
    """Every node by brute force over all prefixes."""
    members = defaultdict(list)
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:depth])].append(c)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, some in members.items():
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(some) - 1) * len(path[-1][1]) if path else 0
            leaves[path[:depth]] += not children[path]
    return Counter(
        (some[0], len(path), members[path[:-1]][0] if path else None, len(some), children[path], leaves[path], saved[path],
         sha(",".join(str(c) for c in some if len(conversations[c]) == len(path))))
        for path, some in members.items()
    )


def test_trie_matches_brute_force(spark):
    # Made-up turns: few different ones, so that conversations share beginnings.
    rng = random.Random(5)
    conversations = {c: [(rng.choice("ua"), rng.choice(["", "yes", "no é"])) for _ in range(rng.randrange(6))] for c in range(80)}
    conversations |= {200: [("u", "long")] * 60, 201: [("u", "long")] * 60, 202: [("u", "long")] * 45}
    rows = [(c, i, role, text or None) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumn("node", F.lit(1))
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert Counter(tuple(r) for r in conversation_trie.trie(turns, ids).collect()) == plain_trie(conversations)


def test_trie_of_odd_tables(spark):
    schema = "conv_id long, turn int, role string, text string"
    assert conversation_trie.trie(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, 1, "u", "a"), (3, None, "u", "a"), (3, 1, None, None), (3, 1, None, None)]
    got = {(r.conv_id, r.depth): (r.n_convs, r.n_children, r.ends_sha256) for r in conversation_trie.trie(spark.createDataFrame(rows, schema)).collect()}
    assert got == {
        (None, 0): (2, 1, sha("")), (None, 1): (2, 1, sha("null")), (3, 2): (1, 1, sha("")), (3, 3): (1, 0, sha("3")),
    }


def words_of(text: str | None) -> list[str]:
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))


def test_benchmark_overlap_matches_brute_force(spark):
    rng = random.Random(2)
    say = lambda n: " ".join(rng.choice(["the", "of", "É", "x1", "Rare%d" % rng.randrange(40)]) for _ in range(n))
    items = [(i, say(rng.choice([3, 9, 10, 14, 25]))) for i in range(12)] + [(50, None), (51, "..."), (52, "Solo"), (None, "one two"), (53, "the " * 12)]
    docs = [(i, f"{say(5)}. {(rng.choice(items)[1] or '').upper()}! {say(rng.randrange(30))}") for i in range(60)]
    docs += [(60, None), (61, ""), (62, "?solo?"), (62, "one TWO"), (None, "the " * 40), (63, "." + items[0][1])]
    windows = defaultdict(set)
    for item, text in items:
        said = words_of(text)
        for i in range(max(1, len(said) - 9) if said else 0):
            windows[tuple(said[i : i + 10])].add("" if item is None else str(item))
    expected = Counter()
    for doc_id, text in docs:
        said, hit, held = words_of(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(said) - len(window) + 1):
                if tuple(said[i : i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    held |= owners
        expected[doc_id, len(said), len(hit), tuple(sorted(held)), bool(hit)] += 1
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("row", F.lit(1))
    items = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.report(docs, items).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in got) == expected
    assert decontamination.report(docs, items.limit(0)).where("contaminated").count() == 0
    assert decontamination.report(docs.limit(0), items).count() == 0


def test_slack_finds_passages_with_words_put_in(spark):
    passage = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = spark.createDataFrame([(1, passage.replace("eta theta", "eta put theta")), (2, passage), (3, passage[::-1])], "doc_id long, text string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    held = lambda slack: {r.doc_id for r in decontamination.report(docs, items, slack=slack).where("contaminated").collect()}
    assert held(0) == {2} and held(1) == {1, 2}


def test_overlap_job_digests_item_ids(spark, tables_small):
    got = jobs.benchmark_overlap(spark, tables_small)
    assert got.count() == spark.read.parquet(f"{tables_small}/documents.parquet").count()
    assert got.where((F.col("n_items") == 0) != (F.col("items_sha256") == sha(""))).count() == 0
