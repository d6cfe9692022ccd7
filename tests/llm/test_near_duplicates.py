import random
import re

import pytest

from bookprep.llm import near_duplicates
from bookprep.llm.components import connected_components
from bookprep.llm.near_duplicates import near_duplicate_groups
from tests.llm.rows import SCHEMA, documents


def roots(nodes, edges):
    """The least node that each node reaches."""
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def slow_groups(texts, length, percent):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = {tuple(words[n : n + length]) for n in range(len(words) - length + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    links = [
        (a, b) for a in range(len(sets)) for b in range(a)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    root = roots(range(len(sets)), links)
    return {n: (len(own), root[n]) for n, own in enumerate(sets)}


def made_texts(seed):
    """Invented texts: chains of copies with a few words changed, and a common passage."""
    rng = random.Random(seed)
    word = lambda: rng.choice(["The", "of", "and"]) if rng.random() < 0.4 else f"w{rng.randrange(3000)}"
    common = [word() for _ in range(40)]
    texts = [None, "", " \n", "one two", "ONE two", "one", common[0]]
    for _ in range(25):
        words = [word() for _ in range(rng.randrange(20, 160))] + common
        for _ in range(rng.choice([1, 1, 2, 9])):
            for _ in range(rng.choice([0, 1, 1, 2, 5])):
                words[rng.randrange(len(words))] = word()
            if rng.random() < 0.3:
                words = words[: -rng.randrange(1, 12)]
            texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


@pytest.mark.parametrize("seed, length, percent", [(1, 4, 85), (2, 5, 80), (3, 2, 60)])
def test_groups_equal_a_comparison_of_all_pairs(spark, seed, length, percent):
    texts = made_texts(seed)
    rows = near_duplicate_groups(documents(spark, texts), length, percent).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == slow_groups(texts, length, percent)


def test_groups_are_the_same_when_common_members_are_split(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 3)
    texts = made_texts(4)
    rows = near_duplicate_groups(documents(spark, texts), 2, 60).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == slow_groups(texts, 2, 60)


def test_a_large_group_is_not_compared_with_itself(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 50)
    # One member shared by a group of 2,000 nodes and by one other node.
    rows = spark.range(2001).selectExpr(
        "7L token", "id node", "if(id = 2000, 2000L, 0L) component", "100L size", "0 place", "2001L nodes"
    )
    tiles = near_duplicates._tiles(rows, 80).groupBy("token", "tile").agg({"node": "count", "component": "max"}).collect()
    assert len(tiles) <= 42 and sum(r["count(node)"] for r in tiles) <= 2050
    assert max(r["count(node)"] for r in tiles) < 100 and all(r["max(component)"] == 2000 for r in tiles)


def test_repeated_and_missing_ids(spark):
    text = "some words that are long enough to count here"
    df = spark.createDataFrame([(4, text), (4, text), (None, text), (None, "quite other words are here")], "doc_id long, text string")
    rows = near_duplicate_groups(df).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in rows) == [("4", "4"), ("4", "4"), ("None", "4"), ("None", "None")]
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(60)] + [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    assert len(rows) == len(nodes)
    assert {r.node: r.component for r in rows} == roots(nodes, [(a, b) for a, b in edges if a != b])
