import random

import numpy as np

from bookprep.llm.decontaminate import find_benchmark_passages, tile
from tests.llm.rows import SCHEMA, documents


def slow_tile(item, text, least):
    """Greedy string tiling by comparing every pair of places."""
    ours, theirs, covered = [False] * len(item), [False] * len(text), 0
    while True:
        best = (least - 1, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and not ours[i + n] and not theirs[j + n]:
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return covered
        covered += n
        ours[i : i + n], theirs[j : j + n] = [True] * n, [True] * n


def test_tiles_equal_a_search_of_all_places():
    rng = random.Random(3)
    for _ in range(150):
        words = [rng.randrange(40) for _ in range(30)]
        text = words[12:25] + [rng.randrange(4) for _ in range(5)] + words[:12] + words[20:]
        got = tile(np.array(words, np.uint64), np.array(text, np.uint64), 3)
        assert got == slow_tile(words, text, 3)


def test_passages_are_found_in_any_order(spark):
    a, b, c = ("alpha beta gamma delta epsilon zeta", "Eta theta iota kappa lambda, mu", "nu xi omicron pi rho sigma")
    benchmark = spark.createDataFrame(
        [(7, f"{a} {b} {c}"), (8, "too short"), (9, None), (10, "")], "item_id long, text string"
    )
    texts = [
        f"before {a} {b} {c} after", f"{c.upper()}. between {a}; between {b}", f"only {a} here and other words",
        None, "", "too short", f"before {a} {b} {c} after", ("word " * 30_000) + f"{a} {b} {c}",
    ]
    rows = find_benchmark_passages(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id): r.coverage for r in rows} == {(n, 7): 1.0 for n in (0, 1, 6, 7)}
    assert find_benchmark_passages(spark.createDataFrame([], SCHEMA), benchmark).count() == 0
    assert find_benchmark_passages(documents(spark, texts), benchmark.limit(0)).count() == 0
