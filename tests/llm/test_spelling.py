import random
import re
from collections import Counter

from bookprep.llm.spelling import count_words, near_words, spelling_variants
from tests.llm.rows import documents

LETTERS = "abé"


def edits(word, letters):
    """All words one edit away, by making every edit."""
    cuts = [(word[:n], word[n:]) for n in range(len(word) + 1)]
    out = {a + b[1:] for a, b in cuts if b}
    out |= {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
    return out - {word}


def expected(counts, ratio=2):
    letters, best = {c for word in counts for c in word}, {}
    for word, n in counts.items():
        near = [other for other in edits(word, letters) if other in counts]
        top = min(near, key=lambda other: (-counts[other], other), default=None)
        best[word] = (top if top and counts[top] >= ratio * n else None, len(near))
    out = set()
    for word, (form, n_near) in best.items():
        root = word
        while best[root][0]:
            root = best[root][0]
        out.add((word, form, root, counts[word], n_near, counts[form] if form else None))
    return out


def variants(spark, rows):
    found = spelling_variants(spark.createDataFrame(rows, "word string, n long").repartition(3))
    return [tuple(row) for row in found.select("word", "form", "root", "n", "n_near", "form_n").collect()]


def test_variants_equal_those_found_by_trying_every_edit(spark):
    draw = random.Random(5)
    counts = {"".join(draw.choice(LETTERS) for _ in range(draw.randint(1, 8))): draw.randint(1, 60) for _ in range(700)}
    rows = variants(spark, list(counts.items()))
    assert len(rows) == len(counts) and set(rows) == expected(counts)
    assert any(form and root != form for _, form, root, *_ in rows)


def test_no_near_word_is_lost_behind_the_last_longer_word(spark):
    counts = {"osado": 9, "osido": 4, "osaras": 3}
    assert set(variants(spark, list(counts.items()))) == {
        ("osado", None, "osado", 9, 1, None), ("osido", "osado", "osado", 4, 1, 9), ("osaras", None, "osaras", 3, 0, None)
    }


def test_one_letter_words_very_long_words_and_repeated_rows(spark):
    long = "ab" * 3000
    counts = {"a": 9, "b": 1, "ab": 2, long: 8, long + "a": 3, "x" + long[1:]: 1}
    rows = variants(spark, [(word, n) for word, n in counts.items() if word != "a"] + [("a", 4), ("a", 5), (None, 7), ("", 7)])
    assert len(rows) == len(counts) and set(rows) == expected(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straßen ÉCOLE, école; hundert hundert" + " hundert" * 5000, None, "", "hunDERT Straßen x1straßen", "abcd abcd abcd"]
    words = Counter(re.findall("[a-zÀ-ÿ]+", " ".join(re.sub("[A-Z]", lambda c: c[0].lower(), text or "") for text in texts)))
    want = {(word, n) for word, n in words.items() if len(word) >= 5 and n >= 3}
    assert want == {("hundert", 5003), ("straßen", 3)}
    assert {tuple(row) for row in count_words(documents(spark, texts)).collect()} == want


def test_an_empty_table_has_no_variants(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert spelling_variants(empty).collect() == [] and near_words(empty).collect() == []
    assert count_words(documents(spark, [])).collect() == []
