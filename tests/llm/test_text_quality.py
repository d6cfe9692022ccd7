import numpy as np
import pyarrow as pa

from bookprep.llm.text_quality import fit_quality_model, score_quality, strongest_axes, style_counts
from bookprep.llm.tables import read_documents, read_labels
from tests.llm.rows import SCHEMA, documents


def test_held_out_labels_are_predicted(spark, sf001):
    docs, labels = read_documents(spark, sf001), read_labels(spark, sf001)
    model = fit_quality_model(docs, labels.where("doc_id % 2 = 0"))
    rows = score_quality(docs, model).join(labels, "doc_id").where("doc_id % 2 = 1").select("score", "quality").collect()
    good, bad = ([r.score for r in rows if r.quality == value] for value in (1, 0))
    assert np.mean([g > b for g in good for b in bad]) > 0.97
    assert np.mean(np.array(good) >= 0.3) > 0.97


def test_odd_rows(spark):
    docs = documents(spark, ["good text here."] * 3 + ["BAD!! BAD!! BAD!!"] * 3 + [None, "", "a" * 200_000])
    labels = spark.createDataFrame(
        [(0, 1), (0, 1), (1, 1), (3, 0), (4, 0), (5, None), (None, 1), (99, 0)], "doc_id long, quality int"
    )
    scores = {r.doc_id: r.score for r in score_quality(docs, fit_quality_model(docs, labels)).collect()}
    assert len(scores) == 9 and all(0 <= s <= 1 for s in scores.values())
    assert scores[2] > 0.9 and scores[5] < 0.1 and scores[6] == scores[7]
    unlabelled = fit_quality_model(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, unlabelled).collect()} == {0.5}
    assert score_quality(spark.createDataFrame([], SCHEMA), unlabelled).count() == 0


def test_features_do_not_depend_on_neighbouring_rows():
    texts = ["One two.", None, "", "x", "| a | b |"]
    together = style_counts(pa.array(texts))
    alone = np.concatenate([style_counts(pa.array([text], pa.string())) for text in texts])
    assert (together == alone).all()


def test_strongest_axes_are_the_singular_vectors():
    draw = np.random.default_rng(1)
    rows = ((draw.normal(size=(80, 60)) * 0.8 ** np.arange(60)) @ np.linalg.qr(draw.normal(size=(60, 60)))[0]).astype(np.float32)
    expected = np.linalg.svd(rows)[2][:5]
    assert np.allclose(np.abs(np.sum(strongest_axes(rows, 5).T * expected, axis=1)), 1, atol=1e-3)
    assert strongest_axes(rows[:0], 5).shape == (60, 5)
