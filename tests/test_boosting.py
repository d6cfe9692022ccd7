import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from bookprep.operators.boosting import BoostedTrees


def test_trees_learn_from_numbers_and_categories_and_can_be_saved(spark, tmp_path):
    rows = spark.range(20_000).select(
        (F.col("id") % 100).cast("double").alias("n"), F.concat(F.lit("c"), F.col("id") % 7).alias("c"), (F.col("id") % 11 == 0).alias("held")
    ).withColumn("y", ((F.col("n") >= 40) & ~F.col("c").isin("c2", "c5")).cast("double"))
    trees = BoostedTrees(["n"], ["c"], "y", "held", max_iter=20, max_depth=3, max_bins=64, subsampling=0.6, tolerance=0.001, smoothing=20.0, seed=1)
    path = str(tmp_path / "model")
    PipelineModel([trees.fit(rows)]).save(path)
    scored = PipelineModel.load(path).transform(rows)
    assert scored.where((F.col("probability") > 0.5) != (F.col("y") > 0.5)).count() == 0
    unknown = PipelineModel.load(path).transform(rows.limit(5).withColumn("c", F.lit("new"))).toPandas()
    assert np.isfinite(unknown.probability).all()
