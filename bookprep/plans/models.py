"""Machine learning on the merged bookings with Spark MLlib: a cancellation classifier measured
on the feed's current bookings, feed scoring, and k-means booking segments."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookprep.functions.codes import CANCELED
from bookprep.functions.numbers import finite_or_null
from bookprep.operators import bookings as recipe
from bookprep.operators.boosting import BoostedTrees
from bookprep.plans.feed import current_typed
from bookprep.plans.merge import SOURCE, merged_with_source
from bookprep.session import ensure_checkpoint_dir, job_dir
from bookprep.sources import feed as fd

NUMERIC_FEATURES = (
    "lead_time",
    "arrival_year",
    "arrival_month",
    "arrival_date_week_number",
    "arrival_date_day_of_month",
    "stays_in_weekend_nights",
    "stays_in_week_nights",
    "avg_price_per_room",
)
CATEGORICAL_FEATURES = ("market_segment_type", "hotel", "country")
LABEL = "label"
VALIDATION = "validation"


def _features(df: DataFrame) -> DataFrame:
    """Model inputs: numeric columns with NULL, NaN and infinities as -1, categories as text
    (NULL as its own value), and the label as a double."""
    cols = {c: F.coalesce(finite_or_null(F.col(c)), F.lit(-1.0)) for c in NUMERIC_FEATURES}
    cols.update({c: F.coalesce(F.col(c), F.lit("<none>")) for c in CATEGORICAL_FEATURES})
    cols[LABEL] = F.col("is_canceled").cast("double")
    return df.withColumns(cols)


def cancellation_pipeline(seed: int = 7, max_iter: int = 40, max_depth: int = 5, subsampling: float = 0.6) -> Pipeline:
    """Replace each category by its share of cancellations and fit gradient boosted trees. Any number
    of categories is one numeric column; values not seen in training get the overall share. Each tree
    sees a random ``subsampling`` share of the training rows. Boosting ends when rows marked
    ``validation`` no longer gain, after ``max_iter`` trees at most."""
    trees = BoostedTrees(
        list(NUMERIC_FEATURES), list(CATEGORICAL_FEATURES), LABEL, VALIDATION, max_iter=max_iter, max_depth=max_depth,
        max_bins=64, subsampling=subsampling, tolerance=0.001, smoothing=20.0, seed=seed,
    )
    return Pipeline(stages=[trees])


def feed_bookings(spark: SparkSession, folder: str, lineage: bool = False) -> DataFrame:
    """Current feed bookings in the merged layout, cleaned without deduplication, labelled
    ``is_canceled`` (hotel status other than 0, NULL included; reservation status exactly
    'Canceled'), with a ``source`` column."""
    res = recipe.derive_reservation_layout(current_typed(spark, folder, fd.RESERVATION_LAYOUT, lineage=lineage))
    hotel = recipe.recode_hotel_bookings(current_typed(spark, folder, fd.HOTEL_LAYOUT, lineage=lineage))
    hotel = hotel.withColumn("booking_id", F.lit(None).cast("string"))
    extra = list(fd.KEYS) if lineage else []
    tagged = []
    for df, name in ((res, recipe.RESERVATIONS_SOURCE), (hotel, recipe.HOTEL_SOURCE)):
        cols = [F.col(c).cast(f.dataType).alias(c) for c, f in zip(recipe.UNIFIED_SCHEMA.fieldNames(), recipe.UNIFIED_SCHEMA.fields)]
        tagged.append(df.select(*extra, F.lit(name).alias(SOURCE), *cols))
    stacked = tagged[0].unionByName(tagged[1])
    flagged = stacked.withColumn("is_canceled", F.col("booking_status").eqNullSafe(F.lit(CANCELED)))
    return flagged.withColumnRenamed("booking_id", "id").drop("booking_status")


def area_under_roc(scored: DataFrame) -> float:
    """Exact area under the ROC curve of ``probability`` against ``label`` (no binning; tied
    scores share one threshold, which counts ties as one half)."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=LABEL, metricName="areaUnderROC", numBins=0
    )
    return evaluator.evaluate(scored)


def train_cancellation_model(merged: DataFrame, model_path: str | None = None) -> PipelineModel:
    """Fit the cancellation pipeline on merged bookings and save it when ``model_path`` is given.
    The features are persisted (memory, spilling to disk) for the fit's several passes."""
    features = _features(merged).select(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES, LABEL)
    in_validation = F.pmod(F.xxhash64(*NUMERIC_FEATURES, *CATEGORICAL_FEATURES), F.lit(10)) == 0
    features = features.withColumn(VALIDATION, in_validation).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = cancellation_pipeline().fit(features)
    finally:
        features.unpersist()
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def cancellation_model_eval(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Train on the merged extract tables, score the feed's current bookings (never used in
    training) and report train and test sizes and the test AUC. The model is saved in
    ``model_dir``, by default a folder that each run over the same tables replaces."""
    model_dir = model_dir or job_dir(spark, "cancellation_model", folder)
    columns = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    train = merged_with_source(spark, folder).select(*columns, "is_canceled").persist(StorageLevel.MEMORY_AND_DISK)
    test = _features(feed_bookings(spark, folder)).select(*columns, LABEL).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = train_cancellation_model(train, model_dir)
        row = (train.count(), test.count(), float(area_under_roc(model.transform(test))))
    finally:
        train.unpersist()
        test.unpersist()
    return spark.createDataFrame([row], "train_rows bigint, test_rows bigint, auc double")


def score_feed_bookings(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Every current feed booking with all its columns and its ``cancel_probability``. The model is the one
    saved in ``model_dir`` if given, else one trained now on the merged bookings."""
    model = PipelineModel.load(model_dir) if model_dir else train_cancellation_model(merged_with_source(spark, folder))
    bookings = feed_bookings(spark, folder, lineage=True)
    # The model fills missing values in, so the bookings' own columns go around it.
    scored = model.transform(_features(bookings.withColumn("booking", F.struct(*bookings.columns))))
    return scored.select("booking.*", F.col("probability").alias("cancel_probability"))


def cancellation_scores(spark: SparkSession, folder: str, model_dir: str | None = None) -> DataFrame:
    """Probability of cancellation for every current feed booking, with its file, receipt time,
    line number, source and booking id (reservations only)."""
    scored = score_feed_bookings(spark, folder, model_dir)
    return scored.select(*fd.KEYS, SOURCE, "id", "is_canceled", "cancel_probability")


def booking_kmeans_segments(spark: SparkSession, folder: str, k: int = 5, seed: int = 11) -> DataFrame:
    """Behavioural groups of merged bookings by k-means over log-scaled lead time, stay length
    and room price (standardised); one row per cluster with its size, centre in original units
    and cancellation rate. Bookings without a usable lead time, stay or price form the row whose
    segment is NULL, so the rows add up to all bookings.
    The input is persisted for the iterations and released once the summary (k rows) is
    checkpointed."""
    merged = merged_with_source(spark, folder)
    nights = F.col("stays_in_weekend_nights") + F.col("stays_in_week_nights")
    price = finite_or_null(F.col("avg_price_per_room"))
    bookings = merged.select(
        SOURCE, "is_canceled", F.col("lead_time").alias("lead"), nights.alias("nights"), price.alias("price")
    )
    usable = F.coalesce((F.col("lead") >= 0) & (F.col("nights") >= 0) & (F.col("price") >= 0), F.lit(False))
    rows = bookings.where(usable)
    logged = rows.withColumns(
        {
            "x_lead": F.log1p("lead"),
            "x_nights": F.log1p("nights"),
            "x_price": F.log1p("price"),
        }
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["x_lead", "x_nights", "x_price"], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=30),
        ]
    )
    logged = logged.persist(StorageLevel.MEMORY_AND_DISK)
    clustered = pipeline.fit(logged).transform(logged)
    unplaced = bookings.where(~usable).withColumn("segment", F.lit(None).cast("int"))
    summary = clustered.select("segment", *bookings.columns).unionByName(unplaced).groupBy("segment").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.avg("lead").alias("avg_lead_time"),
        F.avg("nights").alias("avg_nights"),
        F.avg("price").alias("avg_price"),
        F.avg(F.col("is_canceled").cast("double")).alias("cancel_rate"),
        F.count_if(F.col(SOURCE) == recipe.HOTEL_SOURCE).alias("hotel_bookings"),
    )
    ensure_checkpoint_dir(spark)
    summary = summary.checkpoint()
    logged.unpersist()
    return summary
