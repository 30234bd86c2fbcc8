"""Next-bar direction model trained on the feature table with Spark ML.

Training rows are bars with every feature and a label; the split is by time
(the latest fraction of the week is held out), so the model is scored on bars
later than any it saw. Scaling and logistic regression are distributed ML
estimators; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERIES = ["exchange", "pair", "interval_min"]
FEATURES = ["ret_1", "ma_gap", "bb_pos", "atr_rel", "rsi_14"]


def model_inputs(features: DataFrame) -> DataFrame:
    """Scale-free features: return, distance to the mean, band position, relative range, RSI."""
    close = F.col("close").cast("double")
    width = F.col("bb_upper") - F.col("bb_lower")
    return features.select(
        "exchange", "pair", "interval_min", "ts", "label", "ret_1",
        (F.try_divide(close, F.col("ma_20")) - F.lit(1.0)).alias("ma_gap"),
        F.when(width > 0, (close - F.col("bb_lower")) / width).alias("bb_pos"),
        F.try_divide(F.col("atr_14"), close).alias("atr_rel"), "rsi_14")


def next_return_classifier(features: DataFrame, holdout: float = 0.2, max_iter: int = 50) -> DataFrame:
    """Fit on the earlier bars, score the held-out later bars.

    Returns exchange, pair, interval_min, ts, label, prediction and
    probability_up for every held-out bar with complete features. The last
    earlier bar of each series is left out, as its label is a held-out bar's return.
    """
    rows = model_inputs(features).dropna(subset=[*FEATURES, "label"])
    bounds = rows.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi"))
    cut = bounds.select((F.col("hi") - (F.col("hi") - F.col("lo")) * F.lit(holdout)).alias("cut"))
    tagged = rows.crossJoin(F.broadcast(cut)).withColumn("is_test", F.unix_micros("ts") > F.col("cut"))
    earlier = tagged.where(~F.col("is_test"))
    train = earlier.join(earlier.groupBy(*SERIES).agg(F.max("ts").alias("ts")), [*SERIES, "ts"], "left_anti")
    test = tagged.where(F.col("is_test"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.01),
    ])
    model = pipeline.fit(train.withColumn("label", F.col("label").cast("double")))
    scored = model.transform(test.withColumn("label", F.col("label").cast("double")))
    return scored.select("exchange", "pair", "interval_min", "ts", F.col("label").cast("int").alias("label"),
                         F.col("prediction").cast("int").alias("prediction"),
                         vector_to_array("probability")[1].alias("probability_up"))


def classifier_accuracy(scored: DataFrame) -> DataFrame:
    """Held-out accuracy and the share of the majority class, for judging the model."""
    return scored.agg(F.count(F.lit(1)).alias("n_test"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
                      F.greatest(F.avg("label"), F.lit(1.0) - F.avg("label")).alias("majority_share"))
