"""Clustering of tickers by drift, volatility and price level."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closebook.functions.prices import clip_return
from closebook.operators.daily import daily_returns, read_daily_closes
from closebook.operators.series import MIN_PROFILE_RETURNS
from closebook.session import materialize, run_concurrently

BEHAVIOUR_FEATURES = ("mean_return", "return_sd", "log_close")


def ticker_traits(closes: DataFrame) -> DataFrame:
    """Compute `BEHAVIOUR_FEATURES` for tickers with at least `MIN_PROFILE_RETURNS` returns."""
    clipped_return = clip_return(F.col("daily_return"))
    returns_by_ticker = daily_returns(closes).groupBy("ticker")
    features = returns_by_ticker.agg(
        F.avg(clipped_return).alias("mean_return"),
        F.stddev_samp(clipped_return).alias("return_sd"),
        F.expr("ln(max_by(cents, report_date) / 100) AS log_close"),
        F.count("*").alias("returns"),
    )
    return features.filter(F.col("returns") >= MIN_PROFILE_RETURNS).drop("returns")


def cluster_ticker_features(
    features: DataFrame, num_clusters: int = 5, num_runs: int = 8
) -> DataFrame:
    """Add `cluster_no` by running k-means on the standardised features.

    A single run can hit a poor local optimum, so seeds run concurrently and the lowest cost is kept.
    """
    features = materialize(features)
    if features.isEmpty():
        return features.withColumn("cluster_no", F.lit(0).cast("long"))
    vectors = VectorAssembler(
        inputCols=list(BEHAVIOUR_FEATURES), outputCol="traits"
    ).transform(features)
    scaler = StandardScaler(inputCol="traits", outputCol="features", withMean=True)
    vectors = scaler.fit(vectors).transform(vectors)

    estimators = (
        KMeans(k=num_clusters, seed=seed, tol=0.01) for seed in range(num_runs)
    )
    models = run_concurrently(
        features.sparkSession, *(partial(kmeans.fit, vectors) for kmeans in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).selectExpr(
        *features.columns, "bigint(prediction) AS cluster_no"
    )


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster tickers into five groups with similar behaviour, for peer comparison.

    Returns `BEHAVIOUR_FEATURES` and `cluster_no` for each ticker with at least 100 returns. Cluster
    numbers are arbitrary.
    """
    return cluster_ticker_features(ticker_traits(read_daily_closes(spark, data_dir)))
