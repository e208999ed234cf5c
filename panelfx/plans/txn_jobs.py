"""Transaction jobs over ``card_txns``: cleaning, profiling and the
risk-score checks. Each returns one result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.operators import transactions as X
from panelfx.operators.drivers import explained_shares
from panelfx.operators.velocity import velocity_features
from panelfx.session import work_dir
from panelfx.sources.tables import read_card_txns, table_path


def load_txns(spark: SparkSession, folder: str) -> DataFrame:
    return read_card_txns(spark, table_path(folder, "card_txns"))


def load_clean(spark: SparkSession, folder: str) -> DataFrame:
    return X.dedup_by_id(load_txns(spark, folder))


def stored_clean(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Clean transactions written to the work folder, for jobs that read them
    several times."""
    path = f"{work_dir(spark, name)}/clean"
    load_clean(spark, folder).write.parquet(path)
    return spark.read.parquet(path)


def txn_dedup_by_id(spark: SparkSession, folder: str) -> DataFrame:
    return load_clean(spark, folder)


def txn_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return X.quality_report(load_txns(spark, folder))


def txn_train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """The split, persisted so every model reads the same assignment."""
    split = X.train_test_split(load_clean(spark, folder))
    out = work_dir(spark, "txn_train_test_split")
    split.write.mode("overwrite").parquet(f"{out}/split")
    return spark.read.parquet(f"{out}/split")


def clean_with_split(spark: SparkSession, folder: str) -> DataFrame:
    return X.with_split(load_clean(spark, folder))


def txn_impute_missing(spark: SparkSession, folder: str) -> DataFrame:
    df = clean_with_split(spark, folder)
    stats = X.imputation_stats(df.where(F.col("split") == "train"))
    return X.impute_missing(df, stats)


def txn_encode_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    return X.encode_categoricals(stored_clean(spark, folder, "txn_encode_categoricals"))


def txn_scale_numeric(spark: SparkSession, folder: str) -> DataFrame:
    df = clean_with_split(spark, folder)
    return X.scale_numeric(df, X.scaler_stats(df.where(F.col("split") == "train")))


def txn_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    return X.summary_stats(load_clean(spark, folder))


def txn_amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return X.histograms(load_clean(spark, folder))


def fraud_rate_breakdowns(spark: SparkSession, folder: str) -> DataFrame:
    return X.fraud_rate_breakdowns(load_clean(spark, folder))


def txn_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return X.correlation_matrix(load_clean(spark, folder))


def fraud_rate_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return X.fraud_rate_by_customer(load_clean(spark, folder))


def weekly_fraud_loss_trend(spark: SparkSession, folder: str) -> DataFrame:
    return X.weekly_trend(load_clean(spark, folder))


def risk_score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return X.risk_calibration(load_clean(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_amount_quantiles(load_clean(spark, folder))


def approx_distinct_customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return X.approx_distinct_customers(load_clean(spark, folder))


def fraud_classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return X.risk_score_metrics(load_clean(spark, folder))


def fraud_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return X.risk_score_auc(load_clean(spark, folder))


def customer_velocity_features(spark: SparkSession, folder: str) -> DataFrame:
    return velocity_features(stored_clean(spark, folder, "customer_velocity_features"))


def amount_and_fraud_drivers(spark: SparkSession, folder: str) -> DataFrame:
    return explained_shares(load_clean(spark, folder))
