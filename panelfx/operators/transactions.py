"""Transaction preparation and profiling.

Clean transactions hold one row per ``txn_id`` (the earliest landed copy),
with the four text columns trimmed and lower-cased. Every later step reads
them. Aggregations are written so that partial (map-side) aggregation runs
before any shuffle; that is what keeps the one very hot ``customer_id`` from
landing all its rows in a single reduce task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfx.functions.frames import one_row
from panelfx.functions.hashing import unit_interval
from panelfx.functions.products import number_columns, sum_over_rows
from panelfx.functions.stats import auc_from_scores, exact_quantiles_multi
from panelfx.sources.tables import TXN_COLUMNS

TEXT_COLUMNS = ["merchant_type", "channel", "region", "income_band"]
CATEGORICAL_DIMS = ["merchant_type", "channel", "region", "income_band"]
FLAG_COLUMNS = ["is_foreign", "card_present", "high_risk_merchant", "is_night", "is_weekend"]
SCALED_COLUMNS = ["age", "tenure", "past_txn_count", "amount", "risk_score"]
SUMMARY_COLUMNS = ["age", "tenure", "past_txn_count", "amount", "hour", "risk_score", "loss_amount"]
HISTOGRAM_COLUMNS = ["amount", "age", "risk_score"]
BREAKDOWN_DIMS = ["merchant_type", "channel", "region", "income_band", "hour", "day_of_week",
                  "is_foreign", "card_present", "high_risk_merchant", "is_night", "is_weekend"]
CORRELATION_COLUMNS = ["age", "tenure", "past_txn_count", "amount", "hour", "day_of_week", "is_foreign",
                       "card_present", "high_risk_merchant", "is_night", "is_weekend", "risk_score", "fraud"]
SPLIT_SEED = 42
TEST_SHARE = 0.2
WHITE_SPACE = " \t\n\x0b\f\r"


def _trimmed_lower(c: str) -> Column:
    return F.lower(F.trim(F.col(c), F.lit(WHITE_SPACE)))


def canonical_text(c: str) -> Column:
    """Trimmed of surrounding white space and lower-cased; empty becomes NULL."""
    t = _trimmed_lower(c)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def clean_columns(df: DataFrame) -> DataFrame:
    """Canonical text in the four categorical columns; others unchanged."""
    return df.select(*[canonical_text(c).alias(c) if c in TEXT_COLUMNS else F.col(c) for c in df.columns])


def dedup_by_id(txns: DataFrame) -> DataFrame:
    """One cleaned row per txn_id: the copy with the earliest ingested_at.

    Copies equal in (txn_id, ingested_at) are identical, so any of them is
    the answer. One exchange by txn_id and one sort per partition; a
    struct-valued min would need a sort on both sides of the shuffle.
    """
    first = F.row_number().over(Window.partitionBy("txn_id").orderBy("ingested_at"))
    return clean_columns(txns.withColumn("__rank", first).where(F.col("__rank") == 1).select(*TXN_COLUMNS))


def quality_report(txns: DataFrame) -> DataFrame:
    """Counts of copies, redeliveries, late rows, odd amounts, non-canonical
    text and NULLs, one (check_name, value) row per check."""
    late = F.col("ingested_at") > F.col("ts") + F.expr("INTERVAL 1 HOUR")
    not_canon = F.lit(False)
    for c in TEXT_COLUMNS:
        not_canon = not_canon | F.coalesce(F.col(c) != _trimmed_lower(c), F.lit(False))
    raw = txns.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.count_if(F.col("amount") < 0).alias("negative_amount"),
        F.count_if(F.col("amount") == 0).alias("zero_amount"),
        F.count_if(not_canon).alias("text_not_canonical"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in TXN_COLUMNS])
    # Hash by txn_id once: the distinct-row and the per-id aggregates both
    # reuse that partitioning, so the landed rows are shuffled a single time.
    per_id = (txns.repartition("txn_id").groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
              .groupBy("txn_id").agg(F.count(F.lit(1)).alias("versions")))
    ids = per_id.agg(
        F.sum("versions").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_txn_id"),
        F.count_if(F.col("versions") >= 2).alias("redelivered_txn_id"))
    wide = one_row(raw, ids)
    names = ["rows", "distinct_rows", "distinct_txn_id", "redelivered_txn_id", "late_rows",
             "negative_amount", "zero_amount", "text_not_canonical"] + [f"null_{c}" for c in TXN_COLUMNS]
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("value"))
        for n in names])).alias("r")).select("r.*")


def split_expr(seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> Column:
    """'test' when the seeded hash of txn_id falls below the test share."""
    u = unit_interval(F.concat(F.lit(f"{seed}:"), F.col("txn_id").cast("string")))
    return F.when(u < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(clean: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """A split that depends on txn_id and the seed only."""
    return clean.select("txn_id", split_expr(seed, test_share).alias("split"))


def with_split(clean: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return clean.withColumn("split", split_expr(seed))


def mode_of(df: DataFrame, col: str) -> str | None:
    """Most frequent non-NULL value; ties go to the smallest value."""
    r = (df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n"))
         .orderBy(F.desc("n"), F.asc(col)).limit(1).collect())
    return r[0][col] if r else None


def imputation_stats(train: DataFrame) -> dict:
    """Mode of income_band and exact medians of tenure and risk_score."""
    med = exact_quantiles_multi(train, {"tenure": [0.5], "risk_score": [0.5]})
    return {"income_band": mode_of(train, "income_band"),
            "tenure": med["tenure"][1][0], "risk_score": med["risk_score"][1][0]}


def impute_missing(clean_split: DataFrame, stats: dict) -> DataFrame:
    def fill(c: str, cast: str | None = None) -> list[Column]:
        v = F.col(c) if cast is None else F.col(c).cast(cast)
        lit = F.lit(stats[c]) if cast is None else F.lit(stats[c]).cast(cast)
        return [F.coalesce(v, lit).alias(c), F.col(c).isNull().alias(f"{c}_imputed")]
    return clean_split.select("txn_id", *fill("income_band"), *fill("tenure", "double"),
                              *fill("risk_score", "double"))


def _levels(clean: DataFrame, dims: list[str], *keep: str) -> DataFrame:
    """(``keep``, dimension, level): a row for each row and categorical column."""
    return clean.select(*keep, F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("level")) for d in dims])).alias("e")).select(*keep, "e.*")


def categorical_vocab(clean: DataFrame, dims: list[str] | None = None) -> dict[str, list[str]]:
    """Sorted distinct non-NULL values per categorical column, each of which is
    an input of the models."""
    vocab = {d: [] for d in dims or CATEGORICAL_DIMS}
    for r in _levels(clean, [*vocab]).where("level IS NOT NULL").distinct().collect():
        vocab[r["dimension"]].append(r["level"])
    return {d: sorted(levels) for d, levels in vocab.items()}


def encode_categoricals(clean: DataFrame, dims: list[str] | None = None) -> DataFrame:
    """0-based position of each value in the column's sorted vocabulary, and the
    vocabulary's size. The vocabulary is a table that is joined, of any size."""
    levels = _levels(clean, dims or CATEGORICAL_DIMS, "txn_id")
    place = Window.partitionBy("dimension").orderBy("level")
    vocab = levels.where("level IS NOT NULL").select("dimension", "level").distinct().withColumn("level_index", F.row_number().over(place) - 1)
    # One row for each column.
    sizes = vocab.groupBy("dimension").agg(F.count("*").cast("int").alias("n_levels"))
    coded = levels.join(vocab, ["dimension", "level"], "left").join(F.broadcast(sizes), "dimension", "left")
    return coded.select("txn_id", "dimension", "level", "level_index", F.coalesce("n_levels", F.lit(0)).alias("n_levels"))


def scaler_stats(train: DataFrame, cols: list[str] | None = None) -> dict[str, tuple[float, float]]:
    """Mean and population std (0 replaced by 1) over non-NULL training values."""
    cols = cols or SCALED_COLUMNS
    r = train.agg(*[x for c in cols for x in (F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"))]).first()
    out = {}
    for c in cols:
        m, s = r[f"m_{c}"], r[f"s_{c}"]
        out[c] = (0.0 if m is None else float(m), 1.0 if (s is None or s == 0) else float(s))
    return out


def scale_numeric(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    return df.select("txn_id", *[((F.col(c) - F.lit(m)) / F.lit(s)).alias(f"{c}_z")
                                 for c, (m, s) in stats.items()])


def summary_stats(clean: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """count, NULLs, mean, sample std, extremes and exact quartiles per column."""
    cols = cols or SUMMARY_COLUMNS
    spark = clean.sparkSession
    base = clean.agg(F.count(F.lit(1)).alias("total"), *[x for c in cols for x in (
        F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"mean_{c}"), F.stddev_samp(c).alias(f"std_{c}"),
        F.min(c).cast("double").alias(f"min_{c}"), F.max(c).cast("double").alias(f"max_{c}"))]).first()
    quartiles = exact_quantiles_multi(clean, {c: [0.25, 0.5, 0.75] for c in cols})
    rows = []
    for c in cols:
        n = int(base[f"n_{c}"])
        q1, med, q3 = quartiles[c][1]
        rows.append((c, n, int(base["total"]) - n,
                     base[f"mean_{c}"] if n else None,
                     base[f"std_{c}"] if n >= 2 else None,
                     base[f"min_{c}"] if n else None, q1, med, q3,
                     base[f"max_{c}"] if n else None))
    schema = ("column_name string, n bigint, n_null bigint, mean double, std double, min double, "
              "q1 double, median double, q3 double, max double")
    return spark.createDataFrame(rows, schema)


def histograms(clean: DataFrame, cols: list[str] | None = None, bins: int = 10) -> DataFrame:
    """Equal-width bins between each column's min and max; the max falls in
    the last bin; every bin is listed, empty ones with n = 0."""
    cols = cols or HISTOGRAM_COLUMNS
    spark = clean.sparkSession
    ext = clean.agg(*[x for c in cols for x in (F.min(c).cast("double").alias(f"a_{c}"),
                                                F.max(c).cast("double").alias(f"b_{c}"))]).first()
    grid, parts = [], []
    for c in cols:
        a, b = ext[f"a_{c}"], ext[f"b_{c}"]
        if a is None:
            continue
        w = (b - a) / bins
        for k in range(1, bins + 1):
            lo, hi = (a, a) if a == b else (a + (k - 1) * w, a + k * w)
            grid.append((c, k, float(lo), float(hi)))
        v = F.col(c).cast("double")
        if a == b:
            bin_expr = F.lit(1)
        else:
            raw = F.least(F.greatest(F.floor((v - F.lit(a)) / F.lit(w)).cast("int") + 1, F.lit(1)), F.lit(bins))
            lo_of = F.lit(a) + (raw - 1) * F.lit(w)
            hi_of = F.lit(a) + raw * F.lit(w)
            # Align with the stated bounds lo <= v < hi where float rounding disagrees.
            bin_expr = (F.when((v < lo_of) & (raw > 1), raw - 1)
                        .when((v >= hi_of) & (raw < bins), raw + 1).otherwise(raw))
        parts.append(F.when(v.isNotNull(), F.struct(F.lit(c).alias("column_name"), bin_expr.alias("bin"))))
    if not grid:
        return spark.createDataFrame([], "column_name string, bin int, lo double, hi double, n bigint")
    binned = (clean.select(F.explode(F.array(*parts)).alias("e")).where(F.col("e").isNotNull())
              .select("e.*").groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n")))
    g = spark.createDataFrame(grid, "column_name string, bin int, lo double, hi double")
    # The grid has bins * columns rows, a size fixed by the request: broadcast it.
    return (F.broadcast(g).join(binned, ["column_name", "bin"], "left")
            .select("column_name", "bin", "lo", "hi", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def fraud_rate_breakdowns(clean: DataFrame, dims: list[str] | None = None) -> DataFrame:
    dims = dims or BREAKDOWN_DIMS
    e = clean.select("fraud", F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("level")) for d in dims])).alias("e"))
    g = (e.where(F.col("e.level").isNotNull())
         .groupBy(F.col("e.dimension").alias("dimension"), F.col("e.level").alias("level"))
         .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("fraud") == 1).alias("n_fraud")))
    return g.select("dimension", "level", "n", "n_fraud", (F.col("n_fraud") / F.col("n")).alias("rate"))


def correlation_matrix(clean: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pairwise-complete Pearson r for every pair (a before b): each task adds up
    small matrices of products of its rows."""
    cols = cols or CORRELATION_COLUMNS
    rows = clean.select(*(F.col(c).cast("double").alias(c) for c in cols)).persist(StorageLevel.MEMORY_AND_DISK)
    # Values are taken from a middle point, so that sums of squares keep their digits.
    middle = np.array([v or 0.0 for v in rows.agg(*(F.avg(c) for c in cols)).first()])
    k = len(cols)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        x = number_columns(batch, cols) - middle
        there = (~np.isnan(x)).astype(float)
        x = np.nan_to_num(x, nan=0.0)
        return np.stack([there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x])

    n, total, square, both = sum_over_rows(rows, products, 4 * k * k).reshape(4, k, k)
    rows.unpersist()
    mean = total / np.maximum(n, 1)
    spread = square / np.maximum(n, 1) - mean * mean
    varies = spread > 1e-13 * (square / np.maximum(n, 1) + middle[:, None] ** 2)
    found = []
    for i in range(k):
        for j in range(i + 1, k):
            r = None
            if n[i, j] >= 2 and varies[i, j] and varies[j, i]:
                r = float(np.clip((both[i, j] / n[i, j] - mean[i, j] * mean[j, i]) / np.sqrt(spread[i, j] * spread[j, i]), -1, 1))
            found.append((cols[i], cols[j], int(n[i, j]), r))
    return clean.sparkSession.createDataFrame(found, "a string, b string, n bigint, r double")


def fraud_rate_by_customer(clean: DataFrame) -> DataFrame:
    """Per customer totals. The hot customer is reduced map-side first."""
    g = clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_txns"),
        F.count_if(F.col("fraud") == 1).alias("n_fraud"),
        F.sum("amount").alias("total_amount"),
        F.sum("loss_amount").alias("total_loss"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    return g.select("customer_id", "n_txns", "n_fraud", (F.col("n_fraud") / F.col("n_txns")).alias("fraud_rate"),
                    "total_amount", "total_loss", "first_ts", "last_ts")


def weekly_trend(clean: DataFrame) -> DataFrame:
    g = clean.groupBy("week").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("fraud") == 1).alias("n_fraud"),
        F.sum("amount").alias("total_amount"), F.sum("loss_amount").alias("total_loss"))
    return g.select("week", "n", "n_fraud", (F.col("n_fraud") / F.col("n")).alias("rate"),
                    "total_amount", "total_loss")


def risk_calibration(clean: DataFrame, bands: int = 10) -> DataFrame:
    s = F.col("risk_score")
    band = F.least(F.floor(s * bands).cast("int"), F.lit(bands - 1))
    g = (clean.where(s.isNotNull()).withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("fraud") == 1).alias("n_fraud"),
        F.avg("risk_score").alias("mean_score")))
    return g.select("band", (F.col("band") / F.lit(float(bands))).alias("lo"),
                    ((F.col("band") + 1) / F.lit(float(bands))).alias("hi"), "n", "n_fraud",
                    (F.col("n_fraud") / F.col("n")).alias("rate"), "mean_score")


def approx_amount_quantiles(clean: DataFrame, probs: tuple[float, ...] = (0.5, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Sketch percentiles per merchant type; rank error at most n / accuracy."""
    g = (clean.where(F.col("merchant_type").isNotNull() & F.col("amount").isNotNull())
         .groupBy("merchant_type")
         .agg(F.percentile_approx("amount", list(probs), accuracy).alias("v"), F.count(F.lit(1)).alias("n")))
    return g.select("merchant_type", F.explode(F.arrays_zip(
        F.array(*[F.lit(float(p)) for p in probs]).alias("q"), F.col("v").alias("value"))).alias("e"), "n"
    ).select("merchant_type", F.col("e.q").alias("q"), F.col("e.value").alias("value"), "n")


def approx_distinct_customers(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per region (relative std ``rsd``)."""
    return (clean.where(F.col("region").isNotNull()).groupBy("region")
            .agg(F.count(F.lit(1)).alias("n_txns"),
                 F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))


def confusion_metrics(df: DataFrame, flag: Column, label: str = "fraud") -> DataFrame:
    """tp, fp, fn, tn and derived ratios; a zero denominator gives NULL."""
    y = F.col(label) == 1
    g = df.agg(F.count_if(flag & y).alias("tp"), F.count_if(flag & ~y).alias("fp"),
               F.count_if(~flag & y).alias("fn"), F.count_if(~flag & ~y).alias("tn"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    prec = F.try_divide(tp, tp + fp)
    rec = F.try_divide(tp, tp + fn)
    return g.select("tp", "fp", "fn", "tn",
                    F.try_divide(tp + tn, tp + fp + fn + tn).alias("accuracy"),
                    prec.alias("precision"), rec.alias("recall"),
                    F.try_divide(2 * prec * rec, prec + rec).alias("f1"))


def risk_score_metrics(clean: DataFrame, threshold: float = 0.5) -> DataFrame:
    scored = clean.where(F.col("risk_score").isNotNull())
    return confusion_metrics(scored, F.col("risk_score") >= F.lit(threshold))


def risk_score_auc(clean: DataFrame) -> DataFrame:
    return auc_from_scores(clean.where(F.col("risk_score").isNotNull()), "risk_score", "fraud")
