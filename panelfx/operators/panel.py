"""Panel validation, treatment masks and reshaping.

The panel is kept long (one row per unit and period). Every per-unit step is
keyed by ``unit_id``, so the raw cells are hash-partitioned by unit once and
the de-duplication, the per-key window and the per-unit aggregate all reuse
that partitioning: one shuffle of the raw panel for the whole validation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelfx.functions.frames import one_row, spread
from panelfx.sources.tables import PANEL_COLUMNS, UNIT_ATTRIBUTES

FIRST_PERIOD = 1
LAST_PERIOD = 24


def distinct_cells(cells: DataFrame) -> DataFrame:
    """Distinct panel rows with their number of landed copies.

    Partitioned by unit so later per-unit steps need no further exchange. The
    number of partitions follows the number of cells, so a task's memory doesn't
    grow with the panel.
    """
    dealt = spread(cells, "unit_id")
    return ((cells.repartition("unit_id") if dealt is cells else dealt)
            .groupBy(*PANEL_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies")))


def _one_value(c: str) -> Column:
    """True when a column takes a single value over a group, NULL counting as
    a value: either all NULL, or no NULL and min equal to max."""
    nn = F.count(F.col(c))
    return (nn == 0) | ((nn == F.count(F.lit(1))) & (F.min(c) == F.max(c)))


def validation_report(cells: DataFrame, first_period: int = FIRST_PERIOD,
                      last_period: int = LAST_PERIOD, distinct: DataFrame | None = None) -> DataFrame:
    """Per unit: row counts, period coverage, conflicting keys, NULL outcomes,
    attribute consistency, treatment-flag mismatch and overall validity.

    A unit is valid when its distinct periods are exactly first..last, every
    period has a single distinct row, no outcome is NULL and every unit
    attribute takes one value. ``flag_mismatch`` is reported but does not
    affect validity: treatment is read from ``treat_time`` alone.
    """
    dr = distinct if distinct is not None else distinct_cells(cells)
    per_key = Window.partitionBy("unit_id", "time")
    dr = (dr.withColumn("versions", F.count(F.lit(1)).over(per_key))
            .withColumn("key_rank", F.row_number().over(per_key.orderBy("copies"))))
    n_periods_expected = last_period - first_period + 1
    attrs_ok = _one_value(UNIT_ATTRIBUTES[0])
    for c in UNIT_ATTRIBUTES[1:]:
        attrs_ok = attrs_ok & _one_value(c)
    mismatch = (((F.col("ever_treated") == 1) & F.col("treat_time").isNull())
                | ((F.col("ever_treated") == 0) & F.col("treat_time").isNotNull()))
    report = dr.groupBy("unit_id").agg(
        F.sum("copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count_if(F.col("key_rank") == 1).alias("n_periods"),
        F.min("time").alias("min_time"),
        F.max("time").alias("max_time"),
        F.count_if((F.col("key_rank") == 1) & (F.col("versions") >= 2)).alias("conflicting_keys"),
        F.count_if(F.col("outcome").isNull()).alias("null_outcomes"),
        attrs_ok.alias("attributes_ok"),
        F.coalesce(F.bool_or(mismatch), F.lit(False)).alias("flag_mismatch"),
    )
    periods_ok = ((F.col("n_periods") == n_periods_expected)
                  & (F.col("min_time") == first_period) & (F.col("max_time") == last_period))
    return report.select(
        "unit_id", "n_rows", "n_distinct_rows", "n_periods",
        periods_ok.alias("periods_ok"),
        "conflicting_keys", "null_outcomes", "attributes_ok", "flag_mismatch",
        (periods_ok & (F.col("conflicting_keys") == 0) & (F.col("null_outcomes") == 0)
         & F.col("attributes_ok")).alias("valid"),
        "min_time", "max_time",
    )


def balance_check(cells: DataFrame, first_period: int = FIRST_PERIOD,
                  last_period: int = LAST_PERIOD) -> DataFrame:
    """Per unit: distinct periods, first and last period, and whether the
    periods are exactly first..last. Repeated rows or keys do not count twice."""
    per_unit = (cells.select("unit_id", "time")
                .groupBy("unit_id")
                .agg(F.count_distinct("time").alias("n_periods"),
                     F.min("time").alias("min_time"),
                     F.max("time").alias("max_time")))
    ok = ((F.col("n_periods") == last_period - first_period + 1)
          & (F.col("min_time") == first_period) & (F.col("max_time") == last_period))
    return per_unit.select("unit_id", "n_periods", "min_time", "max_time", ok.alias("ok"))


def split_valid(cells: DataFrame, first_period: int = FIRST_PERIOD,
                last_period: int = LAST_PERIOD) -> tuple[DataFrame, DataFrame]:
    """(report, valid panel): the valid panel holds the distinct rows of the
    units the report marks valid, in the panel's columns."""
    dr = distinct_cells(cells)
    report = validation_report(cells, first_period, last_period, distinct=dr)
    return report, valid_rows(dr, first_period, last_period)


def valid_rows(dr: DataFrame, first_period: int = FIRST_PERIOD, last_period: int = LAST_PERIOD) -> DataFrame:
    """Distinct rows of valid units, from unit-level window aggregates over
    the unit partitioning the distinct rows already have: no join and no
    second exchange. Same rule as ``validation_report``: every period once,
    no NULL outcome, one value of every unit attribute."""
    per_key = Window.partitionBy("unit_id", "time")
    per_unit = Window.partitionBy("unit_id")
    d = dr.withColumn("versions", F.count(F.lit(1)).over(per_key))
    n = F.count(F.lit(1)).over(per_unit)
    ok = ((n == last_period - first_period + 1)
          & (F.max("versions").over(per_unit) == 1)
          & (F.min("time").over(per_unit) == first_period) & (F.max("time").over(per_unit) == last_period)
          & (F.count("outcome").over(per_unit) == n))
    for c in UNIT_ATTRIBUTES:
        nn = F.count(c).over(per_unit)
        ok = ok & ((nn == 0) | ((nn == n) & (F.min(c).over(per_unit) == F.max(c).over(per_unit))))
    return d.withColumn("__valid", ok).where(F.col("__valid")).select(*PANEL_COLUMNS)


def valid_panel(cells: DataFrame, first_period: int = FIRST_PERIOD,
                last_period: int = LAST_PERIOD) -> DataFrame:
    return split_valid(cells, first_period, last_period)[1]


def treated_post_expr() -> Column:
    """Treated from the unit's first treated period onward, inclusive."""
    return F.coalesce(F.col("time") >= F.col("treat_time"), F.lit(False))


def with_treatment(panel: DataFrame) -> DataFrame:
    """Adds ``treated_post`` and ``mask`` (0 treated, 1 untreated)."""
    tp = treated_post_expr()
    return panel.withColumn("treated_post", tp).withColumn("mask", F.when(tp, 0).otherwise(1))


def sort_panel(panel: DataFrame) -> DataFrame:
    """Ascending by unit, then period (for presentation and exports)."""
    return panel.orderBy("unit_id", "time")


def unit_table(valid: DataFrame) -> DataFrame:
    """One row of time-invariant attributes per valid unit, as stored."""
    return valid.groupBy("unit_id").agg(*[F.first(c).alias(c) for c in UNIT_ATTRIBUTES])


def wide_matrix(valid: DataFrame) -> DataFrame:
    """One row per unit with outcome and mask arrays in period order."""
    cells = with_treatment(valid)
    per_unit = cells.groupBy("unit_id").agg(
        F.sort_array(F.collect_list(F.struct("time", "outcome", "mask"))).alias("cells"))
    return per_unit.select(
        "unit_id",
        F.transform("cells", lambda c: c["outcome"]).alias("outcomes"),
        F.transform("cells", lambda c: c["mask"]).alias("mask"),
    )


def unpivot_long(wide: DataFrame, value_cols: list[str], first_period: int = FIRST_PERIOD) -> DataFrame:
    """Wide to long: one row per unit and array position, the position read
    as the period (first_period for position 0)."""
    zipped = F.arrays_zip(*[F.col(c) for c in value_cols])
    return (wide.select("unit_id", F.posexplode(zipped).alias("pos", "v"))
            .select("unit_id", (F.col("pos") + F.lit(first_period)).cast("int").alias("time"),
                    *[F.col(f"v.{c}").alias(c) for c in value_cols]))


def shape_summary(cells: DataFrame, valid: DataFrame) -> DataFrame:
    """One row: units read and kept, periods, ever-treated share over units,
    treated cells and treated units."""
    n_input = cells.agg(F.count_distinct("unit_id").alias("n_units_input"))
    tv = with_treatment(valid)
    per_unit = tv.groupBy("unit_id").agg(
        F.first("ever_treated").alias("ever_treated"),
        F.count_if("treated_post").alias("n_treated_cells"))
    units = per_unit.agg(
        F.count(F.lit(1)).alias("n_units"),
        F.avg("ever_treated").alias("ever_treated_share"),
        F.coalesce(F.sum("n_treated_cells"), F.lit(0)).cast("bigint").alias("n_treated_cells"),
        F.count_if(F.col("n_treated_cells") > 0).alias("n_treated_units"))
    periods = valid.agg(F.count_distinct("time").alias("n_periods"))
    return one_row(n_input, units, periods).select(
        "n_units_input", "n_units", "n_periods", "ever_treated_share",
        "n_treated_cells", "n_treated_units")
