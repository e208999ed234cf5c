"""Parsing raw CSV export lines with Spark SQL expressions only.

A line is split at the commas outside of quotes; it is well formed when it
has the expected fields and every quoted one is closed. Field checks are regular expressions
followed by ``try_cast``, so nothing leaves the JVM and every failure has a
reason. Invalid lines are kept apart with file_name, line_no and the reason
of their first failing check.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Stands for a comma between fields while a line with quotes is split; a
# noncharacter that no text holds.
BETWEEN = "\uffff"
INT_LOOSE = r"^[+-]?[0-9]+(\.0*)?$"
INT_STRICT = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

PANEL_HEADER = ("unit_id,time,outcome,ever_treated,treat_time,event_time,region,sector,size,digital_index,"
                "productivity_index,credit_score")
PANEL_FIELDS = PANEL_HEADER.split(",")
TXN_FIELDS = ["txn_id", "customer_id", "ts", "age", "income_band", "tenure", "past_txn_count", "amount",
              "merchant_type", "channel", "region", "hour", "day_of_week", "week", "is_foreign", "card_present",
              "high_risk_merchant", "is_night", "is_weekend", "risk_score", "fraud", "loss_amount"]
TXN_HEADER = ",".join(TXN_FIELDS)


def split_fields(line: Column) -> Column:
    """Fields with their quotes. Every second piece between quotes lies outside
    of them, so only commas there separate fields. Plain splits take lines of
    any length; a pattern that repeats inside quotes would recurse."""
    pieces = F.transform(F.split(line, '"'), lambda s, i: F.when(i % 2 == 0, F.replace(s, F.lit(","), F.lit(BETWEEN))).otherwise(s))
    return F.when(F.contains(line, F.lit('"')), F.split(F.array_join(pieces, '"'), BETWEEN)).otherwise(F.split(line, ","))


def well_formed(fields: Column, expected: int) -> Column:
    """The expected number of fields, each without quotes or quoted as a whole
    with every inner quote doubled."""
    bare = lambda f: ~F.contains(f, F.lit('"'))
    inner = lambda f: F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit(""))
    quoted = lambda f: (F.length(f) >= 2) & f.startswith('"') & f.endswith('"') & bare(inner(f))
    return (F.size(fields) == expected) & F.forall(fields, lambda f: bare(f) | quoted(f))


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def _int_value(f: Column, loose: bool) -> Column:
    return F.regexp_extract(f, r"^([+-]?[0-9]+)", 1).try_cast("bigint") if loose else f.try_cast("bigint")


def _fits_int(f: Column) -> Column:
    return f.rlike(INT_LOOSE) & _int_value(f, True).try_cast("int").isNotNull()


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    expr = None
    for ok, reason in reversed(checks):
        expr = F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)) if expr is None else \
            F.when(~F.coalesce(ok, F.lit(False)), F.lit(reason)).otherwise(expr)
    return expr


def spread(lines: DataFrame) -> DataFrame:
    """Line parsing is per-row work with no key; when the input arrives in
    fewer partitions than the cluster has cores (a few large files), spread
    it round-robin first so every core parses."""
    target = lines.sparkSession.sparkContext.defaultParallelism
    return lines.repartition(target) if lines.rdd.getNumPartitions() < target else lines


def prepare_lines(lines: DataFrame, strip_bom: bool) -> DataFrame:
    """Trailing carriage return removed (and a leading byte-order mark)."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    if strip_bom:
        text = F.regexp_replace(text, "^\ufeff", "")
    return lines.select("file_name", "line_no", text.alias("text"))


def parse_panel_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed rows with file_name and line_no, quarantined lines with reason),
    both from one persisted parse."""
    df = prepare_lines(spread(lines), strip_bom=False)
    df = df.where((F.col("text") != "") & (F.col("text") != PANEL_HEADER))
    df = df.withColumn("raw", split_fields(F.col("text")))
    df = df.select("file_name", "line_no", "text",
                   well_formed(F.col("raw"), len(PANEL_FIELDS)).alias("wf"),
                   *[unquote(F.get(F.col("raw"), i)).alias(f"f_{name}") for i, name in enumerate(PANEL_FIELDS)])
    f = {name: F.col(f"f_{name}") for name in PANEL_FIELDS}
    nan = F.lower(f["outcome"]) == "nan"
    empty = {k: v == "" for k, v in f.items()}
    checks = [
        (F.col("wf"), "field_count"),
        (f["unit_id"].rlike(INT_LOOSE) & _int_value(f["unit_id"], True).isNotNull(), "unit_id"),
        (f["time"].rlike(INT_LOOSE) & _int_value(f["time"], True).try_cast("int").isNotNull(), "time"),
        (empty["outcome"] | nan | f["outcome"].rlike(NUMBER), "outcome"),
        (_fits_int(f["ever_treated"]), "ever_treated"),
        (empty["treat_time"] | _fits_int(f["treat_time"]), "treat_time"),
        (empty["event_time"] | _fits_int(f["event_time"]), "event_time"),
        *[(f[c].rlike(NUMBER), c) for c in ("size", "digital_index", "productivity_index", "credit_score")],
    ]
    reason = _first_failure(checks)
    typed = df.select(
        "file_name", "line_no", "text", reason.alias("reason"),
        _int_value(f["unit_id"], True).alias("unit_id"),
        _int_value(f["time"], True).try_cast("int").alias("time"),
        F.when(empty["outcome"] | nan, F.lit(None).cast("double")).otherwise(f["outcome"].try_cast("double"))
         .alias("outcome"),
        _int_value(f["ever_treated"], True).try_cast("int").alias("ever_treated"),
        F.when(empty["treat_time"], F.lit(None).cast("int")).otherwise(
            _int_value(f["treat_time"], True).try_cast("int")).alias("treat_time"),
        F.when(empty["event_time"], F.lit(None).cast("int")).otherwise(
            _int_value(f["event_time"], True).try_cast("int")).alias("event_time"),
        f["region"].alias("region"), f["sector"].alias("sector"),
        *[f[c].try_cast("double").alias(c) for c in ("size", "digital_index", "productivity_index", "credit_score")],
    )
    return split_typed(typed.persist(StorageLevel.MEMORY_AND_DISK))


def split_typed(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantined lines with reason) from one parsed frame."""
    good = typed.where(F.col("reason").isNull()).drop("reason").withColumnRenamed("text", "line")
    bad = typed.where(F.col("reason").isNotNull()).select("file_name", "line_no", F.col("text").alias("line"),
                                                          "reason")
    return good, bad


def resolve_keys(good: DataFrame, key: list[str], value_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    """Exact repeats collapse to one row; keys whose valid rows disagree are
    set aside whole. Returns (one row per key, the lines of the others with the
    reason 'conflicting_key')."""
    distinct = good.groupBy(*value_cols).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct.groupBy(*key).agg(F.count(F.lit(1)).alias("versions"),
                                         F.first(F.struct(*[c for c in value_cols if c not in key])).alias("r"))
    kept = per_key.where(F.col("versions") == 1).select(*key, "r.*")
    torn = per_key.where(F.col("versions") > 1).select(*key)
    conflicts = good.join(torn, key, "left_semi").select("file_name", "line_no", "line", F.lit("conflicting_key").alias("reason"))
    return kept.select(*value_cols), conflicts


NULL_TOKENS = ["", "na", "nan", "null"]


def _txn_null(f: Column) -> Column:
    """'', NA, NaN or null in any case. Short values only, so the length test
    skips the comparisons for almost every field."""
    low = F.lower(f)
    return (F.length(f) <= 4) & ((f == "") | (low == "na") | (low == "nan") | (low == "null"))


TS_PLAIN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}) ([0-9]{2}:[0-9]{2}:[0-9]{2})$"
TS_ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})\.([0-9]{6})Z$"


def parse_utc_timestamp(f: Column) -> Column:
    """Either form, as an instant in UTC; impossible dates and times give
    NULL. The explicit offset keeps the result independent of the session
    time zone."""
    plain = F.concat(F.regexp_extract(f, TS_PLAIN, 1), F.lit(" "), F.regexp_extract(f, TS_PLAIN, 2),
                     F.lit(".000000+00:00"))
    iso = F.concat(F.regexp_extract(f, TS_ISO, 1), F.lit(" "), F.regexp_extract(f, TS_ISO, 2), F.lit("."),
                   F.regexp_extract(f, TS_ISO, 3), F.lit("+00:00"))
    text = F.when(f.rlike(TS_PLAIN), plain).when(f.rlike(TS_ISO), iso)
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX"))


def parse_txn_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed transactions with file_name and line_no, quarantined lines),
    both from one persisted parse."""
    from panelfx.sources.tables import TXN_SCHEMA
    df = prepare_lines(spread(lines), strip_bom=True)
    df = df.where((F.col("text") != "") & (F.col("text") != TXN_HEADER))
    df = df.withColumn("raw", split_fields(F.col("text")))
    df = df.select("file_name", "line_no", "text",
                   well_formed(F.col("raw"), len(TXN_FIELDS)).alias("wf"),
                   *[F.trim(unquote(F.get(F.col("raw"), i)), F.lit(" \t\n\r\f\v")).alias(f"f_{name}") for i, name in enumerate(TXN_FIELDS)])
    df = df.select("*", *[_txn_null(F.col(f"f_{name}")).alias(f"n_{name}") for name in TXN_FIELDS],
                   parse_utc_timestamp(F.col("f_ts")).alias("ts_parsed"))
    f = {name: F.col(f"f_{name}") for name in TXN_FIELDS}
    is_null = {k: F.col(f"n_{k}") for k in TXN_FIELDS}
    types = {c: TXN_SCHEMA[c].dataType.simpleString() for c in TXN_FIELDS}
    checks = [(F.col("wf"), "field_count")]
    values = []
    for c in TXN_FIELDS:
        t = types[c]
        v = f[c]
        if c == "ts":
            parsed = F.col("ts_parsed")
            ok = ~is_null[c] & parsed.isNotNull()
        elif t in ("int", "bigint"):
            shaped = v.rlike(INT_STRICT)
            parsed = F.when(shaped, v.try_cast(t))
            ok = is_null[c] | (shaped & parsed.isNotNull())
        elif t == "double":
            shaped = v.rlike(PLAIN_NUMBER)
            parsed = F.when(shaped, v.try_cast("double"))
            ok = is_null[c] | (shaped & parsed.isNotNull())
        else:
            parsed = F.lower(v)
            ok = F.lit(True)
        if c in ("txn_id", "customer_id"):
            ok = ok & ~is_null[c]
        checks.append((ok, c))
        values.append(F.when(is_null[c], F.lit(None).cast(t)).otherwise(parsed).alias(c))
    reason = _first_failure(checks)
    typed = df.select("file_name", "line_no", "text", reason.alias("reason"), *values)
    return split_typed(typed.persist(StorageLevel.MEMORY_AND_DISK))
