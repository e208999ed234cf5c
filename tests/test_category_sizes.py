"""Categories with many levels."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelfx.functions.frames import indicators
from panelfx.operators import features as FT
from panelfx.operators.transactions import encode_categoricals


def test_twenty_thousand_levels(spark):
    rows = spark.range(20_500).select(F.col("id").alias("txn_id"), F.format_string("shop %05d", F.col("id") % 20_000).alias("merchant_type"), F.lit(None).cast("string").alias("region"))
    coded = encode_categoricals(rows, ["merchant_type", "region"])
    assert coded.count() == 41_000
    assert coded.where("dimension = 'merchant_type' AND (level_index <> txn_id % 20000 OR n_levels <> 20000)").count() == 0
    assert coded.where("dimension = 'region' AND level_index IS NULL AND n_levels = 0").count() == 20_500


def test_wide_indicators(spark):
    units = spark.range(20_000).select(F.col("id").alias("unit_id"), F.format_string("r'%05d", "id").alias("region"), F.lit("s").alias("sector"))
    vocab = FT.category_vocabulary(units)
    levels = FT.collect_levels(vocab)
    assert len(levels["region"]) == 20_000
    few = units.where("unit_id IN (0, 7, 19999)")
    found = few.select("unit_id", F.array_position(FT.indicator_array(levels), 1.0).alias("at"), F.size(FT.indicator_array(levels)).alias("width")).collect()
    assert all(r["at"] == r.unit_id + 1 and r.width == 20_001 for r in found)
    long = FT.one_hot_long(few, vocab)
    assert long.count() == 3 * 20_001 and long.where("value = 1").count() == 6
    assert units.limit(1).select(indicators("sector", ["a", "s"]).alias("v")).first().v == [0.0, 1.0]
