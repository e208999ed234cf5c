"""Global ranks on more tasks than one."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from panelfx.functions.ranking import with_rank


def test_ranks_follow_the_order_without_gaps(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice([0.1, 0.2, None, 5.0])) for i in range(3000)]
    ranked = with_rank(spark.createDataFrame(rows, "id long, score double").repartition(7), [F.desc_nulls_last("score"), F.asc("id")], "place")
    assert ranked.columns == ["id", "score", "place"]
    expected = sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
    assert [(r.id, r.score, r.place) for r in ranked.orderBy("place").collect()] == [(*r, i + 1) for i, r in enumerate(expected)]


def test_no_rows(spark):
    assert with_rank(spark.createDataFrame([], "id long"), [F.asc("id")], "place").count() == 0
