"""How often and how much a customer spent before each transaction.

Everything before a moment t is a running total C(t) over the customer's
history, so the transactions of the last hour are C(now) - C(now - 1 h): each
transaction asks for the total at a few moments, and no window has to be scanned
again for every row. Customers with many transactions have their history cut
into slices of time that different tasks add up; each slice starts from the
totals of the slices before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000        # microseconds
SPANS = {"hour": HOUR, "day": 24 * HOUR, "week": 168 * HOUR}
# A customer with more transactions than this is cut into slices.
SLICED_ABOVE = 10_000
# At most this many customers are, so their list can be broadcast.
MAX_SLICED = 10_000


def busy_customers(clean: DataFrame, above: int = SLICED_ABOVE) -> DataFrame:
    """Customers with more than ``above`` transactions, and with more than one
    in ``MAX_SLICED`` of all, which bounds their number."""
    counts = clean.groupBy("customer_id").agg(F.count("*").alias("n")).where(F.col("n") > above)
    total = clean.agg((F.count("*") / MAX_SLICED).alias("share"))
    return counts.join(F.broadcast(total), F.col("n") > F.col("share")).select("customer_id", F.lit(True).alias("busy"))


def velocity_features(clean: DataFrame, slice_length: int = HOUR, sliced_above: int = SLICED_ABOVE) -> DataFrame:
    """Per transaction the customer's earlier ones: ``n_hour``, ``n_day``,
    ``n_week``, ``amount_week`` and ``seconds_since_last``.

    Earlier means a strictly smaller ``ts``; the spans include their first moment.
    ``amount_week`` adds non-NULL amounts, to the cent, and is NULL without any;
    ``seconds_since_last`` looks back over all time. A NULL ``ts`` has nothing
    before it and precedes nothing; rows with a NULL customer belong together."""
    at = F.unix_micros("ts")
    # Exact sums, so that differences of long running totals stay exact.
    amount = F.col("amount").cast("decimal(38,6)")
    moments = F.array(*(F.struct(F.lit(name).alias("moment"), F.lit(back).cast("long").alias("back")) for name, back in {"now": 0, **SPANS}.items()))
    now = F.col("moment") == "now"
    events = (
        clean.join(F.broadcast(busy_customers(clean, sliced_above)), "customer_id", "left")
        .select("txn_id", "customer_id", "busy", at.alias("ts"), amount.alias("amount"), F.inline(moments))
        .select("txn_id", "customer_id", "moment", (F.col("ts") - F.col("back")).alias("at"), "busy",
                F.when(now & F.col("ts").isNotNull(), 1).otherwise(0).cast("long").alias("one"), F.when(now, F.col("ts")).alias("ts"),
                F.when(now & F.col("ts").isNotNull(), F.col("amount")).alias("amount"))
        .withColumn("slice", F.when(F.col("busy"), F.floor(F.col("at") / slice_length)).otherwise(0)))

    def totals(over) -> list:
        return [F.sum("one").over(over).alias("n"), F.sum("amount").over(over).alias("amount"), F.sum("priced").over(over).alias("priced"), F.max("ts").over(over).alias("last")]

    events = events.withColumn("priced", F.col("amount").isNotNull().cast("long"))
    # One row for each slice of a busy customer that any moment falls into.
    slices = events.where("busy").groupBy("customer_id", "slice").agg(*(f(c).alias(c) for f, c in ((F.sum, "one"), (F.sum, "amount"), (F.sum, "priced"), (F.max, "ts"))))
    earlier = Window.partitionBy("customer_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("customer_id", "slice", F.struct(*totals(earlier)).alias("carried"))
    inside = Window.partitionBy("customer_id", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    running = events.select("txn_id", "customer_id", "slice", "moment", "at", F.struct(*totals(inside)).alias("here"))
    known = running.join(carried, ["customer_id", "slice"], "left")
    both = lambda c: F.coalesce(F.col(f"here.{c}"), F.lit(0)) + F.coalesce(F.col(f"carried.{c}"), F.lit(0))
    asked = known.select("txn_id", "moment", "at", both("n").alias("n"), both("amount").cast("decimal(38,6)").alias("amount"), both("priced").alias("priced"),
                         F.greatest("here.last", "carried.last").alias("last"))
    value = lambda moment, c: F.max(F.when(F.col("moment") == moment, F.col(c)))
    since = lambda moment, c: value("now", c) - value(moment, c)
    return asked.groupBy("txn_id").agg(
        *(since(name, "n").alias(f"n_{name}") for name in SPANS),
        F.when(since("week", "priced") > 0, F.round(since("week", "amount").cast("double"), 2)).alias("amount_week"),
        F.floor((value("now", "at") - value("now", "last")) / 1_000_000).cast("long").alias("seconds_since_last"))
