"""How long customers stay silent before they come back (Kaplan-Meier)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def return_curve(days: DataFrame, key: str = "CustomerId", day: str = "day", first_day: str = "0001-01-01") -> DataFrame:
    """(days, at_risk, returned, still_silent) per length of silence, from rows of (key, day of activity).

    A silence starts on each active day and ends on the customer's next one; the
    last one is open until the latest day of the table, and left out if that is
    the same day. `still_silent` is the estimated share of silences that last
    longer. Repeated rows count once; rows with a null key or day take no part.

    A customer's distinct days are one array, combined before the shuffle. The
    final running figures see one row per length, so no more than the calendar has days.
    """
    since = F.unix_date(F.lit(first_day).cast("date"))
    seen = days.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.unix_date(day)).alias("d"))
    calendars = seen.select(F.array_sort(F.filter("d", lambda d: d >= since)).alias("d"))
    last = calendars.agg(F.max(F.array_max("d"))).scalar()
    following = F.concat(F.slice("d", 2, F.size("d")), F.array(F.lit(None).cast("int")))
    silences = calendars.select(F.explode(F.arrays_zip(F.col("d").alias("start"), following.alias("end"))).alias("s")).select(
        (F.coalesce("s.end", last) - F.col("s.start")).cast("bigint").alias("days"), F.col("s.end").isNotNull().alias("ended"))
    lengths = silences.where("days > 0").groupBy("days").agg(F.count(F.lit(1)).alias("lasted"), F.count_if("ended").alias("returned"))
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    return (lengths.withColumn("at_risk", F.sum("lasted").over(longer))
            .withColumn("still_silent", F.product(1 - F.col("returned") / F.col("at_risk")).over(shorter))
            .select("days", "at_risk", "returned", "still_silent"))
