"""Growth and retention of users, read from the cumulative date lists of their devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dimweave.plans.activity import RANGE_END, RANGE_START, user_devices_cumulated_load_job

STATES = ("new_users", "retained_users", "resurrected_users", "churned_users", "stale_users")


def user_dates(devices: DataFrame) -> DataFrame:
    """``user_id`` and the ascending distinct ``dates`` on which any of the user's devices was active."""
    days = devices.select("user_id", F.explode("device_activity_datelist").alias("day"))
    return days.groupBy("user_id").agg(F.array_sort(F.collect_set("day")).alias("dates"))


def growth_accounting(users: DataFrame, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Per day of [start, end), how many users are in each state; a user is in one from their first date on.

    An active date fixes the user's state on that day, on the next, and on the quiet
    days up to the next active one.  Each state is a span that adds 1 where it begins and
    takes 1 away where it ends; only sums of these changes by day are shuffled, never a row per user and day.
    """
    first, stop = F.lit(start).cast("date"), F.lit(end).cast("date")

    def spans(date: Column, at: Column) -> Column:
        before, following = F.when(at > 0, F.get(F.col("dates"), at - 1)), F.get(F.col("dates"), at + 1)
        next_day, quiet_until = F.date_add(date, 1), F.coalesce(following, stop)
        arrived = F.when(before.isNull(), "new_users").when(before == F.date_sub(date, 1), "retained_users").otherwise("resurrected_users")
        return F.array(*(F.struct(state.alias("state"), F.greatest(since, first).alias("since"), F.least(until, stop).alias("until"))
                         for state, since, until in (
                             (arrived, date, next_day),
                             (F.lit("churned_users"), next_day, F.least(F.date_add(date, 2), quiet_until)),
                             (F.lit("stale_users"), F.date_add(date, 2), quiet_until))))

    found = (users.select(F.explode(F.flatten(F.transform("dates", spans))).alias("s")).select("s.*").where("since < until")
             .select("state", F.explode(F.expr("array(struct(since AS day, 1 AS change), struct(until AS day, -1 AS change))")).alias("c")))
    by_day = found.groupBy("c.day").agg(*(F.sum(F.when(F.col("state") == s, F.col("c.change"))).alias(s) for s in STATES))
    calendar = users.sparkSession.range(1).select(F.explode(F.sequence(first, F.date_sub(stop, 1))).alias("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row a day
    return calendar.join(by_day, "day", "left").select(
        F.col("day").alias("event_date"), *(F.coalesce(F.sum(s).over(upto), F.lit(0)).cast("bigint").alias(s) for s in STATES))


def retention_cohorts(users: DataFrame, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """For the users first seen on each day of [start, end), how many are active on every later day before ``end``."""
    first, stop = F.lit(start).cast("date"), F.lit(end).cast("date")
    cohorts = users.select(F.col("dates")[0].alias("cohort_date"), "dates").where((F.col("cohort_date") >= first) & (F.col("cohort_date") < stop))
    active = (cohorts.select("cohort_date", F.explode("dates").alias("day")).where(F.col("day") < stop)
              .groupBy("cohort_date", "day").agg(F.count("*").alias("active_users")))
    sizes = active.where("day = cohort_date").select("cohort_date", F.col("active_users").alias("cohort_users"))
    triangle = sizes.select("*", F.explode(F.sequence("cohort_date", F.date_sub(stop, 1))).alias("day"))
    seen = F.coalesce(F.col("active_users"), F.lit(0))
    return triangle.join(active, ["cohort_date", "day"], "left").select(
        "cohort_date", F.date_diff("day", "cohort_date").alias("days_since_first"), "cohort_users",
        seen.alias("active_users"), (seen / F.col("cohort_users")).alias("retention"))


def user_growth_accounting_job(spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """New, retained, resurrected, churned and stale users per day."""
    return growth_accounting(user_dates(user_devices_cumulated_load_job(spark, data_dir)), start, end)


def user_retention_cohorts_job(spark: SparkSession, data_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Share of each day's new users that is active again on every later day."""
    return retention_cohorts(user_dates(user_devices_cumulated_load_job(spark, data_dir)), start, end)
