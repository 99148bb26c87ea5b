"""Click sessions: roll-ups, outcomes, ordered funnels and inactivity-gap sessions.

One automated session can hold a tenth of all events, so nothing here
gathers a session's events into one place:

* roll-ups are plain aggregations, combined map-side before the shuffle;
* the ordered funnel works on one-minute chunks of a session. A chunk says for
  every depth a session may have reached before it how deep it is afterwards;
  the chunks of a session, a few numbers each, are then followed in order.
  A re-delivered copy never moves a session further, as the next step is another type;
* inactivity-gap sessions are found in two levels: first within fixed time
  chunks per user (the window sorts one user-chunk, not a whole user), then
  the chunk-level pieces (a handful per user and chunk) are stitched where
  the gap between them is within the limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.scalars import utc_date

FUNNEL_STEPS = ["page_view", "product_click", "add_to_cart", "checkout_start", "purchase"]

# Outcome of a session: the furthest step present, regardless of order.
OUTCOMES = [("purchase", "purchased"), ("checkout_start", "abandoned_checkout"),
            ("add_to_cart", "abandoned_cart")]
DEFAULT_OUTCOME = "browse_only"

VALUE = T.DecimalType(28, 2)


def _purchase_value(type_col: str = "event_type", value_col: str = "total_value") -> Column:
    return F.coalesce(F.sum(F.when(F.col(type_col) == "purchase", F.col(value_col))),
                      F.lit(0).cast(VALUE)).cast(VALUE)


def session_rollup(events: DataFrame) -> DataFrame:
    """One row per session: first user, start, end, events, purchase value and outcome."""
    has = {step: F.max(F.col("event_type") == step).alias(f"_has_{step}") for step, _ in OUTCOMES}
    first = F.min(F.struct("event_time", "event_id", "user_id"))
    agg = events.groupBy("session_id").agg(
        first.alias("_first"), F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("events"),
        _purchase_value().alias("purchase_value"), *has.values())
    outcome = F.lit(DEFAULT_OUTCOME)
    for step, name in reversed(OUTCOMES):
        outcome = F.when(F.coalesce(F.col(f"_has_{step}"), F.lit(False)), F.lit(name)).otherwise(outcome)
    return agg.select("session_id", F.col("_first.user_id").alias("user_id"), "session_start",
                      "session_end", F.col("events").cast("bigint").alias("events"), "purchase_value",
                      outcome.alias("outcome"))


def outcome_shares(rollup: DataFrame) -> DataFrame:
    """Sessions and share of all sessions per outcome (a handful of rows)."""
    counts = rollup.groupBy("outcome").agg(F.count(F.lit(1)).cast("bigint").alias("sessions"))
    total = F.sum("sessions").over(Window.partitionBy(F.lit(0)))
    return counts.select("outcome", "sessions", (F.col("sessions") / total).cast("double").alias("share"))


def session_depth(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS,
                  session_col: str = "session_id", chunk_seconds: int = 60) -> DataFrame:
    """``(session, _depth)``: the last step each session reaches in order (sessions reaching none omitted).

    Events are ordered by (event_time, event_id). For each chunk of a session
    ``_moves[k]`` says how deep a session is after the chunk that was ``k``
    steps deep before it; following the chunks in order gives the final depth.
    """
    step = F.array_position(F.array(*[F.lit(x) for x in steps]), F.col("event_type")).cast("int") - 1
    ordered = F.array_sort(F.collect_list(F.struct("event_time", "event_id", step.alias("step"))))
    moves = F.aggregate(ordered, F.array(*[F.lit(k) for k in range(len(steps))]),
                        lambda depths, e: F.transform(depths, lambda k: k + (k == e["step"]).cast("int")))
    chunk = F.floor(F.unix_micros("event_time") / F.lit(chunk_seconds * 1_000_000)).alias("_chunk")
    pieces = (events.where(F.col("event_type").isin(list(steps)))
              .groupBy(session_col, chunk).agg(moves.alias("_moves")))
    depth = F.aggregate(F.array_sort(F.collect_list(F.struct("_chunk", "_moves"))), F.lit(0),
                        lambda k, piece: F.coalesce(F.get(piece["_moves"], k), k))
    return pieces.groupBy(session_col).agg(depth.alias("_depth")).where("_depth > 0")


def _funnel_rows(depths: DataFrame, steps: Sequence[str], group_cols: Sequence[str]) -> DataFrame:
    """One aggregate of ``count_if(depth >= k)`` per group, unpivoted to one row per step."""
    counts = depths.groupBy(*group_cols).agg(
        *[F.count_if(F.col("_depth") >= k).alias(f"_s{k}") for k in range(1, len(steps) + 1)])
    rows = F.array(*[F.struct(F.lit(k).alias("step_no"), F.lit(step).alias("step"),
                              F.col(f"_s{k}").cast("bigint").alias("sessions"),
                              (F.col(f"_s{k - 1}") if k > 1 else F.lit(None)).cast("bigint").alias("_prev"))
                     for k, step in enumerate(steps, start=1)])
    prev = F.col("_prev")
    return counts.select(*group_cols, F.inline(rows)).select(
        *group_cols, "step_no", "step", "sessions",
        F.when(prev.isNull() | (prev == 0), F.lit(None)).otherwise(F.col("sessions") / prev)
        .cast("double").alias("conversion"),
        F.when(prev.isNull(), F.lit(0)).otherwise(prev - F.col("sessions")).cast("bigint").alias("drop_off"))


def ordered_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS,
                   session_col: str = "session_id") -> DataFrame:
    """Sessions reaching each step in order, with conversion and drop-off; every step listed."""
    return _funnel_rows(session_depth(events, steps, session_col), steps, [])


def funnel_by_attribute(events: DataFrame, attribute: str, steps: Sequence[str] = FUNNEL_STEPS,
                        session_col: str = "session_id") -> DataFrame:
    """The ordered funnel split by an attribute of each session's first event.

    The attribute comes from the first event in (event_time, event_id) order
    (a partial aggregate per session); a null attribute is a group of its
    own, and every group with a session is listed with all steps.
    """
    first = (events.groupBy(session_col)
             .agg(F.min(F.struct("event_time", "event_id", attribute)).alias("_f"))
             .select(session_col, F.col(f"_f.{attribute}").alias(attribute)))
    depths = first.join(session_depth(events, steps, session_col), session_col, "left").select(
        attribute, F.coalesce(F.col("_depth"), F.lit(0)).alias("_depth"))
    return _funnel_rows(depths, steps, [attribute])


def cart_abandonment(events: DataFrame, session_col: str = "session_id") -> DataFrame:
    """Per UTC day of the first cart addition and the category on it: sessions that added to the
    cart, how many of them have no purchase, and that share.

    One partial aggregate per session (earliest ``add_to_cart`` by
    (event_time, event_id) and whether any ``purchase`` exists), then one per
    day and category.
    """
    per_session = events.groupBy(session_col).agg(
        F.min(F.when(F.col("event_type") == "add_to_cart",
                     F.struct("event_time", "event_id", "product_category"))).alias("_cart"),
        F.max(F.col("event_type") == "purchase").alias("_bought"))
    carts = per_session.where(F.col("_cart").isNotNull()).select(
        utc_date("_cart.event_time").alias("date"), F.col("_cart.product_category").alias("category"),
        F.col("_bought"))
    return (carts.groupBy("date", "category")
            .agg(F.count(F.lit(1)).cast("bigint").alias("carts"),
                 F.count_if(~F.col("_bought")).cast("bigint").alias("abandoned"))
            .withColumn("abandonment_rate", (F.col("abandoned") / F.col("carts")).cast("double")))


def conversion_by_first(events: DataFrame, attribute: str, session_col: str = "session_id") -> DataFrame:
    """Per UTC day of each session's first event and that event's ``attribute``: sessions, sessions
    with a purchase, and that share. One partial aggregate per session, then one per group."""
    per_session = events.groupBy(session_col).agg(
        F.min(F.struct("event_time", "event_id", attribute)).alias("_f"),
        F.max(F.col("event_type") == "purchase").alias("_bought"))
    return (per_session.groupBy(utc_date("_f.event_time").alias("date"), F.col(f"_f.{attribute}").alias(attribute))
            .agg(F.count(F.lit(1)).cast("bigint").alias("sessions"),
                 F.count_if("_bought").cast("bigint").alias("purchasing_sessions"))
            .withColumn("conversion", (F.col("purchasing_sessions") / F.col("sessions")).cast("double")))


def gap_sessions(events: DataFrame, gap_seconds: int = 1800, chunk_seconds: int = 60,
                 user_col: str = "user_id", time_col: str = "event_time") -> DataFrame:
    """Sessions per user split where the next event is more than ``gap_seconds`` later.

    An event exactly ``gap_seconds`` after the previous one joins its session.
    ``session_end`` is the last event time plus the gap. ``chunk_seconds``
    bounds what one task sorts for a single user; a week of one very busy
    user becomes about ten thousand pieces for the stitching step.
    """
    gap_us = gap_seconds * 1_000_000
    t = F.unix_micros(F.col(time_col))
    base = events.select(user_col, t.alias("_t"),
                         (F.col("event_type") == "purchase").alias("_p"),
                         F.when(F.col("event_type") == "purchase", F.col("total_value")).alias("_v"))
    base = base.withColumn("_chunk", F.floor(F.col("_t") / F.lit(chunk_seconds * 1_000_000)))
    w1 = Window.partitionBy(user_col, "_chunk").orderBy("_t")
    prev = F.lag("_t").over(w1)
    starts = (prev.isNull() | ((F.col("_t") - prev) > gap_us)).cast("int")
    pieces = (base.withColumn("_s", starts)
              .withColumn("_seg", F.sum("_s").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(user_col, "_chunk", "_seg")
              .agg(F.min("_t").alias("_a"), F.max("_t").alias("_b"), F.count(F.lit(1)).alias("_n"),
                   F.count_if("_p").alias("_np"), F.sum("_v").alias("_sv")))
    w2 = Window.partitionBy(user_col).orderBy("_a", "_b")
    prev_end = F.lag("_b").over(w2)
    new = (prev_end.isNull() | ((F.col("_a") - prev_end) > gap_us)).cast("int")
    stitched = (pieces.withColumn("_new", new)
                .withColumn("_sid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy(user_col, "_sid")
                .agg(F.min("_a").alias("_a"), F.max("_b").alias("_b"), F.sum("_n").alias("events"),
                     F.sum("_np").alias("purchases"), F.sum("_sv").alias("_sv")))
    return stitched.select(
        user_col,
        F.timestamp_micros(F.col("_a")).alias("session_start"),
        F.timestamp_micros(F.col("_b") + F.lit(gap_us)).alias("session_end"),
        F.col("events").cast("bigint").alias("events"),
        F.col("purchases").cast("bigint").alias("purchases"),
        F.coalesce(F.col("_sv"), F.lit(0)).cast(VALUE).alias("purchase_value"))


def daily_active(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct users and sessions per UTC date (HyperLogLog++, relative error ``rsd``)."""
    return (events.groupBy(utc_date("event_time").alias("date"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users"),
                 F.approx_count_distinct("session_id", rsd).cast("double").alias("sessions")))


def retention(events: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Of the users first seen on a UTC day, how many have an event each number of days later.

    Events shrink to one row per user and day before the shuffle, so a busy
    user weighs no more than a regular one.
    """
    days = events.select(user_col, utc_date("event_time").alias("_day")).distinct()
    cohort = F.min("_day").over(Window.partitionBy(user_col))
    counts = (days.withColumn("cohort_date", cohort)
              .groupBy("cohort_date", F.datediff("_day", "cohort_date").alias("day_no"))
              .agg(F.count(F.lit(1)).alias("users")))
    # Every user of a cohort is there on day 0, its largest count.
    size = F.max("users").over(Window.partitionBy("cohort_date"))
    return counts.withColumn("cohort_users", size).select(
        "cohort_date", "day_no", "cohort_users", "users", (F.col("users") / F.col("cohort_users")).alias("share"))
