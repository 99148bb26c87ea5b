"""Clickstream events: de-duplication, event rules, sessions, funnels and JSON lines.

Click events arrive as JSON lines with 16 fields; about 2% are
re-delivered copies, and rows sharing an ``event_id`` are identical, so one
row per event id is the de-duplicated table. Sessions are rolled up by
session id (outcome = furthest step present) or re-derived per user from
30 minutes of inactivity; the funnel counts sessions reaching each step in
order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.json_codec import CLICK_EVENT_SCHEMA, decode_events, encode_keyed_json, field_names
from tessera.operators.quality import Rule, domain_rule, range_rule, rule_counts
from tessera.operators.sessions import (cart_abandonment, conversion_by_first, daily_active,
                                        funnel_by_attribute, gap_sessions, ordered_funnel, outcome_shares,
                                        retention, session_rollup)
from tessera.sources.sinks import write_json_lines
from tessera.sources.store import shared_folder
from tessera.sources.tables import read_table

CLICK_COLUMNS = list(field_names(CLICK_EVENT_SCHEMA))

# Value domains of clickstream event fields, as published with the event format.
EVENT_TYPES = ["page_view", "product_click", "add_to_cart", "checkout_start", "purchase", "cart_abandon"]
CATEGORIES = ["electronics", "books", "fashion", "home", "sports"]
DEVICES = ["mobile", "desktop", "tablet"]
BROWSERS = ["Chrome", "Safari", "Edge", "Firefox"]
TRAFFIC_SOURCES = ["organic", "google_ads", "email", "direct"]


CLICK_RULES = [
    domain_rule("valid_event_type", "event_type", EVENT_TYPES),
    Rule("page_matches_type",
         "(event_type = 'page_view' AND page IN ('home', 'category_page'))"
         " OR (event_type = 'product_click' AND page = 'product_page')"
         " OR (event_type IN ('add_to_cart', 'cart_abandon') AND page = 'cart')"
         " OR (event_type IN ('checkout_start', 'purchase') AND page = 'checkout')"),
    domain_rule("valid_category", "product_category", CATEGORIES),
    range_rule("valid_price", "price", 20, 800),
    domain_rule("valid_quantity", "quantity", [1, 2]),
    Rule("total_matches", "total_value = price * quantity"),
    domain_rule("valid_device", "device", DEVICES),
    domain_rule("valid_browser", "browser", BROWSERS),
    domain_rule("valid_traffic_source", "traffic_source", TRAFFIC_SOURCES),
]


# -- operators ---------------------------------------------------------------

def dedup_clicks(events: DataFrame) -> DataFrame:
    """One row per event id.

    Click events sharing an event id are identical copies, so removing
    duplicate rows keeps exactly one row per event id. That is a hash
    aggregation over the whole row (code-generated, combined map-side),
    cheaper than keeping the first row per key, which needs a sort.
    """
    return events.select(*CLICK_COLUMNS).distinct()


def validate_clicks(events: DataFrame) -> DataFrame:
    """``rule, checked, failed`` for every event rule over all rows."""
    return rule_counts(events, CLICK_RULES).select(
        "rule", F.col("evaluated").alias("checked"), "failed")


def encode_clicks(events: DataFrame) -> DataFrame:
    """Keyed messages: UTF-8 session id and the 16-field JSON object."""
    return events.select(*encode_keyed_json(CLICK_EVENT_SCHEMA, "session_id"))


def write_click_lines(events: DataFrame, folder: str, compression: str = "none") -> None:
    """Write one compact JSON object per event as UTF-8 text files, one line each."""
    write_json_lines(events, CLICK_EVENT_SCHEMA, folder, compression=compression)


def decode_click_lines(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Typed events plus ``corrupt_record`` from a column of JSON lines."""
    return decode_events(lines.select(text_col), CLICK_EVENT_SCHEMA, text_col)


def read_click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON-lines click files, one row per line, flagging malformed lines."""
    return decode_click_lines(spark.read.text(folder))


# -- queries over a folder of tables ---------------------------------------------

def _clicks(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "click_events")


def click_dedup_events(spark: SparkSession, root: str) -> DataFrame:
    return dedup_clicks(_clicks(spark, root))


def click_event_validation(spark: SparkSession, root: str) -> DataFrame:
    return validate_clicks(_clicks(spark, root))


def session_events(events: DataFrame) -> DataFrame:
    """One row per event id with only the columns that sessions are rolled up from."""
    return events.select("event_id", "event_time", "user_id", "session_id", "event_type", "total_value").distinct()


def click_session_rollup(spark: SparkSession, root: str) -> DataFrame:
    return session_rollup(session_events(_clicks(spark, root)))


def click_session_outcome_shares(spark: SparkSession, root: str) -> DataFrame:
    return outcome_shares(session_rollup(session_events(_clicks(spark, root))))


def click_funnel(spark: SparkSession, root: str) -> DataFrame:
    """The ordered funnel; re-delivered copies cannot change a session's earliest next step,
    so the events need no de-duplication pass first."""
    return ordered_funnel(_clicks(spark, root))


def click_funnel_by_source(spark: SparkSession, root: str) -> DataFrame:
    """The ordered funnel per traffic source of each session's first event."""
    return funnel_by_attribute(_clicks(spark, root), "traffic_source")


def click_cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Sessions that add to the cart without buying, per day and category of the first addition."""
    return cart_abandonment(_clicks(spark, root))


def click_device_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and purchasing sessions per day and device of each session's first event."""
    return conversion_by_first(_clicks(spark, root), "device")


def click_user_gap_sessions(spark: SparkSession, root: str) -> DataFrame:
    return gap_sessions(session_events(_clicks(spark, root)))


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return daily_active(_clicks(spark, root))


def click_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Users of each first day who come back on later days; copies of events change nothing."""
    return retention(_clicks(spark, root))


def click_event_encode(spark: SparkSession, root: str) -> DataFrame:
    return encode_clicks(_clicks(spark, root))


def click_json_lines_write(spark: SparkSession, root: str) -> DataFrame:
    """Write the events as JSON lines into a new folder and read the lines back."""
    folder = shared_folder(spark, "click-lines")
    write_click_lines(_clicks(spark, root), folder)
    return spark.read.text(folder).select(F.col("value").alias("line"))


# -- reference SQL (DuckDB) --------------------------------------------------------

DEDUP_SQL = "SELECT DISTINCT * FROM click_events"

VALIDATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{r.name}' AS rule, CAST(count(*) AS BIGINT) AS checked, "
    f"CAST(count(*) - count_if({r.predicate}) AS BIGINT) AS failed FROM click_events"
    for r in CLICK_RULES)

ROLLUP_SQL = f"""
SELECT session_id, arg_min(user_id, (event_time, event_id)) AS user_id,
       min(event_time) AS session_start, max(event_time) AS session_end,
       CAST(count(*) AS BIGINT) AS events,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN total_value END), 0) AS DECIMAL(28,2))
         AS purchase_value,
       CASE WHEN bool_or(event_type = 'purchase') THEN 'purchased'
            WHEN bool_or(event_type = 'checkout_start') THEN 'abandoned_checkout'
            WHEN bool_or(event_type = 'add_to_cart') THEN 'abandoned_cart'
            ELSE 'browse_only' END AS outcome
FROM ({DEDUP_SQL}) GROUP BY session_id
"""

OUTCOME_SHARES_SQL = f"""
SELECT outcome, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM ({ROLLUP_SQL}) GROUP BY outcome
"""

GAP_SESSIONS_SQL = f"""
WITH e AS (SELECT user_id, event_time, event_type, total_value,
             lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev
           FROM ({DEDUP_SQL})),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR event_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
             OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       CAST(count(*) AS BIGINT) AS events, CAST(count_if(event_type = 'purchase') AS BIGINT) AS purchases,
       CAST(coalesce(sum(CASE WHEN event_type = 'purchase' THEN total_value END), 0) AS DECIMAL(28,2))
         AS purchase_value
FROM s GROUP BY user_id, sid
"""

DAILY_ACTIVE_EXACT_SQL = """
SELECT CAST(timezone('UTC', event_time) AS DATE) AS date, CAST(count(DISTINCT user_id) AS DOUBLE) AS users,
       CAST(count(DISTINCT session_id) AS DOUBLE) AS sessions
FROM click_events GROUP BY 1
"""

CART_ABANDONMENT_SQL = """
WITH s AS (
  SELECT session_id,
         arg_min_null(product_category, (event_time, event_id)) FILTER (WHERE event_type = 'add_to_cart') AS category,
         min(event_time) FILTER (WHERE event_type = 'add_to_cart') AS cart_time,
         coalesce(bool_or(event_type = 'purchase'), false) AS bought
  FROM click_events GROUP BY session_id)
SELECT CAST(timezone('UTC', cart_time) AS DATE) AS date, category, CAST(count(*) AS BIGINT) AS carts,
       CAST(count(*) FILTER (WHERE NOT bought) AS BIGINT) AS abandoned,
       CAST(count(*) FILTER (WHERE NOT bought) AS DOUBLE) / count(*) AS abandonment_rate
FROM s WHERE cart_time IS NOT NULL GROUP BY ALL
"""

DEVICE_CONVERSION_SQL = """
WITH s AS (
  SELECT session_id, arg_min_null(device, (event_time, event_id)) AS device, min(event_time) AS first_time,
         bool_or(event_type = 'purchase') AS bought
  FROM click_events GROUP BY session_id)
SELECT CAST(timezone('UTC', first_time) AS DATE) AS date, device, CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(*) FILTER (WHERE bought) AS BIGINT) AS purchasing_sessions,
       CAST(count(*) FILTER (WHERE bought) AS DOUBLE) / count(*) AS conversion
FROM s GROUP BY ALL
"""

RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS day FROM click_events),
f AS (SELECT user_id, min(day) AS cohort_date FROM d GROUP BY user_id),
n AS (SELECT cohort_date, count(*) AS cohort_users FROM f GROUP BY cohort_date)
SELECT cohort_date, CAST(day - cohort_date AS INTEGER) AS day_no, any_value(cohort_users) AS cohort_users,
       count(*) AS users, CAST(count(*) AS DOUBLE) / any_value(cohort_users) AS share
FROM d JOIN f USING (user_id) JOIN n USING (cohort_date) GROUP BY ALL
"""
