"""Reference SQL (DuckDB dialect) for the report jobs at their default settings."""

from mailtiming.plans.scoring_sql import CELLS_CTE


def opens_cte(name: str, start: str) -> str:
    """Distinct opens after ``start`` up to 2026-12-01 of campaigns that have run."""
    return f"""
{name} AS (
  SELECT DISTINCT e.event_id, e.user_id, e.campaign_id, e.event_ts, c.run_ts
  FROM mail_events e JOIN campaigns c ON c.campaign_id = e.campaign_id
  WHERE e.probe_id < 0 AND c.run_ts IS NOT NULL AND c.run_ts <> TIMESTAMP '1900-01-01 00:00:00'
    AND e.event_ts > TIMESTAMP '{start}' AND e.event_ts <= TIMESTAMP '2026-12-01 00:00:00'
)"""


_HOURLY = """
SELECT campaign_id, CAST(year(event_ts) AS INTEGER) AS year, CAST(month(event_ts) AS INTEGER) AS month,
       CAST(day(event_ts) AS INTEGER) AS day, CAST(dayofweek(event_ts) + 1 AS INTEGER) AS weekday,
       CAST(hour(event_ts) AS INTEGER) AS hour, count(*) AS opens, {run} 
FROM op GROUP BY ALL ORDER BY year, month, day, hour, campaign_id LIMIT 1000
"""

CAMPAIGN_HOURLY_OPENS_SQL = ("WITH " + opens_cte("op", "2026-11-26 00:00:00") +
                             _HOURLY.format(run="min(run_ts) AS first_run_ts"))

CAMPAIGN_HOURLY_MEAN_RUN_SQL = (
    "WITH " + opens_cte("op", "2026-11-26 00:00:00") + ", rep AS (" +
    _HOURLY.format(run="make_timestamp(CAST(sum(epoch_us(run_ts)) // count(*) AS BIGINT)) AS mean_run_ts") +
    ") SELECT year, month, day, weekday, hour, opens, mean_run_ts FROM rep")

CAMPAIGN_SENT_COUNTS_SQL = (
    "WITH " + opens_cte("op", "2026-11-26 00:00:00") + ", rep AS (" +
    _HOURLY.format(run="min(run_ts) AS first_run_ts") + """),
sent AS (SELECT campaign_id, count(DISTINCT event_id) AS sent FROM mail_events WHERE probe_id = 0
         GROUP BY campaign_id)
SELECT rep.*, coalesce(sent.sent, 0) AS sent FROM rep LEFT JOIN sent USING (campaign_id)
""")

_HEAT = """
SELECT CAST(dayofweek(event_ts) + 1 AS INTEGER) AS weekday, CAST(hour(event_ts) AS INTEGER) AS hour,
       count(*) AS opens {extra}
FROM op WHERE user_id IN ({users}) GROUP BY 1, 2
"""

_LOCALE_USERS = "SELECT user_id FROM subscriber_locales WHERE country_id = 31"

OPEN_HEATMAP_BY_LOCALE_SQL = ("WITH " + opens_cte("op", "2026-11-11 00:00:00") +
                              _HEAT.format(extra="", users=_LOCALE_USERS))

OPEN_HEATMAP_BY_CUSTOMER_SQL = ("WITH " + opens_cte("op", "2026-11-11 00:00:00") + _HEAT.format(
    extra="", users="SELECT user_id FROM customer_accounts WHERE country_id = 31"))

OPEN_HEATMAP_MEAN_RUN_SQL = ("WITH " + opens_cte("op", "2026-11-11 00:00:00") + ", h AS (" + _HEAT.format(
    extra=", make_timestamp(CAST(sum(epoch_us(run_ts)) // count(*) AS BIGINT)) AS mean_run_ts",
    users=_LOCALE_USERS) + """)
SELECT weekday, hour, opens, mean_run_ts, CAST(dayofweek(mean_run_ts) + 1 AS INTEGER) AS mean_run_weekday
FROM h""")

SEGMENT_SLOT_COUNT_SQL = """
WITH n AS (
  SELECT user_id, count(DISTINCT event_id) AS n FROM mail_events
  WHERE probe_id < 0 AND dayofweek(event_ts) + 1 = 6 AND hour(event_ts) = 15
    AND event_ts > TIMESTAMP '2026-11-11 00:00:00' AND event_ts <= TIMESTAMP '2026-12-01 00:00:00'
    AND user_id IN (SELECT user_id FROM customer_accounts WHERE country_id = 31)
  GROUP BY user_id
)
SELECT s.user_id, coalesce(n.n, 0) AS segment1_count, s.updated_ts
FROM segment_targets s LEFT JOIN n USING (user_id)
"""

USER_SLOT_PROFILE_SQL = "WITH " + CELLS_CTE + """
SELECT user_id, weekday, hour, max(opens) AS opens FROM cells
WHERE user_id IN (6500000001, 7000000100) GROUP BY ALL
"""

REPEAT_SLOTS_SQL = "WITH " + CELLS_CTE + " SELECT DISTINCT weekday, hour FROM cells WHERE opens >= 2"

TOP_SLOT_SQL = ("WITH " + CELLS_CTE +
                " SELECT weekday, hour, count(*) AS cells FROM cells GROUP BY ALL"
                " ORDER BY cells DESC, weekday, hour LIMIT 1")

WEEKDAY_POPULARITY_SQL = ("WITH " + CELLS_CTE +
                          " SELECT weekday, count(*) AS cells, CAST(sum(hour) // count(*) AS INTEGER)"
                          " AS mean_hour FROM cells GROUP BY weekday ORDER BY cells DESC, weekday")

SLOT_POPULARITY_SQL = ("WITH " + CELLS_CTE +
                       " SELECT weekday, hour, count(*) AS cells FROM cells GROUP BY ALL"
                       " ORDER BY cells DESC, weekday, hour")

OPEN_CLIENT_MIX_SQL = """
SELECT CAST(dayofweek(event_ts) + 1 AS INTEGER) AS weekday, CAST(hour(event_ts) AS INTEGER) AS hour,
       count(*) FILTER (WHERE probe_id = -1) AS normal_opens,
       count(*) FILTER (WHERE probe_id = -2) AS proxy_opens,
       count(*) FILTER (WHERE probe_id < -2) AS other_opens,
       count(*) FILTER (WHERE probe_id = -2) / count(*) AS proxy_share
FROM (SELECT DISTINCT event_id, probe_id, event_ts FROM mail_events
      WHERE probe_id < 0 AND event_ts > TIMESTAMP '2026-11-11 00:00:00'
        AND event_ts <= TIMESTAMP '2026-12-01 00:00:00')
GROUP BY 1, 2
"""

LIST_SLOT_POPULARITY_SQL = """
SELECT list_id, weekday, hour, count(*) AS cells FROM (
  SELECT DISTINCT user_id, list_id, dayofweek(event_ts) + 1 AS weekday, hour(event_ts) AS hour
  FROM mail_events
  WHERE probe_id IS NOT NULL AND probe_id <> 0 AND list_id IS NOT NULL
    AND event_ts > TIMESTAMP '2026-09-02 00:00:00' AND event_ts <= TIMESTAMP '2026-12-01 00:00:00'
    AND user_id IN (SELECT user_id FROM subscribers))
GROUP BY ALL
"""
