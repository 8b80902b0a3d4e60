"""Reference SQL (DuckDB dialect) for the final state of the streaming jobs."""

from mailtiming.plans.scoring_sql import (
    ENGAGEMENT_SUMMARY_SQL, SEND_TIME_PROFILES_SQL, SLOT_COUNTS_SQL,
)

STREAMING_EVENT_DEDUP_SQL = "SELECT DISTINCT * FROM mail_events"

STREAMING_SLOT_COUNTS_SQL = SLOT_COUNTS_SQL

STREAMING_CAMPAIGN_HOURLY_OPENS_SQL = """
SELECT e.campaign_id, CAST(e.event_ts AS DATE) AS event_date, CAST(hour(e.event_ts) AS INTEGER) AS hour,
       count(DISTINCT e.event_id) AS opens
FROM mail_events e JOIN campaigns c ON c.campaign_id = e.campaign_id
WHERE e.probe_id < 0 AND c.run_ts IS NOT NULL AND c.run_ts <> TIMESTAMP '1900-01-01 00:00:00'
GROUP BY 1, 2, 3
"""

STREAMING_LATE_ARRIVAL_MONITOR_SQL = """
SELECT date_trunc('hour', logged_ts) AS arrival_hour, count(*) AS arrivals,
       count(*) FILTER (WHERE logged_ts > event_ts + INTERVAL 24 HOUR) AS late
FROM (SELECT DISTINCT * FROM mail_events) GROUP BY 1
"""

STREAMING_PROFILE_REFRESH_SQL = SEND_TIME_PROFILES_SQL

STREAMING_ENGAGEMENT_COUNTER_SQL = ENGAGEMENT_SUMMARY_SQL
