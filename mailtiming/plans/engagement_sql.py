"""Reference SQL (DuckDB dialect) for the jobs on reading habits at their default settings."""

READING_SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, user_id, campaign_id, event_ts FROM mail_events WHERE probe_id <> 0),
marked AS (
  SELECT *, CASE WHEN event_ts - lag(event_ts) OVER w <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS new
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)),
numbered AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS session FROM marked)
SELECT user_id, min(event_ts) AS start_ts, max(event_ts) AS end_ts, count(*) AS events,
       count(DISTINCT campaign_id) AS campaigns
FROM numbered GROUP BY user_id, session
"""

OPEN_TIME_CURVE_SQL = """
WITH sends AS (
  SELECT user_id, campaign_id, min(event_ts) AS sent_ts FROM mail_events WHERE probe_id = 0 GROUP BY ALL
  HAVING min(event_ts) > TIMESTAMP '2026-09-02 00:00:00' AND min(event_ts) <= TIMESTAMP '2026-12-01 00:00:00'),
waited AS (
  SELECT s.*, (SELECT min(o.event_ts) FROM mail_events o WHERE o.user_id = s.user_id AND o.campaign_id = s.campaign_id
               AND o.probe_id < 0 AND o.event_ts >= s.sent_ts AND o.event_ts <= TIMESTAMP '2026-12-01 00:00:00') AS open_ts
  FROM sends s),
timed AS (
  SELECT c.kind, open_ts, CAST(floor(epoch(coalesce(open_ts, TIMESTAMP '2026-12-01 00:00:00') - sent_ts) / 3600) AS INTEGER) AS hours
  FROM waited LEFT JOIN campaigns c USING (campaign_id)),
steps AS (
  SELECT kind, hours, count(open_ts) AS opened,
         CAST(sum(count(*)) OVER (PARTITION BY kind ORDER BY hours DESC) AS BIGINT) AS at_risk
  FROM timed GROUP BY kind, hours)
SELECT kind, hours, at_risk, opened,
       1 - product(1 - opened / at_risk) OVER (PARTITION BY kind ORDER BY hours) AS open_share
FROM steps WHERE opened > 0
"""
