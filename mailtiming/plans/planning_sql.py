"""Reference SQL (DuckDB dialect) for the planning jobs at their default settings."""

from mailtiming.plans.scoring_sql import SEND_TIME_PROFILES_SQL

# Trigger payloads of the mail system, with the weekday and hour spliced in.
_WEEK_PAYLOAD = ("'<NONAME><PARAMS><PARAM NAME=\"PREFERRED_WEEKDAY\"><![CDATA[' || weekday || "
                 "']]></PARAM><PARAM NAME=\"PREFERRED_HOUR\"><![CDATA[' || hour || "
                 "']]></PARAM></PARAMS></NONAME>'")
_DAY_PAYLOAD = ("'<NONAME><PARAMS><PARAM NAME=\"PERFECT_HOUR\"><![CDATA[' || hour || "
                "']]></PARAM></PARAMS></NONAME>'")


def triggers_sql(mode: str, source: str = "trigger_requests", with_request: bool = True) -> str:
    days = 6 if mode == "week" else 0
    payload = _WEEK_PAYLOAD if mode == "week" else _DAY_PAYLOAD
    rid = "request_id, " if with_request else ""
    return f"""
SELECT {rid}campaign_id, start_ts, weekday, hour, 1 AS enabled, 0 AS req_confirm, 0 AS state,
       {payload} AS payload
FROM (
  SELECT r.*, CAST(r.start_date + d.d * INTERVAL 1 DAY + h.h * INTERVAL 1 HOUR AS TIMESTAMP) AS start_ts,
         CAST(dayofweek(r.start_date + d.d * INTERVAL 1 DAY) + 1 AS INTEGER) AS weekday,
         CAST(h.h AS INTEGER) AS hour
  FROM {source} r,
       (SELECT range AS d FROM range(0, {days + 1})) d,
       (SELECT range AS h FROM range(0, 24)) h
  WHERE lower(trim(r.mode)) = '{mode}' AND r.start_date IS NOT NULL
    AND r.start_hour <= r.end_hour AND h.h BETWEEN r.start_hour AND r.end_hour
)
"""


WEEKLY_TRIGGERS_SQL = triggers_sql("week")
DAILY_TRIGGERS_SQL = triggers_sql("day")

# First failing check of each request at 2026-12-01.
VALIDATE_TRIGGER_REQUESTS_SQL = """
SELECT request_id, reason IS NULL AS valid, reason FROM (
  SELECT r.request_id,
    CASE WHEN r.campaign_id <= 0 OR r.campaign_id NOT IN (SELECT campaign_id FROM campaigns) THEN 'campaign'
         WHEN r.start_date IS NULL THEN 'start_date'
         WHEN r.start_date <= DATE '2026-12-01' THEN 'past'
         WHEN lower(trim(r.mode)) IS NULL OR lower(trim(r.mode)) NOT IN ('week', 'day') THEN 'mode'
         WHEN r.start_hour > r.end_hour OR r.start_hour NOT BETWEEN 0 AND 23
              OR r.end_hour NOT BETWEEN 0 AND 23 THEN 'hours'
    END AS reason
  FROM trigger_requests r)
"""


def _planned(mode: str) -> str:
    return f"""(SELECT DISTINCT campaign_id, start_date, start_hour, end_hour, '{mode}' AS mode
  FROM trigger_requests r JOIN ({VALIDATE_TRIGGER_REQUESTS_SQL}) v USING (request_id)
  WHERE v.valid AND lower(trim(r.mode)) = '{mode}')"""


WEEKLY_TRIGGER_JOB_SQL = triggers_sql("week", _planned("week"), with_request=False)
DAILY_TRIGGER_JOB_SQL = triggers_sql("day", _planned("day"), with_request=False)

WEEKLY_RECIPIENTS_SQL = f"""
WITH p AS ({SEND_TIME_PROFILES_SQL}), t AS ({WEEKLY_TRIGGERS_SQL})
SELECT t.request_id, t.campaign_id, p.user_id, t.start_ts
FROM p JOIN t ON t.weekday = p.preferred_weekday AND t.hour = p.preferred_hour
"""

DAILY_RECIPIENTS_SQL = f"""
WITH p AS ({SEND_TIME_PROFILES_SQL}), t AS ({DAILY_TRIGGERS_SQL})
SELECT t.request_id, t.campaign_id, p.user_id, t.start_ts
FROM p JOIN t ON t.hour = p.best_hour
"""

WEEKLY_SEND_PLAN_SQL = f"""
WITH p AS ({SEND_TIME_PROFILES_SQL}), t AS ({WEEKLY_TRIGGER_JOB_SQL})
SELECT t.campaign_id, p.user_id, t.start_ts
FROM p JOIN t ON t.weekday = p.preferred_weekday AND t.hour = p.preferred_hour
"""

DAILY_SEND_PLAN_SQL = f"""
WITH p AS ({SEND_TIME_PROFILES_SQL}), t AS ({DAILY_TRIGGER_JOB_SQL})
SELECT t.campaign_id, p.user_id, t.start_ts
FROM p JOIN t ON t.hour = p.best_hour
"""

APPEND_TRIGGERS_SQL = f"""
WITH t AS ({triggers_sql("week", with_request=False)})
SELECT t.* FROM t, (SELECT range FROM range(2)) copies
"""

# Slot s = first 8 hex digits of md5('user:campaign:7') mod 91; day s // 13, hour 9 + s % 13.
RANDOM_SEND_SLOTS_SQL = """
WITH aud AS (
  SELECT s.user_id FROM subscribers s
  WHERE EXISTS (SELECT 1 FROM subscriber_locales l WHERE l.user_id = s.user_id AND l.country_id = 31)
    AND EXISTS (SELECT 1 FROM optin_prefs o
                WHERE o.user_id = s.user_id AND o.pref_id IS NOT NULL AND o.pref_id <> 3)
),
pairs AS (
  SELECT r.request_id, r.campaign_id, a.user_id, r.start_date,
         CAST(('0x' || substr(md5(a.user_id || ':' || r.campaign_id || ':7'), 1, 8)) AS BIGINT) % 91 AS s
  FROM aud a, trigger_requests r
  WHERE lower(trim(r.mode)) = 'week' AND r.start_date IS NOT NULL
)
SELECT request_id, campaign_id, user_id,
       CAST(start_date + (s // 13) * INTERVAL 1 DAY + (9 + s % 13) * INTERVAL 1 HOUR AS TIMESTAMP) AS start_ts
FROM pairs
"""

TRIGGER_COVERAGE_SQL = f"""
WITH p AS ({SEND_TIME_PROFILES_SQL})
SELECT r.request_id, r.campaign_id, (SELECT count(*) FROM p) AS profiles,
       (SELECT count(*) FROM p WHERE p.preferred_weekday IS NOT NULL
          AND p.preferred_hour BETWEEN r.start_hour AND r.end_hour) AS matched,
       (SELECT count(*) FROM p) - (SELECT count(*) FROM p WHERE p.preferred_weekday IS NOT NULL
          AND p.preferred_hour BETWEEN r.start_hour AND r.end_hour) AS unmatched
FROM trigger_requests r
WHERE lower(trim(r.mode)) = 'week' AND r.start_date IS NOT NULL AND r.start_hour <= r.end_hour
"""

# Promotions at matching trigger times; other kinds for everyone, at the time that a hash of user and campaign picks.
CAMPAIGN_SEND_CALENDAR_SQL = f"""
WITH p AS ({SEND_TIME_PROFILES_SQL}),
kinds AS (SELECT campaign_id, coalesce(kind = 'promo', false) AS targeted FROM campaigns),
r AS (SELECT * FROM {_planned("week")} UNION ALL SELECT * FROM {_planned("day")}),
times AS (
  SELECT r.*, k.targeted, d, h, CAST(start_date + d * INTERVAL 1 DAY + h * INTERVAL 1 HOUR AS TIMESTAMP) AS start_ts,
         row_number() OVER (PARTITION BY campaign_id, start_date, start_hour, end_hour, mode ORDER BY d, h) - 1 AS k,
         count(*) OVER (PARTITION BY campaign_id, start_date, start_hour, end_hour, mode) AS n
  FROM r JOIN kinds k USING (campaign_id),
       (SELECT range AS d FROM range(0, 7)) days, (SELECT range AS h FROM range(0, 24)) hours
  WHERE h BETWEEN start_hour AND end_hour AND (mode = 'week' OR d = 0)
)
SELECT DISTINCT campaign_id, user_id, start_ts, targeted
FROM times JOIN p ON CASE
  WHEN NOT targeted THEN k = CAST(('0x' || substr(md5(user_id || ':' || campaign_id || ':7'), 1, 8)) AS BIGINT) % n
  WHEN mode = 'week' THEN dayofweek(start_ts) + 1 = preferred_weekday AND h = preferred_hour
  ELSE h = best_hour END
"""
