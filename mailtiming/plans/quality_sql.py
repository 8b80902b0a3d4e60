"""Reference SQL (DuckDB dialect) for the quality and engagement jobs."""

from mailtiming.plans.scoring_sql import ENGAGEMENT_SUMMARY_SQL, audience_cte, cells_cte, qualified_cte

# Whole seconds from a to b, fractions dropped toward zero.
def _seconds(a: str, b: str) -> str:
    d = f"(epoch_us({b}) - epoch_us({a}))"
    return f"CASE WHEN {d} >= 0 THEN {d} // 1000000 ELSE -((-{d}) // 1000000) END"


_EVENTS = "(SELECT DISTINCT * FROM mail_events)"

LOAD_MAIL_EVENTS_SQL = f"""
SELECT DISTINCT event_id, user_id, list_id, campaign_id, probe_id, event_ts, logged_ts, agent,
       CAST(event_ts AS DATE) AS event_date
FROM mail_events
WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND campaign_id IS NOT NULL
  AND event_ts IS NOT NULL AND NOT coalesce(logged_ts < event_ts, false)
"""

STAGE_SUBSCRIBER_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows_read, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS rows_kept, "
    f"(SELECT count(*) FROM {t} WHERE user_id IS NULL) AS null_first"
    for t in ["subscribers", "subscriber_locales", "optin_prefs", "view_totals", "customer_accounts"])

LATE_ARRIVAL_SUMMARY_SQL = f"""
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS events,
       count(*) FILTER (WHERE logged_ts > event_ts + INTERVAL 24 HOUR) AS late,
       max({_seconds("event_ts", "logged_ts")}) AS max_delay_seconds
FROM {_EVENTS} e GROUP BY 1
"""

ORPHAN_EVENT_REPORT_SQL = f"""
WITH e AS {_EVENTS},
f AS (
  SELECT e.event_id,
    e.user_id NOT IN (SELECT user_id FROM subscribers) AS unknown_user,
    c.campaign_id IS NULL AS unknown_campaign,
    e.list_id IS NOT NULL AND e.list_id NOT IN (SELECT list_id FROM mailing_lists) AS unknown_list,
    e.list_id IS NULL AS null_list,
    e.probe_id IS NULL AS null_kind,
    e.list_id IS NOT NULL AND c.campaign_id IS NOT NULL AND e.list_id <> c.list_id AS list_mismatch
  FROM e LEFT JOIN campaigns c ON c.campaign_id = e.campaign_id
)
SELECT 'unknown_user' AS check_name, count(*) FILTER (WHERE unknown_user) AS events FROM f
UNION ALL SELECT 'unknown_campaign', count(*) FILTER (WHERE unknown_campaign) FROM f
UNION ALL SELECT 'unknown_list', count(*) FILTER (WHERE unknown_list) FROM f
UNION ALL SELECT 'null_list', count(*) FILTER (WHERE null_list) FROM f
UNION ALL SELECT 'null_kind', count(*) FILTER (WHERE null_kind) FROM f
UNION ALL SELECT 'list_mismatch', count(*) FILTER (WHERE list_mismatch) FROM f
"""

HOURLY_ACTIVITY_ROLLUP_SQL = f"""
SELECT CAST(event_ts AS DATE) AS event_date, CAST(hour(event_ts) AS INTEGER) AS hour, list_id,
       count(*) FILTER (WHERE probe_id = 0) AS sends, count(*) FILTER (WHERE probe_id < 0) AS opens,
       count(*) FILTER (WHERE probe_id > 0) AS clicks, count(*) FILTER (WHERE probe_id IS NULL) AS unknown
FROM {_EVENTS} e GROUP BY 1, 2, 3
"""

ENGAGEMENT_RECONCILIATION_SQL = f"""
WITH c AS ({ENGAGEMENT_SUMMARY_SQL})
SELECT coalesce(v.user_id, c.user_id) AS user_id, v.mails_viewed AS external,
       coalesce(c.mails_viewed, 0) AS computed,
       coalesce(v.mails_viewed >= 3, false) = (coalesce(c.mails_viewed, 0) >= 3) AS agree
FROM view_totals v FULL OUTER JOIN c ON c.user_id = v.user_id
"""

_RAN = ("SELECT campaign_id, run_ts FROM campaigns WHERE run_ts IS NOT NULL "
        "AND run_ts <> TIMESTAMP '1900-01-01 00:00:00'")

CAMPAIGN_OPEN_RATES_SQL = f"""
WITH r AS ({_RAN}),
s AS (
  SELECT campaign_id,
         count(DISTINCT user_id) FILTER (WHERE probe_id = 0) AS recipients,
         count(DISTINCT user_id) FILTER (WHERE probe_id < 0) AS openers,
         count(DISTINCT event_id) FILTER (WHERE probe_id < 0) AS opens,
         count(DISTINCT user_id) FILTER (WHERE probe_id > 0) AS clickers
  FROM mail_events GROUP BY campaign_id
)
SELECT r.campaign_id, coalesce(recipients, 0) AS recipients, coalesce(openers, 0) AS openers,
       coalesce(opens, 0) AS opens, coalesce(clickers, 0) AS clickers,
       CASE WHEN coalesce(recipients, 0) > 0 THEN openers / recipients END AS open_rate
FROM r LEFT JOIN s USING (campaign_id)
"""

OPEN_DELAY_BY_CAMPAIGN_SQL = f"""
WITH f AS (
  SELECT e.campaign_id, e.user_id, {_seconds("r.run_ts", "min(e.event_ts)")} AS delay
  FROM mail_events e JOIN ({_RAN}) r USING (campaign_id)
  WHERE e.probe_id < 0 GROUP BY e.campaign_id, e.user_id, r.run_ts
),
k AS (
  SELECT campaign_id, delay, row_number() OVER (PARTITION BY campaign_id ORDER BY delay) AS rn,
         count(*) OVER (PARTITION BY campaign_id) AS n
  FROM f
)
SELECT campaign_id, n AS openers, delay AS median_delay_seconds FROM k WHERE rn = CAST(ceil(n / 2) AS BIGINT)
"""

AUDIENCE_FUNNEL_SQL = f"""
WITH ca AS (
  SELECT l.country_id, s.user_id FROM subscribers s JOIN subscriber_locales l ON l.user_id = s.user_id
  WHERE l.country_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM optin_prefs o WHERE o.user_id = s.user_id AND o.pref_id IS NOT NULL AND o.pref_id <> 3)
  GROUP BY 1, 2
),
anyone AS (SELECT DISTINCT user_id FROM ca),
{qualified_cte("qual", "anyone", "2026-09-02 00:00:00", "2026-12-01 00:00:00").strip()},
{cells_cte("cells", "qual").strip()},
per AS (
  SELECT ca.country_id, count(*) AS audience,
         count(*) FILTER (WHERE ca.user_id IN (SELECT user_id FROM view_totals WHERE mails_viewed >= 3)) AS engaged,
         count(*) FILTER (WHERE ca.user_id IN (SELECT user_id FROM cells)) AS scored
  FROM ca GROUP BY 1
)
SELECT c.country_id, coalesce(audience, 0) AS audience, coalesce(engaged, 0) AS engaged,
       coalesce(scored, 0) AS scored, coalesce(audience, 0) - coalesce(scored, 0) AS defaulted
FROM (SELECT DISTINCT country_id FROM subscriber_locales WHERE country_id IS NOT NULL) c
LEFT JOIN per USING (country_id)
"""


def _profiles_at(suffix: str, start: str, end: str) -> str:
    """Strongest-pick profiles of country 31 at ``end`` as CTEs ending in ``prof{suffix}``."""
    q, c = f"qual{suffix}", f"cells{suffix}"
    return f"""{qualified_cte(q, "aud", start, end).strip()},
{cells_cte(c, q).strip()},
pc{suffix} AS (SELECT user_id, weekday, hour FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY opens DESC, weekday, hour) rn FROM {c}) WHERE rn = 1),
ph{suffix} AS (SELECT user_id, hour FROM (
  SELECT user_id, hour, row_number() OVER (PARTITION BY user_id ORDER BY max(opens) DESC, hour) rn
  FROM {c} GROUP BY 1, 2) WHERE rn = 1),
ds{suffix} AS (SELECT weekday, hour FROM {c} GROUP BY 1, 2 ORDER BY count(*) DESC, weekday, hour LIMIT 1),
dh{suffix} AS (SELECT hour FROM {c} GROUP BY 1 ORDER BY count(*) DESC, hour LIMIT 1),
prof{suffix} AS (
  SELECT a.user_id,
    CASE WHEN pc.user_id IS NULL THEN (SELECT weekday FROM ds{suffix}) ELSE pc.weekday END AS preferred_weekday,
    CASE WHEN pc.user_id IS NULL THEN (SELECT hour FROM ds{suffix}) ELSE pc.hour END AS preferred_hour,
    CASE WHEN pc.user_id IS NULL THEN (SELECT hour FROM dh{suffix}) ELSE ph.hour END AS best_hour,
    pc.user_id IS NULL AS has_default
  FROM aud a LEFT JOIN pc{suffix} pc USING (user_id) LEFT JOIN ph{suffix} ph USING (user_id))"""


PROFILE_CHANGES_SQL = f"""
WITH {audience_cte().strip()},
{_profiles_at("_old", "2026-08-03 00:00:00", "2026-11-01 00:00:00")},
{_profiles_at("_new", "2026-09-02 00:00:00", "2026-12-01 00:00:00")}
SELECT coalesce(o.user_id, n.user_id) AS user_id, o.preferred_weekday AS old_weekday,
       o.preferred_hour AS old_hour, n.preferred_weekday AS new_weekday, n.preferred_hour AS new_hour,
       CASE WHEN o.user_id IS NULL THEN 'new' WHEN n.user_id IS NULL THEN 'gone'
            WHEN o.preferred_weekday IS DISTINCT FROM n.preferred_weekday
              OR o.preferred_hour IS DISTINCT FROM n.preferred_hour THEN 'changed' ELSE 'same' END AS status
FROM prof_old o FULL OUTER JOIN prof_new n ON o.user_id = n.user_id
"""

SEND_TIME_BACKTEST_SQL = f"""
WITH {audience_cte().strip()},
{_profiles_at("_old", "2026-08-03 00:00:00", "2026-11-01 00:00:00")},
later AS (
  SELECT DISTINCT event_id, user_id, event_ts FROM mail_events
  WHERE probe_id IS NOT NULL AND probe_id <> 0 AND list_id = 1
    AND event_ts > TIMESTAMP '2026-11-01 00:00:00' AND event_ts <= TIMESTAMP '2026-12-01 00:00:00'
)
SELECT p.user_id, p.has_default, count(l.event_id) AS events,
       count(l.event_id) FILTER (WHERE dayofweek(l.event_ts) + 1 = p.preferred_weekday
                                   AND hour(l.event_ts) = p.preferred_hour) AS hits,
       CASE WHEN count(l.event_id) > 0 THEN
         (count(l.event_id) FILTER (WHERE dayofweek(l.event_ts) + 1 = p.preferred_weekday
                                      AND hour(l.event_ts) = p.preferred_hour)) / count(l.event_id) END AS hit_rate
FROM prof_old p LEFT JOIN later l USING (user_id)
GROUP BY p.user_id, p.has_default
"""


def _lookback_sql(days: int) -> str:
    """One lookback's row, from the CTEs of its profiles and the later events."""
    slot = "dayofweek(l.event_ts) + 1 = {0}weekday AND hour(l.event_ts) = {0}hour"
    hits = f"count(l.event_id) FILTER (WHERE {slot.format('p.preferred_')})"
    default_hits = f"count(l.event_id) FILTER (WHERE {slot.format('d.')})"
    return f"""SELECT {days} AS lookback_days,
  (SELECT count(*) FROM prof_{days} WHERE NOT has_default) AS scored, count(l.event_id) AS events,
  {hits} AS hits, {default_hits} AS default_hits,
  CASE WHEN count(l.event_id) > 0 THEN {hits} / count(l.event_id) END AS hit_rate,
  CASE WHEN count(l.event_id) > 0 THEN {default_hits} / count(l.event_id) END AS default_hit_rate
FROM prof_{days} p JOIN later l USING (user_id) LEFT JOIN ds_{days} d ON true"""


LOOKBACK_COMPARISON_SQL = f"""
WITH {audience_cte().strip()},
{_profiles_at("_30", "2026-10-02 00:00:00", "2026-11-01 00:00:00")},
{_profiles_at("_60", "2026-09-02 00:00:00", "2026-11-01 00:00:00")},
{_profiles_at("_90", "2026-08-03 00:00:00", "2026-11-01 00:00:00")},
later AS (
  SELECT DISTINCT event_id, user_id, event_ts FROM mail_events
  WHERE probe_id IS NOT NULL AND probe_id <> 0 AND list_id = 1
    AND event_ts > TIMESTAMP '2026-11-01 00:00:00' AND event_ts <= TIMESTAMP '2026-12-01 00:00:00'
)
{" UNION ALL ".join(_lookback_sql(days) for days in (30, 60, 90))}
"""

CAMPAIGN_SEND_TIMES_SQL = f"""
WITH s AS (
  SELECT campaign_id, min(event_ts) AS first_send_ts, max(event_ts) AS last_send_ts
  FROM mail_events WHERE probe_id = 0 GROUP BY campaign_id
),
c AS (SELECT campaign_id, nullif(run_ts, TIMESTAMP '1900-01-01 00:00:00') AS run_ts FROM campaigns)
SELECT c.campaign_id, run_ts, first_send_ts, last_send_ts, {_seconds("run_ts", "first_send_ts")} AS lag_seconds
FROM c LEFT JOIN s USING (campaign_id)
"""

# A send is opened if some open came within 72 hours and before the user's next send of the campaign.
OPEN_RATE_BY_SEND_SLOT_SQL = """
WITH s AS (SELECT DISTINCT user_id, campaign_id, event_ts AS st FROM mail_events WHERE probe_id = 0),
n AS (SELECT *, lead(st) OVER (PARTITION BY user_id, campaign_id ORDER BY st) AS next_st FROM s),
o AS (
  SELECT n.user_id, n.campaign_id, n.st, count(e.event_id) > 0 AS is_opened
  FROM n LEFT JOIN mail_events e
    ON e.user_id = n.user_id AND e.campaign_id = n.campaign_id AND e.probe_id < 0 AND e.event_ts >= n.st
   AND e.event_ts <= n.st + INTERVAL 72 HOUR AND (n.next_st IS NULL OR e.event_ts < n.next_st)
  WHERE n.st > TIMESTAMP '2026-09-02 00:00:00' AND n.st <= TIMESTAMP '2026-11-28 00:00:00'
  GROUP BY 1, 2, 3
)
SELECT c.kind, CAST(dayofweek(st) + 1 AS INTEGER) AS weekday, CAST(hour(st) AS INTEGER) AS hour, count(*) AS sends,
       count(*) FILTER (WHERE is_opened) AS opened, count(*) FILTER (WHERE is_opened) / count(*) AS open_rate
FROM o LEFT JOIN campaigns c USING (campaign_id) GROUP BY 1, 2, 3
"""

ERASE_REMOVED_SUBSCRIBERS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, "
    "count(*) FILTER (WHERE user_id IN (SELECT user_id FROM subscribers WHERE state > 18)) AS rows_removed, "
    "count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM subscribers WHERE state > 18)) AS rows_kept "
    f"FROM {t}"
    for t in ["subscribers", "subscriber_locales", "optin_prefs", "view_totals", "customer_accounts",
              "segment_targets", "mail_events"])


_HISTORY_WEEKS = ["2026-10-04", "2026-10-11", "2026-10-18", "2026-10-25", "2026-11-01",
                  "2026-11-08", "2026-11-15", "2026-11-22", "2026-11-29"]


def _history_sql(dates: list[str]) -> str:
    """Profiles at each of the dates, each with its own 90-day window."""
    import datetime as _dt
    parts = []
    for w in dates:
        end = f"{w} 00:00:00"
        start = (_dt.date.fromisoformat(w) - _dt.timedelta(days=90)).isoformat() + " 00:00:00"
        parts.append(f"""SELECT TIMESTAMP '{end}' AS as_of, * FROM (
  WITH {audience_cte().strip()},
  {_profiles_at("", start, end)}
  SELECT user_id, preferred_weekday, preferred_hour, best_hour, has_default FROM prof)""")
    return "\nUNION ALL\n".join(parts)


WEEKLY_PROFILE_HISTORY_SQL = _history_sql(_HISTORY_WEEKS)

_NIGHTS = [f"2026-11-{day:02}" for day in range(2, 31)] + ["2026-12-01"]

# A version begins on each night whose profile differs from that of the night before.
PROFILE_VERSIONS_SQL = f"""
WITH nightly AS ({_history_sql(_NIGHTS)}),
marked AS (
  SELECT *, row(preferred_weekday, preferred_hour, best_hour, has_default)
            IS DISTINCT FROM lag(row(preferred_weekday, preferred_hour, best_hour, has_default)) OVER w AS begins
  FROM nightly WINDOW w AS (PARTITION BY user_id ORDER BY as_of))
SELECT user_id, as_of AS from_ts, lead(as_of) OVER (PARTITION BY user_id ORDER BY as_of) AS to_ts,
       preferred_weekday, preferred_hour, best_hour, has_default
FROM marked WHERE begins
"""

PROFILE_STABILITY_SQL = f"""
WITH h AS ({WEEKLY_PROFILE_HISTORY_SQL}),
s AS (
  SELECT user_id, as_of, preferred_weekday, preferred_hour,
         lag(preferred_weekday) OVER (PARTITION BY user_id ORDER BY as_of) AS pw,
         lag(preferred_hour) OVER (PARTITION BY user_id ORDER BY as_of) AS ph
  FROM h WHERE NOT has_default
),
agg AS (
  SELECT user_id, count(*) AS scored_weeks,
         count(DISTINCT (preferred_weekday, preferred_hour)) AS distinct_slots,
         count(*) FILTER (WHERE pw IS NOT NULL AND (pw <> preferred_weekday OR ph <> preferred_hour)) AS changes
  FROM s GROUP BY user_id
)
SELECT w.user_id, w.weeks, coalesce(a.scored_weeks, 0) AS scored_weeks,
       coalesce(a.distinct_slots, 0) AS distinct_slots, coalesce(a.changes, 0) AS changes
FROM (SELECT user_id, count(*) AS weeks FROM h GROUP BY user_id) w LEFT JOIN agg a USING (user_id)
"""

# The table after merging the cells of each night from 2026-11-24 to 2026-12-01 in order.
def _nightly_sql() -> str:
    import datetime as _dt
    nights = [_dt.date(2026, 11, 24) + _dt.timedelta(days=i) for i in range(8)]
    ctes = [audience_cte().strip()]
    unions = []
    for i, n in enumerate(nights):
        start = (n - _dt.timedelta(days=90)).isoformat() + " 00:00:00"
        end = n.isoformat() + " 00:00:00"
        ctes.append(qualified_cte(f"q{i}", "aud", start, end).strip())
        ctes.append(cells_cte(f"c{i}", f"q{i}").strip())
        unions.append(f"SELECT *, TIMESTAMP '{end}' AS night FROM c{i}")
    return "WITH " + ",\n".join(ctes) + """,
allc AS (""" + " UNION ALL ".join(unions) + """)
SELECT user_id, list_id, weekday, hour, arg_max(opens, night) AS opens, min(night) AS created_ts,
       CASE WHEN max(night) > min(night) THEN max(night) END AS modified_ts
FROM allc GROUP BY user_id, list_id, weekday, hour
"""


NIGHTLY_SLOT_COUNT_MERGE_SQL = _nightly_sql()

# Sends of November against profiles scored at 2026-11-01: opened within 72 hours.
SEND_SLOT_UPLIFT_SQL = f"""
WITH {audience_cte().strip()},
{_profiles_at("_old", "2026-08-03 00:00:00", "2026-11-01 00:00:00")},
sends AS (
  SELECT user_id, campaign_id, min(event_ts) AS st FROM mail_events
  WHERE probe_id = 0 AND event_ts > TIMESTAMP '2026-11-01 00:00:00'
    AND event_ts <= TIMESTAMP '2026-11-28 00:00:00'
  GROUP BY 1, 2
),
fo AS (
  SELECT s.user_id, s.campaign_id, s.st, min(o.event_ts) AS first_open
  FROM sends s LEFT JOIN mail_events o
    ON o.user_id = s.user_id AND o.campaign_id = s.campaign_id AND o.probe_id < 0 AND o.event_ts >= s.st
  GROUP BY 1, 2, 3
),
per AS (
  SELECT CASE WHEN dayofweek(fo.st) + 1 = p.preferred_weekday AND hour(fo.st) = p.preferred_hour
              THEN 'preferred' ELSE 'other' END AS arm,
         count(*) AS sends,
         count(*) FILTER (WHERE fo.first_open <= fo.st + INTERVAL 72 HOUR) AS opened
  FROM fo JOIN prof_old p USING (user_id) GROUP BY 1
)
SELECT a.arm, coalesce(per.sends, 0) AS sends, coalesce(per.opened, 0) AS opened,
       CASE WHEN per.sends > 0 THEN per.opened / per.sends END AS open_rate
FROM (VALUES ('preferred'), ('other')) a(arm) LEFT JOIN per USING (arm)
"""

MERGE_DUPLICATE_SUBSCRIBERS_SQL = """
SELECT user_id, kept_user_id FROM (
  SELECT user_id, min(user_id) OVER (PARTITION BY lower(trim(email, ' '))) AS kept_user_id
  FROM subscribers WHERE trim(email, ' ') <> '')
WHERE user_id <> kept_user_id
"""

# Mailings and opened ones per distance from the best hour, without what resampling adds.
TIMED_MAILINGS_SQL = f"""
WITH {audience_cte().strip()},
{_profiles_at("", "2026-08-03 00:00:00", "2026-11-01 00:00:00")},
sends AS (
  SELECT user_id, campaign_id, min(event_ts) AS sent_ts FROM mail_events WHERE probe_id = 0 GROUP BY ALL
  HAVING min(event_ts) > TIMESTAMP '2026-11-01 00:00:00' AND min(event_ts) <= TIMESTAMP '2026-11-28 00:00:00'),
timed AS (
  SELECT abs(hour(sent_ts) - best_hour) AS apart,
         EXISTS (SELECT 1 FROM mail_events o WHERE o.user_id = s.user_id AND o.campaign_id = s.campaign_id AND o.probe_id < 0
                 AND o.event_ts BETWEEN s.sent_ts AND s.sent_ts + INTERVAL 72 HOUR) AS opened
  FROM sends s JOIN prof p USING (user_id) WHERE NOT p.has_default)
SELECT least(apart, 24 - apart) AS hours_off, count(*) AS mailings, count(*) FILTER (WHERE opened) AS opened
FROM timed GROUP BY 1
"""

SEND_CONTEXT_SQL = """
WITH s AS (SELECT DISTINCT user_id, campaign_id, event_ts AS sent_ts FROM mail_events WHERE probe_id = 0),
n AS (SELECT *, lead(sent_ts) OVER (PARTITION BY user_id, campaign_id ORDER BY sent_ts) AS next_ts FROM s),
o AS (
  SELECT n.user_id, n.campaign_id, n.sent_ts, count(e.event_id) > 0 AS opened
  FROM n LEFT JOIN mail_events e
    ON e.user_id = n.user_id AND e.campaign_id = n.campaign_id AND e.probe_id < 0 AND e.event_ts >= n.sent_ts
   AND e.event_ts <= n.sent_ts + INTERVAL 72 HOUR AND (n.next_ts IS NULL OR e.event_ts < n.next_ts)
  GROUP BY 1, 2, 3),
e AS (SELECT DISTINCT event_id, user_id, probe_id, event_ts, logged_ts FROM mail_events WHERE probe_id <= 0)
SELECT o.user_id, o.campaign_id, o.sent_ts,
       count(*) FILTER (WHERE e.probe_id = 0 AND e.event_ts > o.sent_ts - INTERVAL 7 DAY) AS mails_7d,
       count(*) FILTER (WHERE e.probe_id < 0 AND e.event_ts > o.sent_ts - INTERVAL 90 DAY) AS opens_90d,
       count(*) FILTER (WHERE e.probe_id < 0 AND e.event_ts > o.sent_ts - INTERVAL 90 DAY
         AND dayofweek(e.event_ts) = dayofweek(o.sent_ts) AND hour(e.event_ts) = hour(o.sent_ts)) AS slot_opens,
       max(e.event_ts) FILTER (WHERE e.probe_id < 0) AS last_open_ts,
       CASE WHEN o.sent_ts <= TIMESTAMP '2026-11-28 00:00:00' THEN o.opened END AS opened
FROM o LEFT JOIN e ON e.user_id = o.user_id AND e.event_ts < o.sent_ts AND e.logged_ts <= o.sent_ts
GROUP BY o.user_id, o.campaign_id, o.sent_ts, o.opened
"""
