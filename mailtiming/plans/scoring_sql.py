"""Reference SQL (DuckDB dialect) for the scoring jobs at their default settings.

Each constant states what a job returns, written independently of the
DataFrame code (window ranks where the code packs keys), over views named
after the input tables. Tests compare the jobs with these statements.
Weekdays add one to DuckDB's ``dayofweek`` (Sunday = 0) to get Sunday = 1.
"""


def audience_cte(name: str = "aud", countries: str = "31") -> str:
    """Audience of the countries: a locale row of one of them and an opt-in
    whose preference is set and is not 3; the smallest such locale."""
    return f"""
{name} AS (
  SELECT s.user_id, min(l.locale_id) AS locale_id
  FROM subscribers s
  JOIN subscriber_locales l ON l.user_id = s.user_id AND l.country_id IN ({countries})
  WHERE EXISTS (SELECT 1 FROM optin_prefs o
                WHERE o.user_id = s.user_id AND o.pref_id IS NOT NULL AND o.pref_id <> 3)
  GROUP BY s.user_id
)"""


def qualified_cte(name: str, aud: str, start: str, end: str) -> str:
    """Distinct non-send events of list 1 in (start, end] by engaged members."""
    return f"""
{name} AS (
  SELECT DISTINCT event_id, user_id, list_id, campaign_id, probe_id, event_ts
  FROM mail_events
  WHERE probe_id IS NOT NULL AND probe_id <> 0 AND list_id = 1
    AND event_ts > TIMESTAMP '{start}' AND event_ts <= TIMESTAMP '{end}'
    AND user_id IN (SELECT user_id FROM {aud})
    AND user_id IN (SELECT user_id FROM view_totals WHERE mails_viewed >= 3)
)"""


def cells_cte(name: str, qual: str) -> str:
    """Distinct events per user, list, weekday and hour."""
    return f"""
{name} AS (
  SELECT user_id, list_id, CAST(dayofweek(event_ts) + 1 AS INTEGER) AS weekday,
         CAST(hour(event_ts) AS INTEGER) AS hour, count(*) AS opens
  FROM {qual} GROUP BY ALL
)"""


AUDIENCE_CTE = audience_cte()
QUALIFIED_CTE = AUDIENCE_CTE + "," + qualified_cte(
    "qual", "aud", "2026-09-02 00:00:00", "2026-12-01 00:00:00")
CELLS_CTE = QUALIFIED_CTE + "," + cells_cte("cells", "qual")

STRONGEST_CTE = CELLS_CTE + """,
top_cell AS (
  SELECT user_id, weekday, hour FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY opens DESC, weekday, hour) AS rn
    FROM cells) WHERE rn = 1
),
top_hour AS (
  SELECT user_id, hour FROM (
    SELECT user_id, hour,
           row_number() OVER (PARTITION BY user_id ORDER BY max(opens) DESC, hour) AS rn
    FROM cells GROUP BY user_id, hour) WHERE rn = 1
),
prefs AS (
  SELECT c.user_id, c.weekday AS preferred_weekday, c.hour AS preferred_hour, h.hour AS best_hour
  FROM top_cell c JOIN top_hour h USING (user_id)
)"""

DEFAULTS_CTE = """,
dslot AS (
  SELECT weekday, hour FROM cells GROUP BY weekday, hour
  ORDER BY count(*) DESC, weekday, hour LIMIT 1
),
dhour AS (
  SELECT hour FROM cells GROUP BY hour ORDER BY count(*) DESC, hour LIMIT 1
)"""

PROFILES_SELECT = """
SELECT a.user_id, CAST(1 AS BIGINT) AS list_id, a.locale_id,
       CAST(coalesce(p.preferred_weekday, (SELECT weekday FROM dslot)) AS INTEGER) AS preferred_weekday,
       CAST(CASE WHEN p.user_id IS NULL THEN (SELECT hour FROM dslot) ELSE p.preferred_hour END AS INTEGER) AS preferred_hour,
       CAST(CASE WHEN p.user_id IS NULL THEN (SELECT hour FROM dhour) ELSE p.best_hour END AS INTEGER) AS best_hour,
       p.user_id IS NULL AS has_default,
       TIMESTAMP '2026-12-01 00:00:00' AS created_ts,
       TIMESTAMP '2026-12-01 00:00:00' AS modified_ts
FROM aud a LEFT JOIN prefs p USING (user_id)
"""

SEND_TIME_PROFILES_SQL = "WITH " + STRONGEST_CTE + DEFAULTS_CTE + PROFILES_SELECT

# The legacy ascending ranking: the weekday whose peak cell
# is lowest, the lowest cell on that weekday, the hour whose peak is lowest.
WEAKEST_PROFILES_SQL = "WITH " + CELLS_CTE + """,
wd AS (
  SELECT user_id, weekday FROM (
    SELECT user_id, weekday,
           row_number() OVER (PARTITION BY user_id ORDER BY max(opens), weekday) AS rn
    FROM cells GROUP BY user_id, weekday) WHERE rn = 1
),
wh AS (
  SELECT user_id, weekday, hour FROM (
    SELECT c.user_id, c.weekday, c.hour,
           row_number() OVER (PARTITION BY c.user_id ORDER BY max(c.opens), c.hour) AS rn
    FROM cells c JOIN wd USING (user_id, weekday) GROUP BY c.user_id, c.weekday, c.hour)
  WHERE rn = 1
),
bh AS (
  SELECT user_id, hour FROM (
    SELECT user_id, hour, row_number() OVER (PARTITION BY user_id ORDER BY max(opens), hour) AS rn
    FROM cells GROUP BY user_id, hour) WHERE rn = 1
),
prefs AS (
  SELECT wh.user_id, wh.weekday AS preferred_weekday, wh.hour AS preferred_hour, bh.hour AS best_hour
  FROM wh JOIN bh USING (user_id)
)""" + DEFAULTS_CTE + PROFILES_SELECT

AUDIENCE_SQL = "WITH " + AUDIENCE_CTE + " SELECT user_id, locale_id FROM aud"

# Countries 31 and 47, one row per user with the smallest locale of either.
AUDIENCE_MULTI_COUNTRY_SQL = "WITH " + audience_cte("multi", "31, 47") + " SELECT * FROM multi"

ENROLLED_PROFILES_SQL = "WITH " + AUDIENCE_CTE + "," + audience_cte("multi", "31, 47") + """
SELECT user_id, CAST(1 AS BIGINT) AS list_id, locale_id, CAST(NULL AS INTEGER) AS preferred_weekday,
       CAST(NULL AS INTEGER) AS preferred_hour, CAST(NULL AS INTEGER) AS best_hour,
       CAST(NULL AS BOOLEAN) AS has_default, TIMESTAMP '2026-11-01 00:00:00' AS created_ts,
       CAST(NULL AS TIMESTAMP) AS modified_ts
FROM aud
UNION ALL
SELECT user_id, 1, locale_id, NULL, NULL, NULL, NULL, TIMESTAMP '2026-12-01 00:00:00', NULL
FROM multi WHERE user_id NOT IN (SELECT user_id FROM aud)
"""

ENGAGEMENT_SUMMARY_SQL = """
SELECT user_id, count(DISTINCT campaign_id) AS mails_viewed
FROM mail_events
WHERE probe_id < 0
  AND event_ts > TIMESTAMP '2026-09-02 00:00:00' AND event_ts <= TIMESTAMP '2026-12-01 00:00:00'
GROUP BY user_id
"""

QUALIFIED_ACTIVITY_SQL = "WITH " + QUALIFIED_CTE + " SELECT * FROM qual"

SLOT_COUNTS_SQL = "WITH " + CELLS_CTE + " SELECT * FROM cells"

PREFERRED_WEEKDAY_SQL = "WITH " + STRONGEST_CTE + " SELECT user_id, preferred_weekday FROM prefs"

PREFERRED_HOUR_SQL = ("WITH " + STRONGEST_CTE +
                      " SELECT user_id, preferred_weekday, preferred_hour FROM prefs")

BEST_HOUR_SQL = "WITH " + STRONGEST_CTE + " SELECT user_id, best_hour FROM prefs"

DEFAULT_SLOT_SQL = ("WITH " + CELLS_CTE + DEFAULTS_CTE +
                    " SELECT (SELECT weekday FROM dslot) AS weekday, (SELECT hour FROM dslot) AS hour")

DEFAULT_HOUR_SQL = ("WITH " + CELLS_CTE + DEFAULTS_CTE +
                    " SELECT (SELECT hour FROM dhour) AS hour")

APPLIED_PROFILES_SQL = "WITH " + STRONGEST_CTE + """
SELECT a.user_id, CAST(1 AS BIGINT) AS list_id, a.locale_id,
       p.preferred_weekday, p.preferred_hour, p.best_hour,
       CASE WHEN p.user_id IS NOT NULL THEN false END AS has_default,
       TIMESTAMP '2026-12-01 00:00:00' AS created_ts,
       CASE WHEN p.user_id IS NOT NULL THEN TIMESTAMP '2026-12-01 00:00:00' END AS modified_ts
FROM aud a LEFT JOIN prefs p USING (user_id)
"""

# The tenant list named crm.NLX_members, compared without case or trailing blanks.
RESOLVE_LIST_SQL = """
SELECT list_id FROM mailing_lists WHERE lower(rtrim(table_name)) = 'crm.nlx_members'
"""

PURGED_PROFILES_SQL = ("WITH " + STRONGEST_CTE + DEFAULTS_CTE + ", prof AS (" + PROFILES_SELECT +
                       ") SELECT * FROM prof WHERE user_id NOT IN "
                       "(SELECT user_id FROM subscribers WHERE state > 18)")

SLOT_COUNTS_EXCLUDING_KINDS_SQL = "WITH " + QUALIFIED_CTE + """
SELECT user_id, list_id, CAST(dayofweek(event_ts) + 1 AS INTEGER) AS weekday,
       CAST(hour(event_ts) AS INTEGER) AS hour, count(*) AS opens
FROM qual
WHERE campaign_id NOT IN (SELECT campaign_id FROM campaigns WHERE kind = 'service')
GROUP BY ALL
"""

# The stepwise merge: cells at 2026-11-01 stored, then the 2026-12-01 cells merged in.
_CELLS_AT_NOV = (qualified_cte("qual_nov", "aud", "2026-08-03 00:00:00", "2026-11-01 00:00:00")
                 + "," + cells_cte("cells_nov", "qual_nov"))

UPSERT_SLOT_COUNTS_SQL = "WITH " + CELLS_CTE + "," + _CELLS_AT_NOV + """
SELECT coalesce(f.user_id, t.user_id) AS user_id, coalesce(f.list_id, t.list_id) AS list_id,
       coalesce(f.weekday, t.weekday) AS weekday, coalesce(f.hour, t.hour) AS hour,
       coalesce(f.opens, t.opens) AS opens,
       CASE WHEN t.user_id IS NOT NULL THEN TIMESTAMP '2026-11-01 00:00:00'
            ELSE TIMESTAMP '2026-12-01 00:00:00' END AS created_ts,
       CASE WHEN t.user_id IS NOT NULL AND f.user_id IS NOT NULL
            THEN TIMESTAMP '2026-12-01 00:00:00' END AS modified_ts
FROM cells_nov t FULL OUTER JOIN cells f
  ON t.user_id = f.user_id AND t.list_id = f.list_id AND t.weekday = f.weekday AND t.hour = f.hour
"""

# Every country's audience on list 1, each with defaults from its own members' cells.
ALL_COUNTRIES_PROFILES_SQL = """
WITH ca AS (
  SELECT l.country_id, s.user_id, min(l.locale_id) AS locale_id
  FROM subscribers s JOIN subscriber_locales l ON l.user_id = s.user_id
  WHERE l.country_id IS NOT NULL AND EXISTS (
    SELECT 1 FROM optin_prefs o WHERE o.user_id = s.user_id AND o.pref_id IS NOT NULL AND o.pref_id <> 3)
  GROUP BY 1, 2
),
anyone AS (SELECT DISTINCT user_id FROM ca),
""" + qualified_cte("qual", "anyone", "2026-09-02 00:00:00", "2026-12-01 00:00:00").strip() + """,
""" + cells_cte("cells", "qual").strip() + """,
top_cell AS (
  SELECT user_id, weekday, hour FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY opens DESC, weekday, hour) AS rn
    FROM cells) WHERE rn = 1
),
top_hour AS (
  SELECT user_id, hour FROM (
    SELECT user_id, hour, row_number() OVER (PARTITION BY user_id ORDER BY max(opens) DESC, hour) AS rn
    FROM cells GROUP BY user_id, hour) WHERE rn = 1
),
cc AS (SELECT ca.country_id, c.* FROM cells c JOIN ca USING (user_id)),
dslot AS (
  SELECT country_id, weekday, hour FROM (
    SELECT country_id, weekday, hour,
           row_number() OVER (PARTITION BY country_id ORDER BY count(*) DESC, weekday, hour) AS rn
    FROM cc GROUP BY 1, 2, 3) WHERE rn = 1
),
dhour AS (
  SELECT country_id, hour FROM (
    SELECT country_id, hour, row_number() OVER (PARTITION BY country_id ORDER BY count(*) DESC, hour) AS rn
    FROM cc GROUP BY 1, 2) WHERE rn = 1
)
SELECT ca.country_id, ca.user_id, CAST(1 AS BIGINT) AS list_id, ca.locale_id,
       CAST(CASE WHEN t.user_id IS NULL THEN ds.weekday ELSE t.weekday END AS INTEGER) AS preferred_weekday,
       CAST(CASE WHEN t.user_id IS NULL THEN ds.hour ELSE t.hour END AS INTEGER) AS preferred_hour,
       CAST(CASE WHEN t.user_id IS NULL THEN dh.hour ELSE h.hour END AS INTEGER) AS best_hour,
       t.user_id IS NULL AS has_default,
       TIMESTAMP '2026-12-01 00:00:00' AS created_ts, TIMESTAMP '2026-12-01 00:00:00' AS modified_ts
FROM ca LEFT JOIN top_cell t USING (user_id) LEFT JOIN top_hour h USING (user_id)
LEFT JOIN dslot ds ON ds.country_id = ca.country_id LEFT JOIN dhour dh ON dh.country_id = ca.country_id
"""

DEFAULT_SLOT_BY_SEGMENT_SQL = f"""
WITH {audience_cte("aud", "SELECT country_id FROM subscriber_locales").strip()},
{qualified_cte("qual", "aud", "2026-09-02 00:00:00", "2026-12-01 00:00:00").strip()},
seg AS (
  SELECT 'customer_country' AS segment_by, CAST(a.country_id AS VARCHAR) AS segment, q.user_id, q.event_ts
  FROM qual q JOIN customer_accounts a USING (user_id) WHERE a.country_id IS NOT NULL
  UNION ALL
  SELECT 'campaign_kind', c.kind, q.user_id, q.event_ts
  FROM qual q JOIN campaigns c USING (campaign_id) WHERE c.kind IS NOT NULL
),
seg_cells AS (
  SELECT DISTINCT segment_by, segment, user_id, CAST(dayofweek(event_ts) + 1 AS INTEGER) AS weekday,
         CAST(hour(event_ts) AS INTEGER) AS hour FROM seg
),
slots AS (
  SELECT segment_by, segment, weekday, hour, row_number() OVER (
    PARTITION BY segment_by, segment ORDER BY count(*) DESC, weekday, hour) AS rn
  FROM seg_cells GROUP BY segment_by, segment, weekday, hour
),
hours AS (
  SELECT segment_by, segment, hour AS best_hour, row_number() OVER (
    PARTITION BY segment_by, segment ORDER BY count(*) DESC, hour) AS rn
  FROM seg_cells GROUP BY segment_by, segment, hour
)
SELECT s.segment_by, s.segment, s.weekday, s.hour, h.best_hour
FROM slots s JOIN hours h USING (segment_by, segment) WHERE s.rn = 1 AND h.rn = 1
"""
