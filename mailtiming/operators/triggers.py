"""Campaign planning: trigger rows, request checks and recipient matching.

A trigger row asks the mail system to start a campaign at one hour. Weekly
requests give one row per sending hour of seven days, daily requests one
row per sending hour of their start date. The payload carries the
parameters that a triggered campaign compares with each profile.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtiming.functions.time import date_lit, weekday_of
from mailtiming.sinks.storage import BROADCAST_ROW_LIMIT

# Payload templates of the mail system: parameters as CDATA, no whitespace.
WEEKLY_PAYLOAD = (
    '<NONAME><PARAMS><PARAM NAME="PREFERRED_WEEKDAY"><![CDATA[{weekday}]]></PARAM>'
    '<PARAM NAME="PREFERRED_HOUR"><![CDATA[{hour}]]></PARAM></PARAMS></NONAME>'
)
DAILY_PAYLOAD = '<NONAME><PARAMS><PARAM NAME="PERFECT_HOUR"><![CDATA[{hour}]]></PARAM></PARAMS></NONAME>'

SEND_START_HOUR = 9
SEND_END_HOUR = 21
WEEK_SLOTS = 7 * (SEND_END_HOUR - SEND_START_HOUR + 1)


def _template(template: str, **values) -> F.Column:
    """``concat`` of the template's text and the given integer columns."""
    parts: list = []
    rest = template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        parts.extend([F.lit(head), values[name].cast("string")])
    parts.append(F.lit(rest))
    return F.concat(*parts)


def weekly_payload(weekday, hour) -> F.Column:
    return _template(WEEKLY_PAYLOAD, weekday=weekday, hour=hour)


def daily_payload(hour) -> F.Column:
    return _template(DAILY_PAYLOAD, hour=hour)


def mode_is(mode: str) -> F.Column:
    """Request mode, trimmed and compared without case."""
    return F.lower(F.trim(F.col("mode"))) == F.lit(mode)


def _expand(requests: DataFrame, days: int, payload, weekday_label: str = "calendar") -> DataFrame:
    ordered = requests.where(F.col("start_date").isNotNull()
                             & (F.col("start_hour") <= F.col("end_hour")))
    rows = (ordered
            .withColumn("d", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
            .withColumn("h", F.explode(F.sequence(F.col("start_hour"), F.col("end_hour"))))
            .withColumn("start_ts", F.timestamp_add(
                "HOUR", F.col("h"), F.date_add(F.col("start_date"), F.col("d")).cast("timestamp_ntz"))))
    if weekday_label not in ("calendar", "position"):
        raise ValueError("weekday_label must be 'calendar' or 'position'")
    # "position" labels days 1..7 from the start date, as older trigger tables do.
    weekday = weekday_of("start_ts") if weekday_label == "calendar" else F.col("d") + 1
    return rows.select(
        *[c for c in ("request_id",) if c in requests.columns],
        F.col("campaign_id").cast("long"), "start_ts",
        weekday.cast("int").alias("weekday"), F.col("h").cast("int").alias("hour"),
        F.lit(1).alias("enabled"), F.lit(0).alias("req_confirm"), F.lit(0).alias("state"),
        payload(weekday, F.col("h")).alias("payload"),
    )


def weekly_triggers(requests: DataFrame, days: int = 7, weekday_label: str = "calendar") -> DataFrame:
    """One row per hour ``start_hour..end_hour`` of ``start_date + 0..days-1``.

    Requests with reversed hours or no start date give no rows. ``weekday``
    is the calendar weekday of the row (Sunday = 1), or with
    ``weekday_label="position"`` the day's position 1..7 from the start.
    """
    return _expand(requests, days, lambda w, h: weekly_payload(w, h), weekday_label)


def daily_triggers(requests: DataFrame) -> DataFrame:
    """One row per hour ``start_hour..end_hour`` of ``start_date``."""
    return _expand(requests, 1, lambda w, h: daily_payload(h))


def validate_requests(requests: DataFrame, campaigns: DataFrame, as_of) -> DataFrame:
    """Each request with its first failing check, or NULL when valid.

    Checks in order: ``campaign`` (not positive or unknown), ``start_date``
    (missing), ``past`` (on or before the as-of date), ``mode`` (neither week
    nor day), ``hours`` (reversed or outside 0-23).
    """
    known = campaigns.select("campaign_id").distinct().withColumn("known", F.lit(True))
    mode = F.lower(F.trim(F.col("mode")))
    reason = (F.when((F.col("campaign_id") <= 0) | F.col("known").isNull(), "campaign")
              .when(F.col("start_date").isNull(), "start_date")
              .when(F.col("start_date") <= date_lit(str(as_of)[:10]), "past")
              .when(mode.isNull() | ~mode.isin("week", "day"), "mode")
              .when((F.col("start_hour") > F.col("end_hour")) | ~F.col("start_hour").between(0, 23)
                    | ~F.col("end_hour").between(0, 23), "hours"))
    return (requests.join(known, "campaign_id", "left")
            .select("*", reason.alias("reason"))
            .withColumn("valid", F.col("reason").isNull()))


def planned_requests(requests: DataFrame, campaigns: DataFrame, as_of, mode: str) -> DataFrame:
    """Distinct valid requests of one mode: campaign, start date and hours."""
    checked = validate_requests(requests, campaigns, as_of)
    return (checked.where(F.col("valid") & mode_is(mode))
            .select("campaign_id", "start_date", "start_hour", "end_hour").distinct())


def _side(triggers: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    small = triggers.limit(max_rows + 1).count() <= max_rows
    return (F.broadcast(triggers) if small else triggers), small


def match_profiles(profiles: DataFrame, triggers: DataFrame, on: list[tuple[str, str]],
                   carry: list[str], max_broadcast_rows: int = BROADCAST_ROW_LIMIT,
                   salt_buckets: int = 64, unless: list[tuple[str, str]] | None = None) -> DataFrame:
    """Equi-join profiles to triggers on slot columns, except where all of ``unless`` are equal too.

    The trigger side (requests times sending hours) is broadcast when a
    count proves it small, so profiles never shuffle on the few slot values
    that everyone shares. Otherwise both sides are salted: profiles spread
    over ``salt_buckets`` by a hash of the user, and each trigger is copied
    once per bucket, which splits every slot into that many tasks.
    """
    side, small = _side(triggers, max_broadcast_rows)
    cond = [F.col(f"p.{pc}") == F.col(f"t.{tc}") for pc, tc in on]
    if unless:
        cond.append(~F.coalesce(reduce(and_, [F.col(f"p.{pc}") == F.col(f"t.{tc}") for pc, tc in unless]), F.lit(False)))
    p = profiles.alias("p")
    if not small:
        p = profiles.withColumn("salt", F.pmod(F.xxhash64("user_id"), F.lit(salt_buckets))).alias("p")
        side = (triggers.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1))))
                .alias("t"))
        cond.append(F.col("p.salt") == F.col("t.salt"))
    else:
        side = side.alias("t")
    return p.join(side, cond).select(*[F.col(f"t.{c}") for c in carry if c != "user_id"],
                                     F.col("p.user_id"))


def weekly_recipients(profiles: DataFrame, triggers: DataFrame, with_request: bool = True,
                      where=None) -> DataFrame:
    """Users whose preferred weekday and hour equal a weekly trigger's.

    Preferences outside a request's hours, or NULL, match nothing. ``where``
    is a campaign's own filter on profiles, always combined with the match.
    """
    carry = (["request_id"] if with_request else []) + ["campaign_id", "user_id", "start_ts"]
    if where is not None:
        profiles = profiles.where(where)
    out = match_profiles(profiles, triggers,
                         [("preferred_weekday", "weekday"), ("preferred_hour", "hour")], carry)
    return out.select(*carry)


def daily_recipients(profiles: DataFrame, triggers: DataFrame, with_request: bool = True,
                     where=None, unless: list[tuple[str, str]] | None = None) -> DataFrame:
    """Users whose best hour equals a daily trigger's hour; weekday plays no part.

    ``where`` is a campaign's own filter on profiles, always combined with the match;
    for ``unless`` see :func:`match_profiles`.
    """
    carry = (["request_id"] if with_request else []) + ["campaign_id", "user_id", "start_ts"]
    if where is not None:
        profiles = profiles.where(where)
    out = match_profiles(profiles, triggers, [("best_hour", "hour")], carry, unless=unless)
    return out.select(*carry)


def random_number(user_id, campaign_id, seed: int) -> F.Column:
    """A reproducible number for a user and campaign: the first 8 hex digits of
    ``md5("user:campaign:seed")`` as an unsigned integer."""
    text = F.concat_ws(":", F.col(user_id).cast("string"), F.col(campaign_id).cast("string"),
                       F.lit(str(seed)))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def random_slot(user_id, campaign_id, seed: int) -> F.Column:
    """Index 0..90 of a reproducible weekly slot: :func:`random_number` modulo 91."""
    return F.pmod(random_number(user_id, campaign_id, seed), F.lit(WEEK_SLOTS))


def with_requests(members: DataFrame, requests: DataFrame, buckets: int = 256) -> DataFrame:
    """Each member with each request, as planning a mailing for everyone needs.

    Members are spread over ``buckets`` by a hash of the user and every bucket
    holds its own copy of the requests, so the join has a key at any number of
    requests; Spark broadcasts the copies while they are small.
    """
    spread = members.withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int"))
    copies = requests.withColumn("bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return spread.join(copies, "bucket").drop("bucket")


def random_send_slots(members: DataFrame, requests: DataFrame, seed: int, buckets: int = 256) -> DataFrame:
    """Spread members over the weekly 9-21 grid of each weekly request.

    One row per (member, request); see :func:`with_requests` for ``buckets``.
    """
    weekly = requests.where(mode_is("week") & F.col("start_date").isNotNull()).select(
        "request_id", "campaign_id", "start_date")
    s = random_slot("user_id", "campaign_id", seed)
    hours = SEND_END_HOUR - SEND_START_HOUR + 1
    return with_requests(members.select("user_id"), weekly, buckets).select(
        "request_id", F.col("campaign_id").cast("long"), F.col("user_id").cast("long"),
        F.timestamp_add("HOUR", F.lit(SEND_START_HOUR) + F.pmod(s, F.lit(hours)),
                        F.date_add("start_date", F.floor(s / hours).cast("int")).cast("timestamp_ntz")
                        ).alias("start_ts"))


def random_recipients(profiles: DataFrame, requests: DataFrame, seed: int, buckets: int = 256) -> DataFrame:
    """Every profile with one trigger time of each request, spread evenly by hash.

    ``requests`` hold ``campaign_id, start_date, start_hour, end_hour`` and ``days``. Their times count from the earliest,
    and a user gets the one whose number is :func:`random_number` modulo their count. Requests of a campaign that
    give a user the same time count once.
    """
    campaigns = requests.groupBy("campaign_id").agg(
        F.collect_set(F.struct("start_date", "start_hour", "end_hour", "days")).alias("requests"))

    def time(r: F.Column) -> F.Column:
        hours = r["end_hour"] - r["start_hour"] + 1
        k = F.pmod(F.col("number"), (r["days"] * hours).cast("long"))
        return F.timestamp_add("HOUR", r["start_hour"] + F.pmod(k, hours),
                               F.date_add(r["start_date"], F.floor(k / hours).cast("int")).cast("timestamp_ntz"))

    return (with_requests(profiles.select("user_id"), campaigns, buckets)
            .withColumn("number", random_number("user_id", "campaign_id", seed))
            .select(F.col("campaign_id").cast("long"), "user_id",
                    F.explode(F.array_distinct(F.transform("requests", time))).alias("start_ts")))


def send_calendar(profiles: DataFrame, requests: DataFrame, campaigns: DataFrame, seed: int,
                  targeted_kind: str = "promo") -> DataFrame:
    """Who is sent each requested campaign when: ``campaign_id, user_id, start_ts, targeted``.

    ``profiles`` have one row per user. ``requests`` are checked ones with ``campaign_id, start_date, start_hour,
    end_hour`` and ``days`` (7 or 1). Campaigns of ``targeted_kind`` go to the profiles that match a trigger time;
    those of any other kind, or none, go to every profile at a random one. Requests that give a user the same
    time count once: repeats are kept from arising, as there are far too many mails to compare them all.
    """
    kinds = campaigns.select("campaign_id", (F.col("kind") == targeted_kind).alias("targeted"))
    marked = requests.join(F.broadcast(kinds), "campaign_id", "left").withColumn("targeted", F.coalesce("targeted", F.lit(False)))
    chosen = marked.where("targeted")
    columns = ["campaign_id", "user_id", "start_ts"]
    times = ["campaign_id", "start_ts", "weekday", "hour"]
    weekly = weekly_triggers(chosen.where("days = 7")).select(*times).distinct()
    # A weekly trigger of the same time has taken the users who prefer its weekday and hour.
    daily = (daily_triggers(chosen.where("days = 1")).select(*times).distinct()
             .join(weekly.select("campaign_id", "start_ts", F.col("weekday").alias("taken_weekday")), ["campaign_id", "start_ts"], "left"))
    targeted = weekly_recipients(profiles, weekly, with_request=False).unionByName(daily_recipients(
        profiles, daily, with_request=False, unless=[("preferred_weekday", "taken_weekday"), ("preferred_hour", "hour")]))
    others = random_recipients(profiles, marked.where("NOT targeted"), seed)
    return (targeted.select(*columns, F.lit(True).alias("targeted"))
            .unionByName(others.select(*columns, F.lit(False).alias("targeted"))))


def trigger_coverage(profiles: DataFrame, requests: DataFrame) -> DataFrame:
    """Per weekly request: profiles, those whose preferred hour has a trigger, the rest.

    Profiles are first counted per preferred hour (at most 25 rows); each
    request is expanded to its sending hours and joined to those counts.
    """
    weekly = requests.where(mode_is("week") & F.col("start_date").isNotNull()
                            & (F.col("start_hour") <= F.col("end_hour")))
    per_hour = (profiles.where(F.col("preferred_weekday").isNotNull())
                .groupBy(F.col("preferred_hour").alias("hour")).agg(F.count(F.lit(1)).alias("n")))
    total = profiles.agg(F.count(F.lit(1))).scalar()
    hours = weekly.select("request_id", "campaign_id",
                          F.explode(F.sequence("start_hour", "end_hour")).alias("hour"))
    matched = (hours.join(per_hour, "hour", "left")
               .groupBy("request_id", "campaign_id")
               .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("matched")))
    return matched.select("request_id", F.col("campaign_id").cast("long"),
                          total.alias("profiles"), "matched",
                          (total - F.col("matched")).alias("unmatched"))
