"""Find personal data in texts: by form, and by the words that usually stand around it.

E-mail addresses, IP addresses, card and phone numbers of a strict form are found first.
They are the seeds of a search for those that the forms miss, such as a phone
number without its country code:

1. Every token that looks like an identifier is an *instance*, and the word before and the word
   after it are its *patterns*. Instances of a strict form are seeds.
2. A pattern speaks for a kind if ``SEEDS`` different seeds of that kind, and ``SHARE`` of all its seeds,
   stand beside it. Its confidence is the share of its instances that are of the kind, where
   an instance that is no seed counts by the mean confidence of its own patterns. Both are computed in turns.
3. Patterns of at least ``CONFIDENCE`` name the kind of the other instances beside them.

Copies of a text add no evidence, as only different pairs of pattern and instance count.
Everything is built from Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtiming.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
SEEDS, SHARE, CONFIDENCE, ROUNDS = 5, 0.8, 0.5, 3

# Possessive repeats, and starts only where a run of characters starts, keep matching linear in the text.
_FORMS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9](?:[\x20().-]*+[0-9])++",
}
_IP_PARTS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})(?:\.|$)){4}$"
#: What may be an identifier of any kind.
_INSTANCE = (r"(?:(?<![\p{L}\p{N}._%+-])|\G)[\p{L}\p{N}._%+-]++@[\p{L}\p{N}._-]*+(?<=[\p{L}\p{N}])"
             r"|(?<![\p{L}\p{N}])(?:[0-9]{12,19}(?![0-9])|[+(]?[0-9](?:[\x20().-]{0,3}+[0-9])++)")
_BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def weighed(i: Column) -> Column:
        digit = digits.substr(-i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + weighed(i)) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    """Whether a match of a kind's form is one of that kind."""
    if kind == "ip":
        return value.rlike(_IP_PARTS)
    size = F.length(_digits(value))
    if kind == "card":
        return size.between(12, 19) & _passes_luhn(_digits(value))
    return size.between(9, 15) if kind == "phone" else F.lit(True)


def _valid_spans(kind: int) -> Column:
    valid = F.filter(f"_{KINDS[kind]}", lambda m: _is_valid(KINDS[kind], m["value"]))
    return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))


def _sums_before(values: Column) -> Column:
    """For each value the sum of all before it; in blocks, as growing one long array costs its square."""
    def running(part: Column) -> Column:
        return F.aggregate(part, F.array(F.lit(0).cast("long")),
                           lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))

    last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / _BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK)))
    totals = running(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda total, x: total + x)))
    return F.flatten(F.zip_with(blocks, F.slice(totals, F.lit(1), last + 1), lambda block, before: F.transform(
        F.slice(running(block), F.lit(1), F.size(block)), lambda x: x + before)))


def _with_matches(rows: DataFrame, name: str, pattern: str, text: str, sign: str) -> DataFrame:
    """Add ``name``: each match's ``start``, ``end`` (in characters), ``value``, and the text ``before`` and ``after`` it.

    ``sign`` is a simpler pattern that every text with matches also has; looking for it first is quicker.
    """
    found, gaps, sums = f"{name}_found", f"{name}_gaps", f"{name}_sums"
    # One gap precedes every match and one follows the last, so both arrays can be read in step.
    lengths = F.transform(found, lambda v, i: (F.length(v) + F.length(F.get(gaps, i))).cast("long"))
    return (rows.withColumn(found, F.when(F.col(text).rlike(sign), F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(0))).otherwise(F.array()))
            .withColumn(gaps, F.when(F.size(found) > 0, F.split(text, pattern, -1)))
            .withColumn(sums, F.when(F.size(found) > 0, _sums_before(lengths)))
            .withColumn(name, F.transform(found, lambda v, i: F.struct(
                (F.get(sums, i) + F.length(F.get(gaps, i))).alias("start"),
                (F.get(sums, i) + F.length(F.get(gaps, i)) + F.length(v)).alias("end"), v.alias("value"),
                F.get(gaps, i).alias("before"), F.get(gaps, i + 1).alias("after"))))
            .drop(found, gaps, sums))


def _word(text: Column, pattern: str) -> Column:
    return F.lower(F.regexp_extract(text, pattern, 1))


def _kind_of(value: Column) -> Column:
    """The number of the first kind whose form the whole value has; NULL if none."""
    return F.coalesce(*[F.when(value.rlike(f"^(?:{_FORMS[kind]})$") & _is_valid(kind, value), F.lit(i))
                        for i, kind in enumerate(KINDS)])


def _could_be(kind: Column, value: Column) -> Column:
    """Whether a value that no form fits may still be of a kind, by its characters."""
    size, number = F.length(_digits(value)), ~value.contains("@")
    return ((kind == 0) & ~number) | ((kind == 2) & number & size.between(12, 19)) | ((kind == 3) & number & size.between(7, 15))


def _scan(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Spans of a strict form (``base``) and all instances with their patterns, for every document."""
    rows = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    for kind in KINDS:
        rows = _with_matches(rows, f"_{kind}", _FORMS[kind], "_text", "@" if kind == "email" else "[0-9]")
    rows = _with_matches(rows, "_instance", _INSTANCE, "_text", "[0-9@]")
    base = F.concat(*map(_valid_spans, range(len(KINDS))))
    instances = F.transform("_instance", lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.lower(m["value"]).alias("value"), _kind_of(m["value"]).alias("kind"),
        F.array(F.concat(F.lit("before "), _word(F.right(m["before"], F.lit(40)), r"([\p{L}\p{N}]++)[^\p{L}\p{N}]*+$")),
                F.concat(F.lit("after "), _word(F.left(m["after"], F.lit(40)), r"^[^\p{L}\p{N}]*+([\p{L}\p{N}]++)"))).alias("patterns")))
    return rows.select(F.col(key), F.sha2("_text", 256).alias("_digest"), F.array_sort(base).alias("base"),
                       F.filter(instances, lambda m: (F.length(_digits(m["value"])) >= 7) | m["value"].contains("@")).alias("instances"))


def confident_patterns(scanned: DataFrame) -> DataFrame:
    """``pattern, kind, confidence`` of the patterns that speak for a kind, from all scanned documents."""
    links = (scanned.select(F.explode("instances").alias("m"))
             .select(F.explode("m.patterns").alias("pattern"), "m.value", "m.kind")
             .where(~F.col("pattern").isin("before ", "after ")).distinct())
    counts = links.groupBy("pattern").agg(
        F.count("*").alias("n"), F.count("kind").alias("seeds"),
        *[F.count(F.when(F.col("kind") == i, 1)).alias(f"kind_{i}") for i in range(len(KINDS))])
    most = F.greatest(*[f"kind_{i}" for i in range(len(KINDS))])
    kind = F.coalesce(*[F.when(F.col(f"kind_{i}") == most, F.lit(i)) for i in range(len(KINDS))])
    patterns = stored(counts.where((most >= SEEDS) & (most >= SHARE * F.col("seeds")))
                      .select("pattern", kind.alias("kind"), most.alias("seeds"), "n"), "identifier-patterns")
    # Only instances that are no seeds have a confidence to compute.
    unknown = links.where("kind IS NULL").select("pattern", "value")
    sides = unknown.groupBy("value").agg(F.count("*").alias("sides"))
    unknown = stored(unknown.join(patterns.select("pattern", F.col("kind")), "pattern").join(sides, "value"), "identifier-links")
    scores = patterns.select("pattern", "kind", (F.col("seeds") / (F.col("n") + 1)).alias("confidence"))
    for _ in range(ROUNDS):
        believed = (unknown.join(scores.select("pattern", "confidence"), "pattern").groupBy("value", "kind")
                    .agg((F.sum("confidence") / F.first("sides")).alias("belief")))
        gained = unknown.join(believed, ["value", "kind"]).groupBy("pattern").agg(F.sum("belief").alias("gained"))
        scores = patterns.join(gained, "pattern", "left").select(
            "pattern", "kind", ((F.col("seeds") + F.coalesce("gained", F.lit(0.0))) / (F.col("n") + 1)).alias("confidence"))
    return stored(scores.where(F.col("confidence") >= CONFIDENCE), "confident-patterns")


def _discovered(scanned: DataFrame, patterns: DataFrame) -> DataFrame:
    """``_digest`` of each text with identifiers that no base span starts with, and these as ``found``."""
    missed = F.expr("array_except(transform(instances, m -> m.start), transform(base, b -> b.start))")
    rows = (scanned.where(F.size("instances") > 0).select("_digest", "instances", missed.alias("missed"))
            .where(F.size("missed") > 0)
            .select("_digest", F.explode(F.expr("filter(instances, m -> array_contains(missed, m.start))")).alias("m")))
    own = rows.where("m.kind IS NOT NULL").select("_digest", "m.start", "m.end", "m.kind", F.lit(1.0).alias("confidence"))
    named = (rows.where("m.kind IS NULL").select("_digest", "m.start", "m.end", "m.value", F.explode("m.patterns").alias("pattern"))
             .join(patterns, "pattern").where(_could_be(F.col("kind"), F.col("value")))
             .select("_digest", "start", "end", "kind", "confidence"))
    best = own.unionByName(named).groupBy("_digest", "start", "end").agg(
        F.max(F.struct("confidence", (-F.col("kind")).alias("rank"))).alias("best"))
    return best.groupBy("_digest").agg(F.collect_list(
        F.struct("start", (-F.col("best.rank")).alias("kind"), "end")).alias("found"))


def span_text(spans: Column | str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_identifiers(docs: DataFrame, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: the key, ``base`` and ``spans``.

    Both are arrays of ``start``, ``kind`` (its number in ``KINDS``) and ``end``, in that order, in characters with the end
    exclusive. ``base`` has the spans of a strict form, where different kinds may overlap; ``spans`` adds
    those found by their context, which overlap no span of ``base``. A NULL text or one without identifiers has
    empty arrays. Equal texts have equal spans; every row is answered for itself, also with a NULL or repeated key.
    Other columns are ignored.
    """
    scanned = stored(_scan(docs, key, text), "identifiers")
    found = _discovered(scanned, confident_patterns(scanned))
    added = F.filter(F.coalesce("found", F.array()), lambda s: ~F.exists(
        "base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return (scanned.select(key, "_digest", "base").join(found, "_digest", "left")
            .select(key, "base", F.array_sort(F.concat("base", added)).alias("spans")))


def count_kind(spans: Column, kind: str) -> Column:
    """The number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
