"""Search for personal data in small texts; all addresses and numbers in them are made up for the tests."""

from __future__ import annotations

import random
import re

from mailtiming.llm import identifiers

ROWS = "doc_id long, text string, spans string"


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


#: The plain patterns of every kind, and what their matches must meet.
PLAIN = [
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
]


def _plain_spans(text: str | None) -> list[tuple[int, int, int]]:
    return sorted((m.start(), kind, m.end()) for kind, (_, pattern, valid) in enumerate(PLAIN)
                  for m in re.finditer(pattern, text or "") if valid(m.group()))


def test_strict_forms_equal_plain_patterns(spark):
    rng = random.Random(9)
    parts = ["a.b@c.de", "@", "x@y", "..", "%@-.-", "10.0.0.255", "256.1.1.1", "0001.2.3.4", ".5", "4111 1111-1111 1111", "4111111111111112",
             "+1 (555) 555-0100", "+49", "+(", "1", "22", "-", " ", "  ", "é", "😀", "\n", "word", "_", ")", "+7 7", "a@b.c_d@e.f"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(600)]
    texts += ["10.0.0.1 😀 " * 700, None, "", " "]
    rows = [(i, text, "extra") for i, text in enumerate(texts)]
    found = identifiers.find_identifiers(spark.createDataFrame(rows, ROWS).repartition(4)).collect()
    assert len(found) == len(texts)
    for row in found:
        assert [tuple(span) for span in row.base] == _plain_spans(texts[row.doc_id])
        assert set(row.base) <= set(row.spans)


def test_long_texts_without_a_break(spark):
    address = "a@b." + "c." * 20_000 + "d"
    rows = [(0, address, None), (1, "7" * 500_000, None), (2, "x" * 500_000, None), (3, "x1" * 250_000 + "@", None)]
    found = identifiers.find_identifiers(spark.createDataFrame(rows, ROWS)).collect()
    assert {row.doc_id: [tuple(span) for span in row.spans] for row in found} == {0: [(0, 0, len(address))], 1: [], 2: [], 3: []}


def test_context_names_what_no_form_fits(spark):
    texts = [f"Call Telefon +49 30 55501{i:02d} today" for i in range(12)]
    texts += [f"from server 10.0.0.{i} to" for i in range(12)] + [f"sum of {i}000000 units" for i in range(12)]
    texts += ["ask Telefon 030 5550199 now", "server 1234567 is down", "sum of 030 5550188 units"]
    rows = [(i, text, None) for i, text in enumerate(texts)] + [(None, texts[36], None)] * 2
    found = identifiers.find_identifiers(spark.createDataFrame(rows, ROWS)).select(
        "doc_id", "base", identifiers.span_text("spans").alias("spans")).collect()
    new = [(row.doc_id, row.spans) for row in found if row.spans and not row.base]
    assert sorted(new, key=str) == [(36, "phone:12:23"), (None, "phone:12:23"), (None, "phone:12:23")]


def test_no_documents(spark):
    assert identifiers.find_identifiers(spark.createDataFrame([], ROWS)).count() == 0
