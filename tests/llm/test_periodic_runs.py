"""Periodic runs of small made-up texts, against trying every period at every word."""

from __future__ import annotations

import random

from mailtiming.llm import periodic_runs

ROWS = "doc_id long, text string, runs string"


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop - start + period
            held = words[start:start + length]
            smaller = any(held[d:] == held[:-d] for d in range(1, period))
            if stop > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = stop + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def _made_up_words(rng: random.Random) -> list[str]:
    words: list[str] = []
    letters = ["é", "B", "b", "long-word", "x", "日本"][:rng.choice([1, 2, 3, 6])]
    for _ in range(rng.randrange(8)):
        root = rng.choices(letters, k=rng.choice([1, 2, 3, 4, 5, 7, 8, 9, 15, 16, 17, 33]))
        words += (root * 7)[:rng.randrange(len(root) * 6) + 1] + rng.choices(letters, k=rng.randrange(5))
        words += words[-rng.randrange(1, 40):]
    return words


def test_runs_equal_brute_force(spark):
    rng = random.Random(11)
    texts = [_made_up_words(rng) for _ in range(150)]
    # Neighbouring texts of one word must not form a run together.
    texts += [["a"] * 5, ["a"] * 5, ["a"] * 6, ["a", "b"] * 4, ["a"] * 4000 + ["b"] * 9]
    joined = [rng.choice([" ", "\n", " \t "]).join(words) for words in texts]
    rows = [(i, f" {text}\r\n" if i % 3 else text, "extra") for i, text in enumerate(joined)]
    found = {r.doc_id: r for r in periodic_runs.collapse_runs(spark.createDataFrame(rows, ROWS).repartition(3)).collect()}
    for i, words in enumerate(texts):
        expected = _runs(words)
        assert [(r.start, r.length, r.period) for r in found[i].runs] == expected
        assert found[i].collapsed == _collapsed(words, expected)


def test_odd_rows(spark):
    rows = [(None, "a a a a a a", None), (1, None, None), (1, "", None), (1, " \n", None), (1, " \n", None)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, ROWS)).collect()
    assert sorted((r.doc_id or 0, len(r.runs), r.collapsed) for r in found) == [(0, 1, "a")] + [(1, 0, "")] * 4
    assert periodic_runs.collapse_runs(spark.createDataFrame([], ROWS)).count() == 0
