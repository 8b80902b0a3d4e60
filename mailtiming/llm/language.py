"""Identify the language of texts from words first and character n-grams second."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtiming.llm.hashing import pieces

#: Expected number of labelled documents that a model is fitted on, at most.
TRAINING_DOCUMENTS = 20_000
#: Most words that a model knows of each language, by frequency.
KNOWN_WORDS = 25_000
#: Longest character n-gram tried for an unknown word.
LONGEST_NGRAM = 5

#: Words whose scores a task remembers at a time.
_REMEMBERED = 200_000

_WORD = re.compile(r"[^\W\d_]+")
_UNDECIDED = "und"


def _words(text: str) -> list[str]:
    """The runs of letters in a text, in lower case."""
    found = _WORD.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    # Characters such as ½ or ① are neither letters nor digits for the pattern.
    return ["".join(part) for word in found for letters, part in groupby(word, str.isalpha) if letters]


def _ngrams(word: str, size: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


@dataclass
class Frequencies:
    """Rows of per-language log frequencies, found by a string."""

    row: dict[str, int]
    values: np.ndarray

    @classmethod
    def of(cls, counts: dict[str, dict[str, int]]) -> Frequencies:
        """From each language's counts; every row is centred on its mean over the languages."""
        row = {term: i for i, term in enumerate(dict.fromkeys(t for terms in counts.values() for t in terms))}
        table = np.full((len(row), len(counts)), 0.5)
        for column, terms in enumerate(counts.values()):
            table[[row[t] for t in terms], column] += list(terms.values())
        logs = np.log(table / table.sum(axis=0))
        return cls(row, (logs - logs.mean(axis=1, keepdims=True)).astype(np.float32))


@dataclass
class LanguageModel:
    """What is known of words, and of the n-grams of 1 to ``LONGEST_NGRAM`` characters in them."""

    languages: list[str]
    words: Frequencies
    ngrams: Frequencies

    def word_score(self, word: str) -> np.ndarray:
        """A known word's values; else the mean over its known n-grams of the
        longest size that has any; else zero for every language."""
        found = self.words.row.get(word)
        if found is not None:
            return self.words.values[found]
        for size in range(LONGEST_NGRAM, 0, -1):
            known = [self.ngrams.row[g] for g in _ngrams(word, size) if g in self.ngrams.row]
            if known:
                return self.ngrams.values[known].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)


def model_from_counts(rows: list[tuple[str, str, int]]) -> LanguageModel:
    """Build a model from (language, word, count) rows."""
    words: dict[str, dict[str, int]] = {language: {} for language in sorted({row[0] for row in rows})}
    ngrams: dict[str, dict[str, int]] = {language: {} for language in words}
    for language, word, count in rows:
        words[language][word] = count
        seen = ngrams[language]
        for size in range(1, LONGEST_NGRAM + 1):
            for gram in _ngrams(word, size):
                seen[gram] = seen.get(gram, 0) + count
    return LanguageModel(list(words), Frequencies.of(words), Frequencies.of(ngrams))


def fit_language_model(labelled: DataFrame, *, text: str = "text", lang: str = "lang", key: str = "doc_id",
                       documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Fit on the labelled rows, or on a hash sample of about ``documents`` of them.

    Words are counted by Spark; the driver receives the ``KNOWN_WORDS`` most
    frequent words of each language, ties in order of the alphabet. Rows with a NULL text or label are left out.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    total = rows.select(key).count()
    if total > documents:
        share = int(documents / total * 1_000_000)
        rows = rows.where(F.pmod(F.xxhash64(F.lit("language sample"), F.col(key)), F.lit(1_000_000)) < share)
    counted = (rows.select(F.col(lang).alias("language"),
                           F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+)"))).alias("word"))
               .groupBy("language", "word").agg(F.count("*").alias("n")))
    rank = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("n"), "word"))
    known = counted.withColumn("rank", rank).where(F.col("rank") <= KNOWN_WORDS).drop("rank")
    return model_from_counts([tuple(row) for row in known.collect()])


def _predict_batch(model: LanguageModel, texts: list[str | None], known: dict[str, int],
                   scores: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Labels and scores of a batch; ``known`` and ``scores`` keep words' values between batches, as far as they fit."""
    found = [_words(text) if text else [] for text in texts]
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    labels, certainty = [_UNDECIDED] * len(texts), np.zeros(len(texts))
    if not sizes.sum() or not model.languages:
        return labels, certainty
    codes, words = pd.factorize(np.array([w for ws in found for w in ws], dtype=object))
    rows = np.array([known.get(word, -1) for word in words])
    values = scores[rows]
    for i in np.flatnonzero(rows < 0):
        values[i] = model.word_score(words[i])
        if len(known) < len(scores):
            scores[len(known)] = values[i]
            known[words[i]] = len(known)
    filled = np.flatnonzero(sizes)
    starts = (np.cumsum(sizes) - sizes)[filled]
    sums = np.column_stack([np.add.reduceat(column[codes], starts) for column in values.T])
    odds = np.exp(sums - sums.max(axis=1, keepdims=True))
    best = sums.argmax(axis=1)
    certainty[filled] = 1.0 / odds.sum(axis=1)
    for row, language in zip(filled, best):
        labels[row] = model.languages[language]
    return labels, certainty


def identify_languages(docs: DataFrame, model: LanguageModel, *, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """One row per document: the key, ``lang_pred`` and ``score``.

    ``score`` is the chosen language's share of the likelihood over all learned
    languages. A NULL text, a text without a letter, and any text under a model
    that learned no language give ``und`` and 0. Whole texts are read; only the
    text decides. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(key), F.col(text).alias("text"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        scores = np.empty((_REMEMBERED, len(shared.value.languages)), np.float32)
        for whole in batches:
            for batch in pieces(whole, 1):
                labels, certainty = _predict_batch(shared.value, batch.column(1).to_pylist(), known, scores)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(labels, pa.string()), pa.array(certainty, pa.float64())],
                    [key, "lang_pred", "score"])

    kind = rows.schema[key].dataType.simpleString()
    return rows.mapInArrow(predict, f"`{key}` {kind}, lang_pred string, score double")
