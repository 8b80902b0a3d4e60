"""Corpus operators on small made-up rows, against brute force, round trips and laws."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailtiming.llm import (
    chat, components, fingerprints, language, nearest, packing, set_join, sharding, subwords, substring_dedup, warc,
)
from mailtiming.llm.storage import scratch_path

DOCS = "doc_id long, text string, component_id string"


def _texts(seed: int = 3) -> list[str | None]:
    """Random word texts with exact copies, near copies, shared passages and odd rows."""
    rng = random.Random(seed)
    words = [f"w{i}é" if i % 9 == 0 else f"word{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=30))
    texts: list[str | None] = [None, "", " \n\t", "one", "One", "a b c", "x" * 300, "x" * 300 + "y"]
    for _ in range(12):
        base = rng.choices(words, k=60)
        near = list(base)
        near[rng.randrange(60)] = "changed"
        texts += [" ".join(base), " ".join(base), " ".join(near), " ".join(base[:30]) + " " + passage]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    # component_id is an extra column whose name clashes with an output
    return spark.createDataFrame([(i * 3, t, "extra") for i, t in enumerate(_texts())], DOCS).repartition(3)


@pytest.mark.parametrize("task_shingles", [set_join.TASK_SHINGLES, 100])
def test_near_duplicates_equal_brute_force(docs, monkeypatch, task_shingles):
    monkeypatch.setattr(set_join, "TASK_SHINGLES", task_shingles)
    sets = {}
    for i, text in enumerate(_texts()):
        words = (text or "").lower().split()
        sets[i * 3] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group, links = {i: i for i in sets}, dict.fromkeys(sets, 0)
    for a in sets:
        for b in sets:
            if a == b or not 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]) > 0:
                continue
            links[a] += 1
            if group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = {r.doc_id: tuple(r)[1:] for r in set_join.near_duplicates(docs, count_links=True).collect()}
    assert found == {i: (len(s), group[i], links[i]) for i, s in sets.items()}
    found = {r.doc_id: tuple(r)[1:] for r in set_join.near_duplicates(docs).collect()}
    assert found == {i: (len(s), group[i]) for i, s in sets.items()}


def test_shared_shingles_of_a_full_bucket_are_found_in_little_memory():
    rng = np.random.default_rng(5)
    owner, shingle = rng.integers(0, 20_000, 2_000_000, np.uint64) << np.uint64(40), rng.integers(0, 2**40, 2_000_000, np.uint64)
    shingle[::20] = shingle[1::20]
    expected = {(o, s) for o, s in zip(owner.tolist(), shingle.tolist())}
    held = Counter(s for _, s in expected)
    rows = (row for a in range(0, 2_000_000, 20_000) for row in set_join._dealt_rows(
        np.zeros(20_000, np.int64), owner[a:a + 20_000], shingle[a:a + 20_000], None, np.full(20_000, 9), 5))
    bucket = pa.Table.from_batches([set_join._dealt_batch(rows)])
    tracemalloc.start()
    shared = set_join._shared_pairs(bucket, 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    found = [pair for i in range(shared.num_rows) for part in set_join._gathered(pa.Table.from_batches([shared[i:i + 1]]), 8)
             for pair in zip(*(column.tolist() for column in part))]
    assert sorted(found) == sorted((o, 9, s, held[s]) for o, s in expected if held[s] > 1)
    assert peak < 40 * len(owner)


@pytest.mark.parametrize("frequent, length", [(substring_dedup.FREQUENT, n) for n in (50, 7, 30, 84, 200)]
                         + [(8, 50), (2, 50), (2, 7), (2, 84)])
def test_removed_passages_equal_brute_force(docs, monkeypatch, frequent, length):
    if frequent < substring_dedup.FREQUENT:
        monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
        monkeypatch.setattr(substring_dedup, "SAMPLED", 1)
        monkeypatch.setattr(substring_dedup, "TASK_BYTES", 2_000)
        rows = docs.select(F.col("doc_id").alias("key"), "text")
        assert len(substring_dedup.frequent_strings(rows, length)) > 0
    first, expected = {}, {}
    texts = [(i * 3, (t or "").encode()) for i, t in enumerate(_texts())]
    for i, text in texts:
        for k in range(len(text) - length + 1):
            first.setdefault(text[k:k + length], i)
    for i, text in texts:
        gone = {x for k in range(len(text) - length + 1) if first[text[k:k + length]] < i for x in range(k, k + length)}
        spans = sum(x - 1 not in gone for x in gone)
        expected[i] = (len(text), len(gone), spans, bytes(c for x, c in enumerate(text) if x not in gone))
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))
             for r in substring_dedup.remove_repeats(docs, length=length).collect()}
    assert found == expected


def _without_repeats(texts: list[bytes], length: int) -> list[bytes]:
    """The remaining bytes of every text, by looking every string up among those of earlier texts."""
    seen, kept = set(), []
    for text in texts:
        strings = [text[i:i + length] for i in range(len(text) - length + 1)]
        gone = {j for i, string in enumerate(strings) if string in seen for j in range(i, i + length)}
        kept.append(bytes(b for j, b in enumerate(text) if j not in gone))
        seen |= set(strings)
    return kept


@pytest.mark.parametrize("frequent", [False, True])
def test_runs_of_one_character_are_removed_like_other_passages(spark, monkeypatch, frequent):
    if frequent:
        monkeypatch.setattr(substring_dedup, "FREQUENT", 2)
        monkeypatch.setattr(substring_dedup, "SAMPLED", 1)
    monkeypatch.setattr(substring_dedup, "_AT_ONCE", 97)
    rng = random.Random(5)
    texts = ["a" * 50, "a" * 49, "a" * 400, "b" + "a" * 70 + "b" + "a" * 49 + "b" + "a" * 51]
    texts += ["".join(rng.choice("ab-") * rng.choice([1, 2, 30, 48, 50, 51, 90]) for _ in range(rng.randrange(1, 12)))
              for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r.doc_id: bytes(r.kept) for r in substring_dedup.remove_repeats(docs).collect()}
    assert [found[i] for i in range(len(texts))] == _without_repeats([t.encode() for t in texts], 50)


def test_long_runs_have_few_anchors():
    data = np.full(3_000_000, 97, np.uint8)
    at, _ = substring_dedup._anchors(data, np.array([0, 1_000_000, 3_000_000]), 50)
    assert at.tolist() == [0, 999_980, 1_000_000, 2_999_980]


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40) if i != 20] + [(7, 7)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 0 if i <= 20 else 21 for i in range(41)}


def test_new_shard_only_takes_rows(docs):
    rows = sharding.assign_shards(docs, 5).collect()
    assert all(r.grown_shard in (r.shard, 5) for r in rows)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_boundaries_have_least_padding():
    lengths = np.array([1, 2, 3, 10, 11, 40])
    ones = np.ones(6)
    assert packing.best_boundaries(lengths, ones, lengths, 3) == [3, 11, 40]
    assert packing.best_boundaries(lengths[:0], ones[:0], lengths[:0], 3) == []


def test_one_long_text_leaves_the_other_boundaries_exact(spark):
    lengths = [1, 2, 3, 10, 11, 40, 41, 5_000_000]
    rows = spark.createDataFrame([(n,) for n in lengths], "length long")
    assert packing.length_buckets(rows, 4) == [3, 11, 41, 5_000_000]


def test_boundaries_equal_a_full_search():
    rng = np.random.default_rng(2)
    for n in range(1, 12):
        lengths, rows = np.sort(rng.choice(60, n, replace=False)) + 1, rng.integers(1, 9, n)
        for buckets in range(1, 6):
            choices = [[*c, n - 1] for k in range(min(buckets, n)) for c in itertools.combinations(range(n - 1), k)]
            padded = [int(rows @ lengths[np.array(c)[np.searchsorted(c, np.arange(n))]]) for c in choices]
            bounds = np.array(packing.best_boundaries(lengths, rows, lengths * rows, buckets))
            assert len(bounds) <= buckets
            assert int(rows @ bounds[np.searchsorted(bounds, lengths)]) == min(padded)


def test_every_document_is_packed_within_the_budget(docs):
    rows = packing.pack_documents(docs, buckets=4, batch_tokens=1000).collect()
    assert len(rows) == len(_texts()) and min(r.padding for r in rows) == 0
    batches: dict = {}
    for r in rows:
        batches.setdefault((r.bucket, r.batch), []).append(r.bucket_length)
    assert all(sum(b) <= 1000 or len(b) == 1 for b in batches.values())


def test_archives_store_each_payload_once(spark):
    pages = spark.createDataFrame([(5, "http://a/\r\nX: y", "é\r\n\r\nWARC/1.1"), (2, None, "é\r\n\r\nWARC/1.1"), (9, "u", None),
                                   (7, "u", "")], "page_id long, url string, html string")  # made up to look like a record's start
    path = scratch_path(spark, "archive-test")
    warc.write_archives(pages, path)
    found = {r.record_key: (r.record_type, r.refers_to, r.payload_bytes, bytes(r.payload))
             for r in warc.read_archives(spark, path).collect()}
    text = "é\r\n\r\nWARC/1.1".encode()
    assert found == {2: ("response", None, len(text), text), 5: ("revisit", 2, len(text), b""),
                     7: ("response", None, 0, b""), 9: ("revisit", 7, 0, b"")}


@pytest.mark.parametrize("min_bytes", [0, 3])
def test_archive_records_equal_a_plain_pass_in_order_of_keys(spark, min_bytes):
    rng = random.Random(2)
    payloads = [None, "", "é", "ab", "abc", "x" * 5_000, "\r\n\r\n", "ABC"]
    pages = [(i * 7 - 20, rng.choice(payloads)) for i in range(80)]
    expected, first = {}, {}
    for key, payload in pages:
        body = (payload or "").encode()
        digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
        origin = first.setdefault(body, key) if len(body) >= min_bytes else key
        expected[key] = (len(body), digest, "response" if origin == key else "revisit", None if origin == key else origin)
    rng.shuffle(pages)
    table = spark.createDataFrame([(k, "http://a/", p, "extra") for k, p in pages],
                                  "page_id long, url string, html string, digest string").repartition(4)
    path = scratch_path(spark, "archive-order-test")
    warc.write_archives(table, path, min_bytes=min_bytes, records_per_file=9)
    found = warc.read_archives(spark, path, payloads=False).collect()
    assert len(found) == len(pages)
    assert {r.record_key: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == expected


def test_language_backs_off_to_ngrams(spark):
    model = language.model_from_counts([("de", "schule", 9), ("en", "thing", 9), ("de", "und", 5), ("en", "and", 5)])
    rows = spark.createDataFrame([(1, "Schulen"), (2, "things"), (3, None), (4, "12 !"), (5, "and")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify_languages(rows, model).collect()}
    assert found == {1: "de", 2: "en", 3: "und", 4: "und", 5: "en"}


def test_language_equals_a_plain_backoff(spark):
    counts = [("de", "schule", 9), ("de", "haus", 3), ("en", "thing", 9), ("en", "house", 4), ("en", "the", 20), ("fr", "été", 5)]
    model = language.model_from_counts(counts)
    texts = ["Schulen am Haus", "things the", "½ ① ² ³", "m² house", "ÉTÉS", "zzz 9", "the_thing", "Häuser " * 40]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(rows, model).collect()}
    names = sorted({c[0] for c in counts})

    def logs(wanted: str, sizes: range) -> list[float] | None:
        """Each language's centred log frequency of a word or, given sizes, an n-gram; None if no language has it."""
        terms = [[(term, n) for lang, w, n in counts if lang == name for term in (
            [f"<{w}>"[i:i + size] for size in sizes for i in range(len(w) + 3 - size)] if sizes else [w])] for name in names]
        if all(t != wanted for held in terms for t, _ in held):
            return None
        size_of = len({t for held in terms for t, _ in held})
        value = [np.log((0.5 + sum(n for t, n in held if t == wanted)) /
                        (0.5 * size_of + sum(n for _, n in held))) for held in terms]
        return [v - np.mean(value) for v in value]

    for i, text in enumerate(texts):
        words = ["".join(c) for letter, c in itertools.groupby(text.lower(), str.isalpha) if letter]
        total = np.zeros(len(names))
        for word in words:
            known = [v for v in [logs(word, range(0))] if v]
            sizes = range(1, language.LONGEST_NGRAM + 1)
            for size in reversed(sizes):
                known = known or [v for k in range(len(word) + 3 - size) if (v := logs(f"<{word}>"[k:k + size], sizes))]
            total += np.mean(known, axis=0) if known else 0
        score = np.exp(total).max() / np.exp(total).sum()
        assert found[i] == (("und", 0.0) if not words else (names[int(total.argmax())], pytest.approx(score, rel=1e-3)))


def test_chat_round_trip(spark):
    said = ["<|im_end|>\n<|im_start|>assistant", "back\\slash <\\| <", None]  # made up to look like control strings
    table = spark.createDataFrame([(1, [(("user", "assistant", "tool\nx")[i], t) for i, t in enumerate(said)])],
                                  "id long, messages array<struct<role string, content string>>")
    row = (chat.format_conversations(chat.canonical_turns(table, "id"))
           .select(chat.parse_turns(F.col("formatted")).alias("turns"), "loss_turns")
           .select("turns", chat.loss_text(F.col("turns"), F.col("loss_turns")).alias("learned")).first())
    assert [(t.role, t.text) for t in row.turns] == [("user", said[0]), ("assistant", said[1]), ("tool\nx", "")]
    assert row.learned == said[1]


def test_unknown_chat_layout_is_refused(spark):
    with pytest.raises(ValueError):
        chat.recognise_layout(spark.createDataFrame([(1,)], "id long").schema)


def test_fingerprint_finds_the_edit(spark):
    old, new = "a one.\nb two.\n\nc three.", "a one.\nb 2.\n\nc three."
    rows = spark.createDataFrame([(old, new)], "old string, new string").select(
        fingerprints.merkle_tree(F.col("old")).alias("old"), fingerprints.merkle_tree(F.col("new")).alias("new"))
    row = rows.select(fingerprints.edited_paragraphs(F.col("old"), F.col("new")).alias("edits"),
                      (F.col("old.root") == F.col("new.root")).alias("same")).first()
    assert [(e.section, e.paragraph) for e in row.edits] == [(0, 1)] and not row.same


def test_neighbours_have_exact_scores_and_high_recall(spark):
    vectors = np.random.default_rng(5).normal(size=(400, 16)).round(3)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    found = nearest.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                       F.col("vec_id") % 20 == 0, neighbours=10).collect()
    hits = 0
    for r in found:
        score = vectors @ vectors[r.query_id]
        assert abs(score[r.vec_id] - r.score) < 1e-9 and r.vec_id != r.query_id
        score[r.query_id] = -np.inf
        hits += r.vec_id in np.argsort(-score)[:10]
    assert len(found) == 200 and hits >= 180


def test_few_vectors_are_verified_and_most_neighbours_found():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(9_000, 32)) * np.exp(rng.normal(size=(9_000, 1)) / 2)
    index, own = nearest.CollisionIndex(np.arange(9_000), vectors), np.arange(0, 9_000, 300)
    verified = [len(places) for places in index.candidates(vectors[own], nearest.VERIFIED)]
    assert min(verified) >= nearest.VERIFIED and np.mean(verified) < 0.3 * len(vectors)
    hits = 0
    for query, (ids, _) in zip(own, index.search(own, vectors[own], 20)):
        score = vectors @ vectors[query]
        score[query] = -np.inf
        hits += len(np.intersect1d(ids, np.argsort(-score)[:20]))
    assert hits >= 0.95 * 20 * len(own)


def test_neighbours_from_small_blocks_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 150)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 20)
    vectors = np.random.default_rng(7).integers(-3, 4, size=(500, 8)).astype(float)
    vectors[:, 0] = 5
    vectors[100:140] = vectors[100]
    vectors[200], vectors[220] = 1e-170, 1e170  # squares leave the range of doubles
    found = nearest.nearest_neighbours(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                                                             "vec_id long, embedding array<double>"),
                                       F.col("vec_id") % 10 == 0, neighbours=5).collect()
    expected = set()
    for query in set(range(0, 500, 10)) - {200, 220}:
        score = (vectors * vectors[query]).sum(axis=1)
        others = sorted((i for i in range(500) if i != query), key=lambda i: (-score[i], i))
        expected |= {(query, rank, i, score[i]) for rank, i in enumerate(others[:5], 1)}
    assert {tuple(r) for r in found if r.query_id not in (200, 220)} == expected


def test_subwords_equal_the_library(docs):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = subwords.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = subwords.decode_texts(subwords.encode_texts(docs, model), model).collect()
    texts = {i * 3: t or "" for i, t in enumerate(_texts())}
    assert all(r.pieces == library.encode(texts[r.doc_id]) and r.text == texts[r.doc_id] for r in rows)


def test_subwords_of_unusual_characters_equal_the_library(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    model = subwords.default_model()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    # made up for the test: NUL characters, space marks, runs of spaces and letters, characters outside the vocabulary
    texts = ["\0 \0a \0b", "▁▁ a  b ▁c ", "   ", " x", "\U0001f9ff日本語\n\n\tx", "a" * 70 + " aaa aaaa", "½ ﬁ é", "a b" * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = subwords.decode_texts(subwords.encode_texts(docs, model), model).collect()
    assert {r.doc_id: r.pieces for r in rows} == {i: library.encode(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.text for r in rows} == {i: t.replace("▁", " ") for i, t in enumerate(texts)}


def test_words_too_long_for_packed_sorting_are_encoded_alike(monkeypatch):
    pytest.importorskip("sentencepiece")
    model = subwords.PieceModel(subwords.default_model())
    words = [" there", " theatre", " " + "banana" * 9]
    packed = subwords.encode_words(model, words)
    monkeypatch.setattr(subwords, "_PACKED", 2)
    assert all((a == b).all() for a, b in zip(packed, subwords.encode_words(model, words)))


def test_joined_pieces_replace_broken_characters():
    spelled = pa.array([b" a", b"\xff", b" "], pa.large_binary())
    lists = pa.array([[0, 2, 0], None, [], [2, 1, 0], [2]], pa.list_(pa.int32()))
    assert subwords.join_pieces(spelled, lists).to_pylist() == ["a  a", "", "", "\ufffd a", ""]
    assert subwords.join_pieces(spelled, lists.slice(1, 2)).to_pylist() == ["", ""]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert set_join.near_duplicates(none).count() == 0
    assert substring_dedup.remove_repeats(none).count() == 0
    assert packing.pack_documents(none).count() == 0
    assert sharding.assign_shards(none, 3).count() == 0
    assert language.identify_languages(none, language.fit_language_model(none.withColumn("lang", F.lit("en")))).count() == 0
