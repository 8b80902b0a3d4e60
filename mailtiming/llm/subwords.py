"""Encode texts into the pieces of a SentencePiece BPE model, and decode them.

A batch's distinct words are laid end to end and indexed by a suffix array.
Binary search finds where each piece of the vocabulary occurs; these edges, laid
out by position, tell for any two neighbouring symbols which piece they join
into. Relaxing them from the best-ranked piece on gives the model's encoding.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtiming.llm.hashing import pieces as batches_of, text_bytes

SPACE = "▁"
_NONE = np.iinfo(np.int32).max
_BREAK = 1
#: Three numbers of so many bits fit in one 64-bit sort key.
_PACKED = 21


def suffix_order(codes: np.ndarray, length: int) -> np.ndarray:
    """Order all suffixes by at least their first ``length`` codes, doubling the compared prefix with every sort.

    Ranks of both halves and the position share one integer, so plain integers are
    sorted. There must be fewer than 2**21 codes.
    """
    n, known = len(codes), 1
    rank, place = codes.astype(np.uint64), np.arange(n, dtype=np.uint64)
    order = place
    while known < length:
        keys = (rank << np.uint64(2 * _PACKED)) | place
        keys[:-known] |= rank[known:] << np.uint64(_PACKED)
        keys.sort()
        order = (keys & np.uint64((1 << _PACKED) - 1)).astype(np.int64)
        keys >>= np.uint64(_PACKED)
        rank[order] = np.cumsum(np.append(True, keys[1:] != keys[:-1])[:n], dtype=np.uint64)
        known *= 2
    return order


class PieceModel:
    """A BPE vocabulary prepared for matching: ``rank`` orders pieces from the first to join."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.text = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        plain = [i for i in range(len(self.text))
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.single = {self.text[i]: i for i in plain if len(self.text[i]) == 1}
        joined = sorted((i for i in plain if len(self.text[i]) > 1), key=lambda i: (-model.get_score(i), i))
        self.by_rank = np.array(joined, np.int32)
        self.longest = max((len(self.text[i]) for i in joined), default=1)
        letters = sorted({c for i in joined for c in self.text[i]})
        self.code = np.zeros(0x110000, ">u2")
        self.code[[ord(c) for c in letters]] = np.arange(2, len(letters) + 2)
        length = np.array([len(self.text[i]) for i in joined])
        table = np.zeros((len(joined), self.longest), ">u2")
        for row, i in enumerate(joined):
            table[row, :length[row]] = self.code[[ord(c) for c in self.text[i]]]
        after = table.copy()
        after[np.arange(self.longest) >= length[:, None]] = 0xFFFF
        self.length, self.first, self.last = length, self._strings(table), self._strings(after)

    def _strings(self, table: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(table).view(f"S{2 * self.longest}").ravel()

    def joins(self, letters: np.ndarray) -> np.ndarray:
        """``[position, length]``: the rank of the piece that occurs there, or ``_NONE``."""
        codes = np.zeros(len(letters) + self.longest, ">u2")
        codes[:len(letters)] = np.maximum(self.code[letters], _BREAK)
        suffixes = self._strings(np.lib.stride_tricks.sliding_window_view(codes, self.longest)[:len(letters)])
        order = suffix_order(codes[:len(letters)], self.longest) if len(letters) < 1 << _PACKED else np.argsort(suffixes)
        ordered = suffixes[order]
        low, high = np.searchsorted(ordered, self.first), np.searchsorted(ordered, self.last, side="right")
        times = high - low
        rank = np.repeat(np.arange(len(low), dtype=np.int32), times)
        place = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(low, times)
        table = np.full((len(letters) + 1, self.longest + 1), _NONE, np.int32)
        table[order[place], self.length[rank]] = rank
        return table


def encode_words(model: PieceModel, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words in one array, and where each word's begin and end."""
    letters = np.frombuffer("".join(words).replace(" ", SPACE).encode("utf-32-le"), "<u4")
    table = model.joins(letters)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    start, word = np.arange(len(letters), dtype=np.int32), np.repeat(np.arange(len(words), dtype=np.int32), sizes)
    end = start + np.int32(1)
    last = np.zeros(len(letters), np.int32)
    while len(start):
        inner = word[1:] == word[:-1]
        span = end[1:] - start[:-1]
        span[~inner | (span > model.longest)] = 0
        rank = np.append(table[start[:-1], span], np.int32(_NONE))
        begins = np.flatnonzero(np.append(True, ~inner))
        best = np.repeat(np.minimum.reduceat(rank, begins), np.diff(begins, append=len(word)))
        going = best != _NONE
        last[start[~going]] = end[~going]
        start, end, word, chosen = start[going], end[going], word[going], (rank == best)[going]
        at = np.flatnonzero(chosen)
        if len(at):
            run = np.arange(len(at)) - np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, np.arange(len(at)), 0))
            at = at[run % 2 == 0]
            end[at] = end[at + 1]
            kept = np.ones(len(start), bool)
            kept[at + 1] = False
            start, end, word = start[kept], end[kept], word[kept]
        elif len(start):
            raise AssertionError("an open word has a pair to join")
    start = np.flatnonzero(last)
    end = last[start]
    ids = np.empty(len(start), np.int32)
    joined = end - start > 1
    ids[joined] = model.by_rank[table[start[joined], (end - start)[joined]]]
    alone = np.flatnonzero(~joined)
    found, which = np.unique(letters[start[alone]], return_inverse=True)
    known = np.array([model.single.get(chr(c), -1) for c in found], np.int32)
    ids[alone] = known[which] if len(found) else 0
    missing = np.flatnonzero(ids < 0)
    if len(missing):
        spelled = [chr(c).encode("utf-8", "replace") for c in letters[start[missing]]]
        repeat = np.ones(len(ids), np.int64)
        repeat[missing] = [len(s) for s in spelled]
        start, ids = np.repeat(start, repeat), np.repeat(ids, repeat)
        ids[ids < 0] = model.bytes[np.frombuffer(b"".join(spelled), np.uint8)]
    return ids, np.searchsorted(start, np.append(0, np.cumsum(sizes)))


class WordBank:
    """Encodings of the words met so far, so that a frequent word is matched once per task."""

    def __init__(self, model: PieceModel, most: int = 1_000_000) -> None:
        self.model, self.most = model, most
        self._clear()

    def _clear(self) -> None:
        self.row: dict[str, int] = {}
        self.ids, self.bounds = np.empty(0, np.int32), np.zeros(1, np.int64)

    def rows(self, words: list[str]) -> np.ndarray:
        """Each distinct word's place in ``bounds``, which says where in ``ids`` its pieces are."""
        if len(self.row) > self.most:
            self._clear()
        found = np.fromiter(map(self.row.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new = [words[i] for i in missing]
            ids, bounds = encode_words(self.model, new)
            found[missing] = np.arange(len(self.row), len(self.row) + len(new))
            self.row.update(zip(new, found[missing].tolist()))
            self.bounds = np.append(self.bounds, bounds[1:] + len(self.ids))
            self.ids = np.append(self.ids, ids)
        return found


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' words in one array, and where each text's words begin and end.

    A word is a run of spaces and what follows up to the next one. Every text gets
    a space in front; NULL and empty texts have no words.
    """
    texts = pc.replace_substring(texts.fill_null("").cast(pa.large_string()), SPACE, " ")
    blank, none = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    data, ends = text_bytes(pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(blank, texts, none)))
    begins = data == ord(" ")
    begins[1:] &= ~begins[:-1]
    begins[ends[:-1][np.diff(ends) > 0]] = True
    start = np.flatnonzero(begins)
    bounds = pa.py_buffer(np.append(start, len(data)))
    return pa.LargeStringArray.from_buffers(len(start), bounds, pa.py_buffer(data)), np.searchsorted(start, ends)


def encode_texts(docs: DataFrame, model_path: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``<key>, pieces`` for every document, equal to the model library's own encoding.

    NULL and empty texts have no pieces. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceModel(model_path))
    rows = docs.select(F.col(key), F.col(text))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bank = WordBank(shared.value)
        for whole in batches:
            for batch in batches_of(whole, 1):
                words, count = split_words(batch.column(1))
                coded = words.dictionary_encode()
                code = bank.rows(coded.dictionary.to_numpy(zero_copy_only=False).tolist())[coded.indices.to_numpy()]
                begin = bank.bounds[code]
                size = bank.bounds[code + 1] - begin
                ends = np.append(0, np.cumsum(size))
                place = np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.ListArray.from_arrays(pa.array(ends[count], pa.int32()), pa.array(bank.ids[place]))],
                    [key, "pieces"])

    return rows.mapInArrow(encode, f"`{key}` {rows.schema[key].dataType.simpleString()}, pieces array<int>")


def join_pieces(spelled: pa.Array, lists: pa.Array) -> pa.Array:
    """The text of every list of pieces, without the space in front; NULL has an empty text."""
    letters = spelled.take(lists.flatten())
    ends = np.append(0, np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy()))
    bounds = np.frombuffer(letters.buffers()[1], np.int64)[ends]
    data = np.frombuffer(letters.buffers()[2] or b"", np.uint8)
    filled = np.diff(bounds) > 0
    data = np.delete(data, bounds[:-1][filled])
    bounds = bounds - np.append(0, np.cumsum(filled))
    texts = pa.Array.from_buffers(pa.large_binary(), len(lists), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def decode_texts(encoded: DataFrame, model_path: str, *, key: str = "doc_id") -> DataFrame:
    """``<key>, pieces, text``: the text of every list of pieces; a space mark is a space."""
    model = PieceModel(model_path)
    spelled = [t.replace(SPACE, " ").encode() for t in model.text]
    for byte, i in enumerate(model.bytes):
        spelled[i] = bytes([byte])
    shared = encoded.sparkSession.sparkContext.broadcast(spelled)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.array(shared.value, pa.large_binary())
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                part = batch.slice(start, 200)
                yield pa.RecordBatch.from_arrays([*part.columns, join_pieces(table, part.column(1))], [key, "pieces", "text"])

    kind = encoded.schema[key].dataType.simpleString()
    return encoded.select(key, "pieces").mapInArrow(decode, f"`{key}` {kind}, pieces array<int>, text string")


def default_model() -> str:
    """The 32,000-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
