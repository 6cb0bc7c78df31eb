"""Pack tokenized documents into fixed-length training sequences of balanced cost.

Each task tokenizes its documents and packs them in windows of a few hundred
sequences, so packing needs no shuffle and holds one window in memory:

1. whole sequences are cut off the front of long documents;
2. the rest go, longest first, to the sequence with the lowest attention
   cost (a linear plus a quadratic term per document) that has room;
3. a document that fits nowhere is cut at the rooms that are left, so every
   sequence of a window is full. What is left over joins the next window.

A task's last tokens, fewer than one sequence, form sequences whose lengths
are powers of two, which need no padding either.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Distinct words whose ids a Python worker remembers, and the bytes of the longest such word (about 200 and at most 500 bytes each).
CACHED_WORDS = 700_000
CACHED_LENGTH = 64
# Tokens per record batch handed back to Spark.
BATCH_TOKENS = 2_000_000


class WordIds(dict):
    """Token ids of a white-space delimited word, as little-endian 32-bit bytes.

    Byte-pair tokenizers that drop white space encode each word on its own,
    so a text's ids are those of its words in a row. Closing punctuation is
    split off first, which makes most words repeats. If the vocabulary keeps
    runs of lower-case letters whole, such a word goes to its merge rules
    directly, without the tokenizer's normalization and splitting.
    """

    CLOSING = b".,;:!?#*$%&|"

    def __init__(self, tokenizer_json: str):
        super().__init__()
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merges = self.tokenizer.model
        self.byte_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        probes = ("the", "words", "Élan", "straße", "año", "Слово", "internationalisation")
        self.whole_letters = all(self.letter_ids(w.lower()) == self.full_ids(w) for w in probes)

    def full_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def letter_ids(self, letters: str) -> list[int]:
        if not letters.isascii():
            letters = self.byte_letters.pre_tokenize_str(letters)[0][0]
        return [t.id for t in self.merges.tokenize(letters)]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text, core = word.decode(), word.rstrip(self.CLOSING)
        if core and core != word and core.decode()[-1].isalnum():
            ids = self[core] + self[word[len(core) :]]
        else:
            letters = text.lower()
            # A capital sigma has two lower-case forms, between which tokenizers differ.
            plain = letters.isalpha() and "\u03a3" not in text and unicodedata.is_normalized("NFC", text)
            found = self.letter_ids(letters) if plain and self.whole_letters else self.full_ids(text)
            ids = np.asarray(found, dtype="<u4").tobytes()
        if len(word) <= CACHED_LENGTH:  # texts without spaces are one word
            self[word] = ids
        return ids

    def text_ids(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.encode().split()))


def fill_sequences(lengths: list[int], count: int, capacity: int, linear: float, quadratic: float) -> list[list[tuple[int, int, int]]]:
    """Fill ``count`` sequences: per sequence, its (item, start, length) parts.

    The items' total length must be at least ``count * capacity``; parts that
    no sequence takes are the ends of the shortest items.
    """
    room = np.full(count, capacity, dtype=np.int64)
    cost = np.zeros(count)
    sequences: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
    free = count * capacity
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        start, left = 0, lengths[item]
        while left and free:
            fits = room >= left
            if not fits.any():
                fits = room > 0
            s = int(np.where(fits, cost, np.inf).argmin())
            part = min(left, int(room[s]))
            sequences[s].append((item, start, part))
            room[s] -= part
            cost[s] += linear * part + quadratic * part * part
            start, left, free = start + part, left - part, free - part
    return sequences


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int = 2,
    capacity: int = 4096,
    linear: float = 1.0,
    quadratic: float = 1 / 1024,
    window: int = 256,
) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) laid out in sequences of ``capacity`` tokens.

    A document is its text's token ids followed by ``end_id``. Returns per
    piece: doc_id, start (the document's ids before it), length, tokens (the
    piece's ids as little-endian unsigned 32-bit values), doc_tokens,
    sequence_id and offset (position in the sequence, gapless from 0).
    Sequences are full or a power of two long.

    A null text counts as empty (one piece with only ``end_id``); repeated
    rows are packed as often as they occur; other columns are ignored; an
    empty table gives no rows. ``window`` sequences are balanced at a time.
    ``tokenizer_file`` is a local file in the format of the ``tokenizers``
    library for a vocabulary that drops white space; tasks get its content.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema["doc_id"].dataType
    schema = T.StructType(
        [
            T.StructField("doc_id", id_type),
            T.StructField("start", T.LongType()),
            T.StructField("length", T.LongType()),
            T.StructField("tokens", T.BinaryType()),
            T.StructField("doc_tokens", T.LongType()),
            T.StructField("sequence_id", T.LongType()),
            T.StructField("offset", T.LongType()),
        ]
    )
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words_of(vocabulary.value)
        next_id = TaskContext.get().partitionId() << 33
        out: list[tuple] = []
        out_tokens = 0
        id_arrow = pa.int64()
        # Waiting items: (doc_id, start in the document, ids as bytes, tokens of the document).
        waiting: list[tuple] = []
        waiting_tokens = 0

        def place(parts: list[tuple[int, int, int]], items: list[tuple]) -> None:
            nonlocal next_id, out_tokens
            offset = 0
            for item, start, length in parts:
                doc, begin, ids, total = items[item]
                out.append((doc, begin + start, length, ids[4 * start : 4 * (start + length)], total, next_id, offset))
                offset += length
            out_tokens += offset
            next_id += 1

        def balance() -> None:
            """Fill as many whole sequences as the waiting items allow."""
            nonlocal waiting, waiting_tokens
            count = waiting_tokens // capacity
            used = [0] * len(waiting)
            for parts in fill_sequences([len(w[2]) // 4 for w in waiting], count, capacity, linear, quadratic):
                place(parts, waiting)
                for item, _, length in parts:
                    used[item] += length
            waiting = [(d, b + u, ids[4 * u :], n) for (d, b, ids, n), u in zip(waiting, used) if 4 * u < len(ids)]
            waiting_tokens -= count * capacity

        def batch() -> pa.RecordBatch:
            nonlocal out_tokens
            kinds = [id_arrow, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            made = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], schema.names)
            out.clear()
            out_tokens = 0
            return made

        for incoming in batches:
            id_arrow = incoming.schema.field(0).type
            for doc, text in zip(incoming.column(0).to_pylist(), incoming.column(1)):
                ids = words.text_ids(text.as_py() or "") + end
                total = len(ids) // 4
                whole = total - total % capacity
                for start in range(0, whole, capacity):
                    place([(0, start, capacity)], [(doc, 0, ids, total)])
                if whole < total:
                    waiting.append((doc, whole, ids[4 * whole :], total))
                    waiting_tokens += total - whole
                if waiting_tokens >= window * capacity:
                    balance()
                if out_tokens >= BATCH_TOKENS:
                    yield batch()
        if waiting:
            balance()
            size = capacity
            while waiting_tokens:
                size = 1 << (waiting_tokens.bit_length() - 1)
                parts, room = [], size
                for i, w in enumerate(waiting):
                    length = min(room, len(w[2]) // 4)
                    if length:
                        parts.append((i, 0, length))
                        room -= length
                place(parts, waiting)
                for i, _, length in parts:
                    d, b, ids, n = waiting[i]
                    waiting[i] = (d, b + length, ids[4 * length :], n)
                waiting_tokens -= size
        if out:
            yield batch()

    return docs.select("doc_id", "text").mapInArrow(pack, schema)


_LOADED: dict[int, WordIds] = {}


def _words_of(tokenizer_json: str) -> WordIds:
    """The worker's word cache for a vocabulary, kept between tasks."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = WordIds(tokenizer_json)
    return _LOADED[key]
