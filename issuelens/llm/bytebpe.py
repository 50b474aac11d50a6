"""Byte-level BPE encoding and decoding of whole columns of text.

A tokenizer's JSON file gives the vocabulary, the merges and the special tokens.  Texts are
cut into words by array operations over a block of texts; each distinct word of
a block is encoded once, and the ids are then laid out for all its places.

A word is merged in a contiguous array of part boundaries with the rank of every
adjacent pair beside it: find the lowest rank, delete the boundary, refresh the
ranks of both neighbours.  That is quadratic in the length of the word, so
very long words keep their pairs in a heap, with the same result.
"""

from __future__ import annotations

import functools
import heapq
import json
import os
import re
import unicodedata
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelens.llm.textblocks import Block, running_hash, span_hash, text_blocks

OTHER, LETTER, NUMBER, SPACE = range(4)
# Endings that stay together with their apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
LONG_WORD = 256
# Distinct words that a process remembers before it starts anew.
REMEMBERED = 400_000
NO_RANK = 1 << 60
DECODED = "doc_id long, ids binary, text string"


@functools.cache
def _character_classes() -> np.ndarray:
    """The class of every code point: letter, number, white space or other."""
    table = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        kind = unicodedata.category(chr(code))[0]
        if kind == "L":
            table[code] = LETTER
        elif kind == "N":
            table[code] = NUMBER
        elif chr(code).isspace() and not 0x1C <= code <= 0x1F:
            table[code] = SPACE
    return table


def word_starts(codes: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Where words start among code points; ``pieces`` are the starts of independent texts.

    A word is a contraction; or letters, numbers or other characters, with one blank before
    them; or white space.  White space before a word leaves it the last character.
    """
    n = len(codes)
    kind = _character_classes()[codes]
    first = np.zeros(n + 1, bool)
    first[pieces] = True
    first[n] = True
    space = kind == SPACE
    starts = first[:n].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    # The last white-space character before a word starts a word, and a blank takes the word in.
    last_space = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:n])
    starts[last_space] = True
    starts[last_space[codes[last_space] == 0x20] + 1] = False
    quotes = np.flatnonzero((codes == 0x27) & starts)
    if len(quotes):
        padded = np.concatenate([codes, np.zeros(3, codes.dtype)])
        ends = np.concatenate([first, np.ones(3, bool)])
        for ending in CONTRACTIONS:
            fits = np.ones(len(quotes), bool)
            for k, letter in enumerate(ending, 1):
                fits &= (padded[quotes + k] == ord(letter)) & ~ends[quotes + k]
            at = quotes[fits]
            starts[at + 1] = False
            after = at + 1 + len(ending)
            starts[after[after < n]] = True
    return np.flatnonzero(starts)


class Vocabulary:
    """The tables of a byte-level BPE tokenizer, read from its JSON text."""

    def __init__(self, tokenizer: str) -> None:
        spec = json.loads(tokenizer)
        model = spec["model"]
        if model["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel":
            raise ValueError("not a byte-level BPE tokenizer")
        if spec["normalizer"] or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("normalisers and prefix spaces are not supported")
        to_byte = {c: b for b, c in enumerate(_byte_letters())}
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = 1 + max([*ids.values(), *self.special.values()])
        self.bytes_of = [b""] * size
        for token, i in ids.items():
            if token not in self.special:
                self.bytes_of[i] = bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.size = size
        self.byte_ids = [ids[c] for c in _byte_letters()]
        self.merges = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[ids[left] * size + ids[right]] = (rank, ids[left + right])


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in vocabulary files.

    Printable bytes stand for themselves and the others, in order, for the characters from 256 on.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b if b in shown else 256 + hidden.index(b)) for b in range(256)]


@functools.lru_cache(maxsize=2)
def _vocabulary(tokenizer: str) -> Vocabulary:
    return Vocabulary(tokenizer)


class RankArrayWords:
    """Encodes single words by merging in a contiguous array of ranks."""

    def __init__(self, tokenizer: str) -> None:
        self.vocabulary = _vocabulary(tokenizer)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        return [self._long(w) if len(w) > LONG_WORD else self._short(w) for w in words]

    def _short(self, word: bytes) -> list[int]:
        merges, size = self.vocabulary.merges, self.vocabulary.size
        none = (NO_RANK, 0)
        byte_ids = self.vocabulary.byte_ids
        parts = [byte_ids[b] for b in word]
        ranks = [merges.get(a * size + b, none)[0] for a, b in zip(parts, parts[1:])]
        while ranks and (lowest := min(ranks)) != NO_RANK:
            i = ranks.index(lowest)
            parts[i] = merges[parts[i] * size + parts[i + 1]][1]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = merges.get(parts[i - 1] * size + parts[i], none)[0]
            if i < len(ranks):
                ranks[i] = merges.get(parts[i] * size + parts[i + 1], none)[0]
        return parts

    def _long(self, word: bytes) -> list[int]:
        merges, size = self.vocabulary.merges, self.vocabulary.size
        parts = [self.vocabulary.byte_ids[b] for b in word]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts):
                pair = parts[i] * size + parts[after[i]]
                if pair in merges:
                    heapq.heappush(heap, (merges[pair][0], i, pair))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= len(parts) or parts[i] * size + parts[j] != pair:
                continue
            parts[i], parts[j] = merges[pair][1], -1
            after[i] = after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p >= 0]


class LibraryWords:
    """Encodes single words with the tokenizers library."""

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for every core already
        from tokenizers import Tokenizer

        self.vocabulary = _vocabulary(tokenizer)
        self.tokenizer = Tokenizer.from_str(tokenizer)

    def encode(self, words: list[bytes]) -> list[list[int]]:
        texts = [w.decode() for w in words]
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class TextEncoder:
    """Encodes blocks of texts, remembering the words it has met."""

    def __init__(self, words) -> None:
        self.words = words
        self.special = {k.encode(): i for k, i in words.vocabulary.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self.known = self._special_words()

    def _special_words(self) -> dict[bytes, bytes]:
        return {k: array("I", [i]).tobytes() for k, i in self.special.items()}

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)`` of the block's texts."""
        data = block.data.tobytes()
        if not data:
            return np.zeros(0, np.uint32), np.zeros(len(block.offsets), np.int64)
        byte_of = np.flatnonzero((block.data & 0xC0) != 0x80)
        codes = np.frombuffer(data.decode().encode("utf-32-le"), np.uint32)
        cuts = np.unique(block.offsets[:-1][np.diff(block.offsets) > 0])
        marks = self._special_places(data, block.offsets)
        pieces = np.unique(np.concatenate([cuts, marks.ravel()]))
        pieces = pieces[pieces < len(data)]
        start = byte_of[word_starts(codes, np.searchsorted(byte_of, pieces))]
        if len(marks):  # a special token is one word
            inner = np.searchsorted(marks[:, 0], start, side="left") - 1
            start = start[(inner < 0) | (start >= marks[np.maximum(inner, 0), 1])]
        end = np.append(start[1:], len(data))
        hashed = span_hash(running_hash(block.data), start, end)
        _, places, which = np.unique(hashed, return_index=True, return_inverse=True)
        words = [data[a:b] for a, b in zip(start[places].tolist(), end[places].tolist())]
        ids = self._word_ids(words)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), np.uint32)
        first = np.cumsum(sizes) - sizes
        lengths = sizes[which]
        ends = np.cumsum(lengths)
        out = flat[np.repeat(first[which] - ends + lengths, lengths) + np.arange(ends[-1])]
        return out, np.append(0, ends)[np.searchsorted(start, block.offsets)]

    def _special_places(self, data: bytes, offsets: np.ndarray) -> np.ndarray:
        """``(start, end)`` of the special tokens in the texts, none across two texts."""
        found = []
        if any(token in data for token in self.special):
            for low, high in zip(offsets.tolist(), offsets[1:].tolist()):
                found += [m.span() for m in self.special_pattern.finditer(data, low, high)]
        return np.array(found, np.int64).reshape(-1, 2)

    def _word_ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as 32-bit integers."""
        ids = [self.known.get(w) for w in words]
        missing = [i for i, own in enumerate(ids) if own is None]
        if missing:
            new = [array("I", own).tobytes() for own in self.words.encode([words[i] for i in missing])]
            if len(self.known) + len(new) > REMEMBERED:
                self.known = self._special_words()
            for i, own in zip(missing, new):
                ids[i] = own
                if len(words[i]) <= LONG_WORD:
                    self.known[words[i]] = own
        return ids


@functools.lru_cache(maxsize=2)
def _encoder(kind: type, tokenizer: str) -> TextEncoder:
    return TextEncoder(kind(tokenizer))


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer's JSON file, read once by the driver and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _encoded(batches, tokenizer: str):
    encoder = _encoder(RankArrayWords, tokenizer)
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            ids, offsets = encoder.encode(block)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(block.first, len(block)),
                    _binary(ids.astype("<u4").view(np.uint8), offsets * 4),
                ],
                ["doc_id", "ids"],
            )


def _decoded(batches, tokenizer: str):
    pieces = _vocabulary(tokenizer).bytes_of
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    first = np.cumsum(sizes) - sizes
    flat = np.frombuffer(b"".join(pieces), np.uint8)
    for batch in batches:
        for block in text_blocks(batch.column("ids")):
            ids = block.data.view("<u4")
            lengths = sizes[ids]
            ends = np.append(0, np.cumsum(lengths))
            data = flat[np.repeat(first[ids] - ends[:-1], lengths) + np.arange(ends[-1])].tobytes()
            cuts = ends[block.offsets // 4].tolist()
            texts = [data[a:b].decode(errors="replace") for a, b in zip(cuts, cuts[1:])]
            own = slice(block.first, block.first + len(block))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id")[own], batch.column("ids")[own], pa.array(texts, pa.string())],
                ["doc_id", "ids", "text"],
            )


def encode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids)``: the token ids of every text as little-endian unsigned 32-bit integers.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text is an empty one, and an empty text has no ids.  Special tokens written
    out in a text are encoded as such; none are added.
    """
    return _texts(docs).mapInArrow(lambda b: _encoded(b, tokenizer), "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, ids, text)`` of encoded texts, special tokens written out.

    Bytes that are no UTF-8, as in a cut-off sequence of ids, become replacement characters.
    """
    return encoded.select("doc_id", "ids").mapInArrow(lambda b: _decoded(b, tokenizer), DECODED)


def round_trip(docs: DataFrame, tokenizer: str) -> DataFrame:
    """What ``decode`` gives for ``encode``, with one Python process for each task instead of two."""
    return _texts(docs).mapInArrow(lambda b: _decoded(_encoded(b, tokenizer), tokenizer), DECODED)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))],
    ).cast(pa.binary())
