"""Removes long word sequences that occur more than once in the corpus.

A window is a fixed number of consecutive words.  Most windows occur once, so a count-min
sketch first tells which may be repeated, and only these are grouped exactly.

1. The sketch does not count every window but its anchor: of the shorter word runs in it,
   the one with the smallest hash.  Equal windows have equal anchors at the same distance, so an
   anchor has at least as many places as any window around it, and the sketch can only
   overestimate.  A long text has about ten anchors for each hundred windows.
2. Every task counts the cells of its anchors.  Merged, they leave a bit for each cell with
   two or more, in a table of bounded size.
3. Windows whose anchor has both its bits set are counted exactly.  Of these, the
   windows found only once are false alarms.  Each of them belongs to one document, so
   they go back there, and no frequent window ever has to be sent to its many places.
4. Each document loses the words of the windows with both bits that are no false alarms.

A small sketch lets more windows through to the exact count and changes no result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.scratch import Scratch
from issuelens.llm.textblocks import byte_table, mix, running_hash, shingle_hash, span_hash, text_blocks, words

WINDOW = 35
ANCHOR = 16
IS_WORD = ~byte_table(b" \t\n\v\f\r")
# Cells in each of the sketch's two rows: one for so many bytes of text, within bounds.
BYTES_PER_CELL = 8
LEAST_BITS, MOST_BITS = 12, 27
SKETCH_BUFFER = 1_000_000
_SECOND = np.uint64(0xA0761D6478BD642F)


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = pick(values[:-step], values[step:])
        have += step
    return values


class _Windows:
    """The windows of a block of texts, one for each word that starts one."""

    def __init__(self, block, size: int) -> None:
        self.start, self.end, self.first = words(block.data, block.offsets, IS_WORD)
        self.hashes = span_hash(running_hash(block.data), self.start, self.end)
        n_words = np.diff(self.first)
        starts = np.repeat(self.first[1:] - size, n_words) >= np.arange(len(self.start))
        self.places = np.flatnonzero(starts)  # first words of windows
        self.size, self.width = size, size - min(ANCHOR, size) + 1
        self.grams = shingle_hash(self.hashes, min(ANCHOR, size))
        self.anchors = np.zeros(len(self.start), np.uint64)
        if len(self.places):
            self.anchors[self.places] = _sliding(self.grams, self.width, np.minimum)[self.places]

    def anchor_places(self) -> np.ndarray:
        """The anchors, each once for every place it has."""
        if not len(self.places):
            return np.zeros(0, np.uint64)
        around = np.concatenate([np.zeros(self.width - 1, np.uint64), self.anchors[: len(self.grams)]])
        return self.grams[_sliding(around, self.width, np.maximum) == self.grams]

    def keys(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the windows at these places."""
        first, second = (shingle_hash(h, self.size) for h in (self.hashes, mix(self.hashes ^ _SECOND)))
        return first[places], second[places]


def _cells(anchors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchors' cells in both rows of the sketch; the second row lies behind the first."""
    drop = np.uint64(64 - bits)
    return mix(anchors) >> drop, (mix(anchors ^ _SECOND) >> drop) + np.uint64(1 << bits)


class Sketch:
    """One bit for each cell that counted two places or more."""

    def __init__(self, bits: int, table: np.ndarray) -> None:
        self.bits, self.table = bits, table

    def repeated(self, anchors: np.ndarray) -> np.ndarray:
        """Whether each anchor may have several places; never false if it has."""
        one, other = (
            self.table[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1)
            for cell in _cells(anchors, self.bits)
        )
        return (one & other).astype(bool)


def sketch(texts: DataFrame, size: int) -> Sketch:
    """The merged sketch of all the texts."""
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(int(n_bytes // BYTES_PER_CELL).bit_length(), LEAST_BITS), MOST_BITS)

    def count(batches):
        held, total = [], 0

        def report():
            cells, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(cells.view(np.int64)), pa.array(n)], ["cell", "n"])

        for batch in batches:
            for block in text_blocks(batch.column("text")):
                anchors = _Windows(block, size).anchor_places()
                held += _cells(anchors, bits)
                total += 2 * len(anchors)
                if total >= SKETCH_BUFFER:
                    yield report()
                    held, total = [], 0
        if held:
            yield report()

    counted = texts.select("text").mapInArrow(count, "cell long, n long")
    several = counted.groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    packed = (
        several.groupBy(F.expr("shiftright(cell, 6)").alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(cell & 63 as int)))").alias("bits"))
        .toArrow()
    )
    table = np.zeros(1 << (bits - 5), np.uint64)
    table[packed["at"].to_numpy()] = packed["bits"].to_numpy().view(np.uint64)
    return Sketch(bits, table)


def _estimated(texts: DataFrame, size: int, filter_: Sketch) -> DataFrame:
    """``(one, other, n, key)``: windows that may be repeated, counted within each block."""

    def find(batches):
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for block in text_blocks(batch.column("text")):
                windows = _Windows(block, size)
                places = windows.places[filter_.repeated(windows.anchors[windows.places])]
                one, other = windows.keys(places) if len(places) else (places.view(np.uint64),) * 2
                one, at, n = np.unique(one, return_index=True, return_counts=True)
                text = np.searchsorted(windows.first, places[at], side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(one.view(np.int64)),
                        pa.array(other[at].view(np.int64)),
                        pa.array(n),
                        pa.array(keys[block.first + text]),
                    ],
                    ["one", "other", "n", "key"],
                )

    return texts.mapInArrow(find, "one long, other long, n long, key long")


def _without_windows(
    block, size: int, filter_: Sketch, alarms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Words, removed words and what is left of each text, its words joined by one space."""
    windows = _Windows(block, size)
    places = windows.places[filter_.repeated(windows.anchors[windows.places])]
    if len(places):
        places = places[~np.isin(windows.keys(places)[0], alarms)]
    edges = np.zeros(len(windows.start) + 1, np.int64)
    edges[places] += 1
    edges[places + size] -= 1
    left = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    # Each word with the byte after it, which becomes the space.
    sizes = windows.end[left] - windows.start[left] + 1
    ends = np.cumsum(sizes)
    taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(windows.start[left] - ends + sizes, sizes)
    data = np.append(block.data, np.uint8(32))[taken]
    data[ends - 1] = 32
    data = data.tobytes()
    cuts = np.searchsorted(left, windows.first)
    at = np.append(0, ends)[cuts].tolist()
    n_words = np.diff(windows.first)
    return n_words, n_words - np.diff(cuts), [data[a : max(a, b - 1)] for a, b in zip(at, at[1:])]


def remove_repeats(spark: SparkSession, docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A word is removed if
    any ``size`` consecutive words around it also start at another place, in this or another
    row.  ``kept`` has the other words, joined by one space.  Windows are judged on the
    input, so no copy of a passage is left.  A null, empty or blank text has no words.
    Repeated rows are copies of each other, whatever their ids.
    """
    scratch = Scratch(spark, "repeated-passages")
    text = F.col("text").cast("string")
    # Rows may share a key: a false alarm is a window that no other row has.
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64(text))
    texts = docs.select(F.col("doc_id").cast("long"), key.alias("key"), text.alias("text"))
    filter_ = sketch(texts, size)
    alarms = (
        _estimated(texts.select("key", "text"), size, filter_)
        .groupBy("one", "other")
        .agg(F.sum("n").alias("n"), F.min("key").alias("key"))
        .where("n = 1")
        .groupBy("key")
        .agg(F.collect_list("one").alias("alarms"))
    )

    def remove(batches):
        for batch in batches:
            alarms = batch.column("alarms")
            for block in text_blocks(batch.column("text")):
                own = alarms.slice(block.first, len(block)).flatten().to_numpy(zero_copy_only=False)
                n_words, n_removed, kept = _without_windows(
                    block, size, filter_, own.astype(np.int64).view(np.uint64)
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(block.first, len(block)),
                        pa.array(n_words),
                        pa.array(n_removed),
                        pa.array(kept, pa.binary()),
                    ],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    joined = texts.join(scratch.store(alarms), "key", "left").select("doc_id", "text", "alarms")
    left = joined.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept binary")
    return left.withColumn("kept", F.col("kept").cast("string"))
