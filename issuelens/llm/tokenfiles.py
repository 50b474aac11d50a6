"""Token ids of a corpus in files of Simple-8b words.

A word has 64 bits: a selector of four and sixty of data, into which as many ids
of equal width go as fit.  An id too wide to be packed escapes into a word of its own.  Words
never cross a block of ``BLOCK`` ids, and the files keep the word at which
each block starts, so all blocks are packed and read side by side.

Spark writes the files as Parquet, whose committed output survives lost and
repeated tasks.  Each row holds a segment of consecutive documents: their ids and
token counts, the words, and the word offset of every block.  Rows and files
follow the order of document ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelens.llm.bytebpe import LibraryWords, _encoder
from issuelens.llm.scratch import Scratch
from issuelens.llm.textblocks import text_blocks

BLOCK = 1024
END_ID = 2
# Ids in a word and bits of each, by selector.  The last one is the escape.
PACKINGS = (
    (60, 1), (30, 2), (20, 3), (15, 4), (12, 5), (10, 6), (8, 7), (7, 8),
    (6, 10), (5, 12), (4, 15), (3, 20), (2, 30), (1, 60),
)
COUNTS = np.array([n for n, _ in PACKINGS])

SEGMENTS = (
    "part int, start long, n_ids long, doc_ids array<long>, n_tokens array<long>,"
    " words binary, block_words binary"
)


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(words, block_words)``: the packed ids and the first word of each block, then their number."""
    n_blocks = -(-len(ids) // BLOCK)
    values = np.zeros((n_blocks, BLOCK + COUNTS[0]), np.uint64)
    padded = np.zeros(n_blocks * BLOCK, np.uint64)
    padded[: len(ids)] = ids
    values[:, :BLOCK] = padded.reshape(n_blocks, BLOCK)
    sizes = np.full(n_blocks, BLOCK)
    if len(ids) % BLOCK:
        sizes[-1] = len(ids) % BLOCK
    # At each place, the first packing that fits holds the most ids.  Places after a block are zeros.
    best = np.full((n_blocks, BLOCK), len(PACKINGS) - 1, np.uint8)
    widest, reach = np.frexp(values.astype(np.float64))[1].astype(np.uint8), 1
    for k in range(len(PACKINGS) - 2, -1, -1):
        count, width = PACKINGS[k]
        while reach < count:  # bits of the widest of the next ``count`` ids
            step = min(reach, count - reach)
            widest = np.maximum(widest[:, :-step], widest[:, step:])
            reach += step
        best[widest[:, :BLOCK] <= width] = k
    lanes, at = np.arange(n_blocks), np.zeros(n_blocks, np.int64)
    where, chosen = [], []
    while len(lanes):
        picked = best[lanes, at]
        where.append(lanes * BLOCK + at)
        chosen.append(picked)
        at = at + COUNTS[picked]
        going = at < sizes[lanes]
        lanes, at = lanes[going], at[going]
    where = np.concatenate(where) if where else np.zeros(0, np.int64)
    chosen = np.concatenate(chosen) if chosen else np.zeros(0, np.uint8)
    order = np.argsort(where)
    where, chosen = where[order], chosen[order]
    words = chosen.astype(np.uint64)
    row, column = where // BLOCK, where % BLOCK
    for k, (count, width) in enumerate(PACKINGS):
        own = np.flatnonzero(chosen == k)
        for j in range(count):
            words[own] |= values[row[own], column[own] + j] << np.uint64(4 + j * width)
    return words, np.searchsorted(where, np.arange(n_blocks + 1) * BLOCK)


def unpack(words: np.ndarray, block_words: np.ndarray, n_ids: int) -> np.ndarray:
    """The ids that ``pack`` was given."""
    selectors = (words & np.uint64(15)).astype(np.int64)
    counts = COUNTS[selectors]
    before = np.cumsum(counts) - counts
    n_blocks = len(block_words) - 1
    block = np.repeat(np.arange(n_blocks), np.diff(block_words))
    first = block * BLOCK + before - before[block_words[:-1]][block]
    out = np.zeros(n_blocks * BLOCK + COUNTS[0], np.uint32)
    ends = np.minimum((block + 1) * BLOCK, n_ids)
    for k, (count, width) in enumerate(PACKINGS):
        own = np.flatnonzero(selectors == k)
        mask = np.uint64((1 << width) - 1)
        for j in range(count):
            inside = own[first[own] + j < ends[own]]
            out[first[inside] + j] = words[inside] >> np.uint64(4 + j * width) & mask
    return out[:n_ids]


def write(texts: DataFrame, tokenizer: str, scratch: Scratch, end_id: int = END_ID) -> DataFrame:
    """Encode the texts, end each with ``end_id`` and write the files in order of ``doc_id``."""

    def segments(batches):
        encoder = _encoder(LibraryWords, tokenizer)
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                ids, offsets = encoder.encode(block)
                ids = np.insert(ids, offsets[1:], end_id)
                words, block_words = pack(ids)
                row = {
                    "part": part,
                    "start": start,
                    "n_ids": len(ids),
                    "doc_ids": batch.column("doc_id").slice(block.first, len(block)).to_pylist(),
                    "n_tokens": np.diff(offsets) + 1,
                    "words": words.astype("<u8").tobytes(),
                    "block_words": block_words.astype("<u4").tobytes(),
                }
                start += len(ids)
                yield pa.RecordBatch.from_pylist([row], SCHEMA)

    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return scratch.store(ordered.mapInArrow(segments, SEGMENTS))


SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("start", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
        ("words", pa.binary()),
        ("block_words", pa.binary()),
    ]
)


def read(files: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document in the files.

    ``start`` counts the ids of all documents before it, ``ids`` are
    little-endian unsigned 32-bit integers.
    """

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words = np.frombuffer(row["words"], "<u8")
                ids = unpack(words, np.frombuffer(row["block_words"], "<u4").astype(np.int64), row["n_ids"])
                ends = np.cumsum(row["n_tokens"])
                starts = ends - row["n_tokens"]
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(row["doc_ids"], pa.int64()),
                        pa.array(row["before"] + row["start"] + starts),
                        pa.array(row["n_tokens"], pa.int64()),
                        pa.array([data[4 * a : 4 * b] for a, b in zip(starts, ends)], pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    parts = files.groupBy("part").agg(F.sum("n_ids").alias("size"))  # a row for each file
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("part", F.coalesce(F.sum("size").over(order), F.lit(0)).alias("before"))
    return files.join(F.broadcast(before), "part").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def stored_tokens(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of every document, written to files and read back.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text is an empty one and has only the end id.  Repeated documents are
    stored once for each time they occur; documents without an id come first.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return read(write(texts, tokenizer, Scratch(spark, "token-files")))

