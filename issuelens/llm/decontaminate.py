"""Finds passages of benchmark items in documents by a prefix-filtered set join.

Every item is cut into windows of ten words.  A window is a set of shingles of
five words, and a document that holds the window holds all of them, so it is
enough to join one: the rarest, by how often the documents hold it.  The
shingle's place bounds where the window can start, and the words around it then
confirm or refute the whole window exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.keyfilter import KeyFilter, key_filter
from issuelens.llm.scratch import Scratch
from issuelens.llm.textblocks import (
    Block,
    byte_table,
    lower_ascii,
    running_hash,
    shingle_hash,
    span_hash,
    text_blocks,
    words,
)

WINDOW = 10
SHINGLE = 5
# Letters and digits in lower case, and every byte of a character beyond ASCII.
IS_WORD = byte_table(bytes([*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]))

WINDOWS = "item_id string, words array<string>, at int, shingle long"
PLACES = "doc_id long, row long, n_words long, hits array<struct<shingle:long,at:int,around:string>>"


def _tokens(block: Block):
    data = lower_ascii(block.data)
    start, end, first = words(data, block.offsets, IS_WORD)
    return data, start, end, first, span_hash(running_hash(data), start, end)


def _item_windows(batches):
    """Each distinct window of an item with every shingle in it.

    An item of fewer words than a window is one window, and of fewer than a
    shingle one shingle.
    """
    for batch in batches:
        ids = batch.column("item_id").to_pylist()
        rows = []
        for block in text_blocks(batch.column("text")):
            data, start, end, first, hashed = _tokens(block)
            for i in range(len(block)):
                low, high = int(first[i]), int(first[i + 1])
                if low == high:
                    continue
                text = [bytes(data[a:b]).decode() for a, b in zip(start[low:high], end[low:high])]
                length, size = min(WINDOW, len(text)), min(SHINGLE, len(text))
                rolled = shingle_hash(hashed[low:high], size).view(np.int64)
                for at in range(len(text) - length + 1):
                    window = text[at : at + length]
                    for k in range(length - size + 1):
                        rows.append((ids[block.first + i], window, k, int(rolled[at + k])))
        columns = list(zip(*rows)) or [[], [], [], []]
        types = [pa.string(), pa.list_(pa.string()), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types)], ["item_id", "words", "at", "shingle"]
        )


def _shingle_places(block: Block, sizes: list[int], wanted: KeyFilter):
    """Words of the block, and ``(text, shingle, word index)`` of the shingles that may be wanted."""
    data, start, end, first, hashed = _tokens(block)
    found = []
    for size in sizes:
        rolled = shingle_hash(hashed, size)
        at = np.flatnonzero(wanted.hits(rolled))
        text = np.searchsorted(first, at, side="right") - 1
        inside = at + size <= first[text + 1]
        found.append((text[inside], rolled[at[inside]], at[inside]))
    text, shingle, at = (np.concatenate(x) for x in zip(*found))
    return data, start, end, first, text, shingle, at


def _count_shingles(texts: DataFrame, sizes: list[int], wanted: KeyFilter) -> DataFrame:
    """``(shingle, n)``: how often the documents hold each shingle that may be wanted."""

    def count(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                shingle = _shingle_places(block, sizes, wanted)[5]
                hashes, n = np.unique(shingle, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(n)], ["shingle", "n"]
                )

    counted = texts.select("text").mapInArrow(count, "shingle long, n long")
    return counted.groupBy("shingle").agg(F.sum("n").alias("n"))


def _find_shingles(texts: DataFrame, sizes: list[int], wanted: KeyFilter) -> DataFrame:
    """Every document with its word count and the wanted shingles in it, each with the words around."""
    before, after = WINDOW - min(sizes, default=SHINGLE), WINDOW

    def find(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                data, start, end, first, text, shingle, at = _shingle_places(block, sizes, wanted)
                order = np.argsort(text, kind="stable")
                text, shingle, at = text[order], shingle[order], at[order]
                low = np.maximum(at - before, first[text])
                high = np.minimum(at + after, first[text + 1])
                # Words missing at a text's start keep their places, as empty words.
                around = [
                    " " * int(before - (p - a))
                    + " ".join(bytes(data[s:e]).decode() for s, e in zip(start[a:b], end[a:b]))
                    for p, a, b in zip(at, low, high)
                ]
                ends = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
                hits = pa.StructArray.from_arrays(
                    [
                        pa.array(shingle.view(np.int64)),
                        pa.array((at - first[text]).astype(np.int32)),
                        pa.array(around, pa.string()),
                    ],
                    ["shingle", "at", "around"],
                )
                own = slice(block.first, block.first + len(block))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id")[own],
                        batch.column("row")[own],
                        pa.array(np.diff(first)),
                        pa.ListArray.from_arrays(pa.array(ends), hits),
                    ],
                    ["doc_id", "row", "n_words", "hits"],
                )

    return texts.mapInArrow(find, PLACES)


def benchmark_overlap(spark: SparkSession, docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(doc_id, n_words, n_hit, n_items, items_sha256, contaminated)`` for every document.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and
    ``text``; other columns are ignored.  A word of a document is hit when it
    lies in an occurrence of an item's window of ten words, or of a whole item
    of fewer.  A null text has no words.  An item without an id still marks
    words but is not listed.  Repeated documents are returned once for each
    time they occur, and repeated items count once.
    """
    scratch = Scratch(spark, "decontaminate")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.monotonically_increasing_id().alias("row"),
    )
    items = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    windows = scratch.store(items.mapInArrow(_item_windows, WINDOWS).distinct())
    short = windows.where(f"size(words) < {SHINGLE}").select(F.size("words").alias("n")).distinct()
    sizes = sorted({SHINGLE, *(r.n for r in short.collect())})

    keys = scratch.store(windows.select("shingle").distinct())
    counts = _count_shingles(texts, sizes, key_filter(keys, "shingle"))
    rarest = (
        windows.join(counts, "shingle")  # a shingle that no document holds rules its window out
        .groupBy("item_id", "words")
        .agg(F.min(F.struct("n", "shingle", "at")).alias("rarest"), F.count(F.lit(1)).alias("met"))
        .where(f"met >= greatest(size(words) - {SHINGLE - 1}, 1)")
        .selectExpr("item_id", "words", "rarest.shingle as shingle", "rarest.at as offset")
    )
    prefix = scratch.store(rarest)
    keys = scratch.store(prefix.select("shingle").distinct())
    places = scratch.store(_find_shingles(texts, sizes, key_filter(keys, "shingle")))

    before = WINDOW - min(sizes)
    hits = places.select("row", "n_words", F.explode("hits").alias("hit")).select(
        "row", "n_words", "hit.*"
    )
    found = (
        hits.join(prefix, "shingle")
        .where("at >= offset and at - offset + size(words) <= n_words")
        .where(f"slice(split(around, ' '), {before + 1} - offset, size(words)) = words")
        .selectExpr("row", "item_id", "at - offset as start", "at - offset + size(words) as end")
    )
    found = scratch.store(found)
    listed = found.groupBy("row").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    # A window adds the words beyond the furthest end of the windows before it.
    spans = found.select("row", "start", "end").distinct().withColumn(
        "reached",
        F.expr(
            "coalesce(max(end) over (partition by row order by start, end"
            " rows between unbounded preceding and 1 preceding), 0)"
        ),
    )
    covered = spans.groupBy("row").agg(
        F.expr("sum(greatest(end - greatest(start, reached), 0))").alias("n_hit")
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    names = F.coalesce("items", F.array().cast("array<string>"))
    return (
        places.select("row", "doc_id", "n_words")
        .join(covered, "row", "left")
        .join(listed, "row", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size(names).cast("long").alias("n_items"),
            F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
        )
    )
