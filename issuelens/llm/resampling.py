"""Draws documents whose words are distributed like those of a target corpus.

Runs of one to three words fall into buckets by their checksum.  A bucket's gain is the
logarithm of how much more frequent it is in the target than in the documents, and a
document's weight is the sum of the gains of its runs.

Weights are exact sums of whole numbers, taken in slices of bits.  The counts of a
document's buckets are written as bit planes, one bit for each bucket in each plane, and so are
the gains, in two's complement.  For every pair of planes the common bits are counted and
added with the power of two that both planes stand for.

Gumbel noise from a hash of each id turns the highest scores into a draw without
replacement, in proportion to the exponentials of the weights.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelens.llm.crc import checksums, joined
from issuelens.llm.scratch import Scratch
from issuelens.llm.textblocks import byte_table, lower_ascii, text_blocks, words

BUCKETS = 10_000
LONGEST_RUN = 3
GAIN_UNIT = 1000
GAIN_BITS = 32  # of a gain in two's complement
# Every byte but ASCII characters that are no letters or digits, after lower-casing.
IS_WORD = ~byte_table(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
_SPACE = checksums(np.frombuffer(b" ", np.uint8), np.array([0]), np.array([1]))
# Documents whose counts are held side by side.
TOGETHER = 64


def _text_buckets(column: pa.Array):
    """``(first row, n_words, buckets, text)`` of blocks of texts: the bucket and text of every run."""
    for block in text_blocks(column):
        data = lower_ascii(block.data)
        start, end, first = words(data, block.offsets, IS_WORD)
        text = np.repeat(np.arange(len(block)), np.diff(first))
        single, size = checksums(data, start, end), end - start
        followed = joined(single, np.broadcast_to(_SPACE, len(single)), np.ones(len(single), np.int64))
        run, run_size = single, size
        buckets, owners = [single], [text]
        for n in range(1, LONGEST_RUN):
            # Every run of n + 1 words is a word, a space and the run of n words after it.
            run = joined(followed[: len(run) - 1], run[1:], run_size[1:])
            run_size = size[: len(run)] + 1 + run_size[1:]
            whole = text[: len(run)] == text[n:]
            buckets.append(run[whole])
            owners.append(text[: len(run)][whole])
        yield block.first, np.diff(first), np.concatenate(buckets) % BUCKETS, np.concatenate(owners)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of words of all the texts fall into each bucket."""

    def count(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, buckets, _ in _text_buckets(batch.column("text")):
                counts += np.bincount(buckets, minlength=BUCKETS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["bucket", "n"])

    counted = texts.select(F.col("text").cast("string")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(BUCKETS, np.int64)
    for bucket, n in counted.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket in ``1 / GAIN_UNIT``, smoothed by one run in every bucket."""
    all_source, all_target = float(source.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [
            math.floor(GAIN_UNIT * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target)))
            for s, t in zip(source.tolist(), target.tolist())
        ],
        np.int64,
    )


def _planes(values: np.ndarray, bits: int) -> np.ndarray:
    """``[row, plane, word]``: bit ``plane`` of every value of a row, packed into 64-bit words."""
    padded = np.zeros((len(values), -(-values.shape[1] // 64) * 64), np.int64)
    padded[:, : values.shape[1]] = values
    planes = [np.packbits((padded >> j & 1).astype(np.uint8), axis=1).view(np.uint64) for j in range(bits)]
    return np.stack(planes, axis=1)


class Gains:
    def __init__(self, gains: np.ndarray) -> None:
        planes = _planes(gains[None, :], GAIN_BITS)[0]
        worth = [1 << j for j in range(GAIN_BITS - 1)] + [-(1 << (GAIN_BITS - 1))]
        # The planes above the largest gain all repeat the sign, so one of them stands for all.
        top = GAIN_BITS - 1
        while top and np.array_equal(planes[top - 1], planes[GAIN_BITS - 1]):
            top -= 1
        self.planes = np.concatenate([planes[:top], planes[GAIN_BITS - 1 :]])
        self.worth = np.array([*worth[:top], -(1 << top)], np.int64)

    def weights(self, counts: np.ndarray) -> np.ndarray:
        """Sum of each row's counts times the gains."""
        bits = int(counts.max(initial=0)).bit_length()
        total = np.zeros(len(counts), np.int64)
        for j, plane in enumerate(np.moveaxis(_planes(counts, bits), 1, 0) if bits else ()):
            common = np.bitwise_count(plane[:, None, :] & self.planes).sum(axis=2, dtype=np.int64)
            total += (common @ self.worth) << j
        return total


def text_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, n_words, n_features, weight)`` of every document."""
    by_plane = Gains(gains)

    def weigh(batches):
        for batch in batches:
            for first, n_words, buckets, text in _text_buckets(batch.column("text")):
                order = np.argsort(text, kind="stable")
                buckets, text = buckets[order], text[order]
                lows = np.arange(0, len(n_words), TOGETHER)
                cuts = np.searchsorted(text, np.append(lows, len(n_words)))
                weights = np.zeros(len(n_words), np.int64)
                for low, a, b in zip(lows, cuts, cuts[1:]):
                    rows = min(TOGETHER, len(n_words) - low)
                    at = (text[a:b] - low) * BUCKETS + buckets[a:b]
                    counts = np.bincount(at, minlength=rows * BUCKETS).reshape(rows, BUCKETS)
                    weights[low : low + rows] = by_plane.weights(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(n_words)),
                        pa.array(n_words),
                        pa.array(np.bincount(text, minlength=len(n_words))),
                        pa.array(weights),
                    ],
                    ["doc_id", "n_words", "n_features", "weight"],
                )

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")


def resample(
    spark: SparkSession,
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    least_words: int = 20,
    seed: int = 42,
) -> DataFrame:
    """``(doc_id, n_words, n_features, weight, score, rank)`` of every document.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` needs ``text``; other columns are ignored.
    ``percent`` of the documents with at least ``least_words`` words are drawn and
    numbered from the highest score; the ``rank`` of the others is null.  A null or
    empty text has no features and the weight 0.  Repeated rows are drawn each on its own.  A
    document without an id has no score and cannot be drawn.
    """
    scratch = Scratch(spark, "resampling")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    share = (F.conv(F.left(digest, F.lit(8)), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-GAIN_UNIT * F.log(-F.log(share)))
    scored = scratch.store(text_weights(docs, gains).withColumn("score", (F.col("weight") + noise).cast("long")))
    can_be_drawn = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    # Sorted across tasks and stored, so that the tasks' sizes and rows belong together.
    ranked = scratch.store(
        scored.where(can_be_drawn)
        .orderBy(F.desc("score"), "doc_id")
        .select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("place"))
    )
    tasks = ranked.groupBy("task").agg(F.count("place").alias("size"), F.min("place").alias("first"))
    so_far = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", "first", F.coalesce(F.sum("size").over(so_far), F.lit(0)).alias("before"))
    drawn = percent * ranked.count() // 100
    rank = F.col("place") - F.col("first") + F.col("before") + 1
    ranked = ranked.join(F.broadcast(tasks), "task").withColumn("rank", F.when(rank <= drawn, rank))
    columns = ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    others = scored.where(~can_be_drawn).withColumn("rank", F.lit(None).cast("long"))
    return ranked.select(columns).union(others.select(columns))
