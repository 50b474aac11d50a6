"""Removes byte strings that occur earlier in the corpus, found with suffix arrays.

A string of ``LENGTH`` bytes is removed when it also starts earlier: in a
document with a smaller id, or earlier in the same one.  Equal strings must
meet in one shard, and most text repeats nowhere, so the work is dealt out by
anchors.  The anchor of a string is the smallest hash among the strings of
``GRAM`` bytes in it, which equal strings share.  Neighbouring strings mostly share
their anchor too and form a run.

1. Count the anchors of all documents; a string whose anchor occurs once has no
   equal and stays where it is.
2. Compare the other runs as a whole, by hash.  This settles the inside of
   copied passages: of equal runs only the earliest is left.
3. Deal out by anchor the text of runs that are left and share their anchor with
   a different run, as at the edges of copied passages.  In every shard, sort
   the suffixes, find those with a common prefix of ``LENGTH`` bytes, and mark
   all but the earliest.
4. Join the marked spans with their documents.

An anchor that very many different runs share has their strings compared singly,
each by its own hash, so no shard has to hold them all.  No shard searches another one's suffixes:
equal strings have the same shard, and merging sorted shards pair by pair would
grow with their square.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.llm.keyfilter import KeyFilter, key_filter
from issuelens.llm.scratch import Scratch
from issuelens.llm.suffixes import common_prefixes, suffix_array
from issuelens.llm.textblocks import Block, mix, running_hash, span_hash, text_blocks, window_hash

LENGTH = 100
GRAM = 32
# An anchor with more different runs than this has their strings dealt out singly.
FREQUENT = 20_000
SHARD_BYTES = 1 << 19

RUNS = "shard long, content long, doc_id long, start long, n_starts long, place long, periodic boolean, first boolean"
SNIPPETS = "doc_id long, start long, n_starts long, shard long, snippet binary"
SPANS = "doc_id long, start long, end long"


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def _anchors(block: Block, length: int):
    """``(grams, anchors, running hash)``; the anchor is 0 where no string of the text starts."""
    n, width = len(block.data), length - GRAM + 1
    running = running_hash(block.data)
    anchors = np.zeros(n, np.uint64)
    if n < length:
        return np.zeros(0, np.uint64), anchors, running
    grams = window_hash(running, GRAM)
    anchors[: n - length + 1] = _slide(grams, width, np.minimum)
    for low, high in zip(block.offsets.tolist(), block.offsets[1:].tolist()):
        anchors[max(low, high - length + 1) : high] = 0
    return grams, anchors, running


def _anchor_counts(texts: DataFrame, length: int) -> DataFrame:
    """``(anchor, n)``, the anchor mixed, for every anchor with more than one place in the documents."""
    width = length - GRAM + 1

    def count(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                grams, anchors, _ = _anchors(block, length)
                if not len(grams):
                    continue
                # A gram is an anchor if it is the smallest of any string around it.
                around = np.concatenate([np.zeros(width - 1, np.uint64), anchors[: len(grams)]])
                places = grams[_slide(around, width, np.maximum) == grams]
                values, n = np.unique(places, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mix(values).view(np.int64)), pa.array(n)], ["anchor", "n"]
                )

    counted = texts.select("text").mapInArrow(count, "anchor long, n long")
    return counted.groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")


class _Runs:
    """The runs of a block whose anchors repeat, as arrays with one value for each run.

    ``shard`` is where equal strings meet, ``content`` the hash of all strings
    of the run, ``place`` a hash of the run and where it stands.
    """

    def __init__(self, block, ids, length, repeated: KeyFilter) -> None:
        grams, anchors, running = _anchors(block, length)
        changes = np.ones(len(anchors), bool)
        changes[1:] = anchors[1:] != anchors[:-1]
        changes[block.offsets[:-1][np.diff(block.offsets) > 0]] = True
        start = np.flatnonzero(changes)
        end = np.append(start[1:], len(anchors))
        # Anchors are small hashes; mixed again they use the whole range, as the filters need.
        shard = mix(anchors[start])
        wanted = (shard != 0) & repeated.hits(shard)
        start, end, shard = start[wanted], end[wanted], shard[wanted]
        self.start, self.end, self.shard, self.running = start, end, shard, running
        sizes = (end - start).astype(np.uint64)
        self.content = mix(span_hash(running, start, end + length - 1) + sizes)
        text = np.searchsorted(block.offsets, start, side="right") - 1
        self.doc, self.at = ids[text], start - block.offsets[text]
        where = mix(self.doc.astype(np.uint64)) + self.at.astype(np.uint64)
        self.place = mix(self.content ^ mix(where))
        self.grams = grams

    def periodic(self, length: int) -> np.ndarray:
        """Whether a run may hold one string twice: its anchor then has two places in it."""
        width = length - GRAM + 1
        out = np.zeros(len(self.start), bool)
        for low in range(0, len(out), 4096):
            own = slice(low, low + 4096)
            reach = np.arange(width)
            first, last = self.start[own, None] + reach, self.end[own, None] - 1 + reach
            anchor = self.grams[first].min(axis=1, keepdims=True)
            in_first, in_last = self.grams[first] == anchor, self.grams[last] == anchor
            same = self.start[own] + in_first.argmax(1) == self.end[own] - 1 + in_last.argmax(1)
            out[own] = ~same | (in_first.sum(1) > 1) | (in_last.sum(1) > 1)
        return out & (self.end - self.start > 1)


def _singly(runs: _Runs, length: int, own: np.ndarray, frequent: KeyFilter):
    """``(run, start, end, shard)`` of the runs ``own``, with those of frequent anchors cut into strings."""
    many = frequent.hits(runs.shard[own])
    whole, cut = own[~many], own[many]
    sizes = runs.end[cut] - runs.start[cut]
    single = np.repeat(runs.start[cut] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return (
        np.concatenate([whole, np.repeat(cut, sizes)]),
        np.concatenate([runs.start[whole], single]),
        np.concatenate([runs.end[whole], single + 1]),
        np.concatenate([runs.shard[whole], span_hash(runs.running, single, single + length)]),
    )


def _runs(texts: DataFrame, length: int, repeated: KeyFilter) -> DataFrame:
    """Every run with a repeated anchor; ``first`` if no equal run of its block is earlier."""

    def find(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in text_blocks(batch.column("text")):
                runs = _Runs(block, ids[block.first :], length, repeated)
                order = np.lexsort((runs.at, runs.doc, runs.content))
                content, doc, at = runs.content[order], runs.doc[order], runs.at[order]
                new = np.ones(len(order), bool)
                new[1:] = content[1:] != content[:-1]
                earliest = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
                first = np.zeros(len(order), bool)
                # A document that occurs twice is in one place, not in an earlier and a later one.
                first[order] = (doc == doc[earliest]) & (at == at[earliest])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(runs.shard.view(np.int64)),
                        pa.array(runs.content.view(np.int64)),
                        pa.array(runs.doc),
                        pa.array(runs.at),
                        pa.array(runs.end - runs.start),
                        pa.array(runs.place.view(np.int64)),
                        pa.array(runs.periodic(length)),
                        pa.array(first),
                    ],
                    ["shard", "content", "doc_id", "start", "n_starts", "place", "periodic", "first"],
                )

    return texts.mapInArrow(find, RUNS)


def _snippets(texts, length, repeated: KeyFilter, frequent: KeyFilter, open_runs: KeyFilter) -> DataFrame:
    """The text of the runs whose place is in ``open_runs``."""

    def cut(batches):
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in text_blocks(batch.column("text")):
                runs = _Runs(block, ids[block.first :], length, repeated)
                own = np.flatnonzero(open_runs.hits(runs.place))
                own, start, end, shard = _singly(runs, length, own, frequent)
                data = block.data.tobytes()
                snippets = [data[a : b + length - 1] for a, b in zip(start.tolist(), end.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(runs.doc[own]),
                        pa.array(runs.at[own] + start - runs.start[own]),
                        pa.array(end - start),
                        pa.array(shard.view(np.int64)),
                        pa.array(snippets, pa.binary()),
                    ],
                    ["doc_id", "start", "n_starts", "shard", "snippet"],
                )

    return texts.mapInArrow(cut, SNIPPETS)


def _earlier_strings(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Spans of the strings that start earlier among the snippets of whole shards."""
    blocks = list(text_blocks(rows.column("snippet"), block_bytes=1 << 62))
    data, offsets = blocks[0].data, blocks[0].offsets
    order = suffix_array(data)
    shared = common_prefixes(data, order, length)
    group = np.cumsum(shared < length)
    row = np.searchsorted(offsets, order, side="right") - 1
    inside = order - offsets[row]
    starts = inside < rows.column("n_starts").to_numpy()[row]
    order, group, row, inside = order[starts], group[starts], row[starts], inside[starts]
    new = np.ones(len(group), bool)
    new[1:] = group[1:] != group[:-1]
    alone = new & np.append(new[1:], True)
    order, group, row, inside = order[~alone], group[~alone], row[~alone], inside[~alone]
    doc = rows.column("doc_id").to_numpy()[row]
    place = rows.column("start").to_numpy()[row] + inside
    by = np.lexsort((place, doc, group))
    order, group, doc, place = order[by], group[by], doc[by], place[by]
    new = np.ones(len(group), bool)
    new[1:] = group[1:] != group[:-1]
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    marked = np.zeros(len(data) + 2, bool)
    marked[1 + order[(doc != doc[first]) | (place != place[first])]] = True
    # Neighbouring strings of one snippet make one span.  A snippet's last bytes start no string,
    # so a run never goes on in the next snippet.
    begin = np.flatnonzero(marked[1:] & ~marked[:-1])
    end = np.flatnonzero(marked[:-1] & ~marked[1:])
    row = np.searchsorted(offsets, begin, side="right") - 1
    shift = rows.column("start").to_numpy()[row] - offsets[row]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(rows.column("doc_id").to_numpy()[row]),
            pa.array(begin + shift),
            pa.array(end + shift + length - 1),
        ],
        ["doc_id", "start", "end"],
    )


def _repeated_spans(snippets: DataFrame, length: int) -> DataFrame:
    """``(doc_id, start, end)`` of strings that start earlier, overlaps included."""

    def search(batches):
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            if size < SHARD_BYTES:
                continue
            rows = pa.Table.from_batches(held)
            shard = rows.column("shard").to_numpy()
            whole = int(np.searchsorted(shard, shard[-1]))  # the last shard may go on
            if whole:
                cuts = _shard_cuts(rows.slice(0, whole), shard[:whole])
                for a, b in zip(cuts, cuts[1:]):
                    yield _earlier_strings(rows.slice(a, b - a), length)
                rows = rows.slice(whole)
            held, size = rows.to_batches(), rows.nbytes
        if held:
            yield _earlier_strings(pa.Table.from_batches(held), length)

    dealt = snippets.repartition("shard").sortWithinPartitions("shard")
    return dealt.mapInArrow(search, SPANS)


def _shard_cuts(rows: pa.Table, shard: np.ndarray) -> list[int]:
    """Row numbers that cut the rows between shards, about every ``SHARD_BYTES``."""
    parts = max(1, rows.nbytes // SHARD_BYTES)
    wanted = [len(shard) * k // parts for k in range(1, parts)]
    inner = {int(np.searchsorted(shard, shard[k])) for k in wanted}
    return sorted({0, *inner, len(shard)})


def _remove(batches):
    """Each text without its spans: sizes, number of removed runs and what is left."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            own = slice(block.first, block.first + len(block))
            data, cuts = block.data.tobytes(), block.offsets.tolist()
            left, removed, runs = [], [], []
            for low, high, spans in zip(cuts, cuts[1:], batch.column("spans")[own].to_pylist()):
                kept, at, gone, n = [], 0, 0, 0
                for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                    if start > at or not n:
                        kept.append(data[low + at : low + start])
                        at, n = start, n + 1
                    gone += max(0, end - at)
                    at = max(at, end)
                kept.append(data[low + at : high])
                left.append(b"".join(kept))
                removed.append(gone)
                runs.append(n)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id")[own],
                    pa.array(np.diff(block.offsets)),
                    pa.array(removed, pa.int64()),
                    pa.array(runs, pa.int64()),
                    pa.array([hashlib.sha256(x).hexdigest() for x in left]),
                    pa.array(left, pa.binary()),
                ],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )


def remove_repeats(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Texts
    are judged as UTF-8 bytes on the input, not on what is left of it, so
    ``kept`` is binary and may begin or end within a character.  A null text
    is an empty one.  Rows that repeat a document are the same document and get
    the same result.  A row without an id is returned whole and makes no other
    row lose anything.
    """
    scratch = Scratch(spark, "substring-dedup")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = texts.where("doc_id is not null")
    counts = scratch.store(_anchor_counts(known, length))
    repeated = key_filter(counts, "anchor")
    runs = scratch.store(_runs(known, length, repeated))
    earliest = scratch.store(
        runs.where("first")
        .groupBy("content")
        .agg(
            F.min(F.struct("doc_id", "start", "place")).alias("earliest"),
            F.max("shard").alias("shard"),  # equal runs have the same
            F.max("periodic").alias("periodic"),
        )
    )
    mixed = earliest.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.max("periodic").alias("periodic"))
    mixed = scratch.store(mixed.where("n > 1 or periodic").select("shard", "n"))
    left = scratch.store(earliest.join(mixed, "shard", "left_semi").select("earliest.place"))
    frequent = key_filter(mixed.where(F.col("n") > FREQUENT), "shard")
    snippets = _snippets(known, length, repeated, frequent, key_filter(left, "place"))

    span = ["doc_id", "start", f"start + n_starts + {length - 1} as end"]
    kept = earliest.selectExpr("content", "earliest.doc_id as kept_doc", "earliest.start as kept_start")
    later = (
        runs.where("first")
        .select("content", "doc_id", "start", "n_starts")
        .join(kept, "content")
        .where("doc_id <> kept_doc or start <> kept_start")
    )
    found = (
        runs.where("not first").selectExpr(*span).union(later.selectExpr(*span))
        .union(_repeated_spans(snippets, length))
    )
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return texts.join(scratch.store(spans), "doc_id", "left").mapInArrow(
        _remove,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
    )
