"""Joins documents whose sets of word n-grams have a high Jaccard similarity.

N-grams are the columns of a document, ordered from rare to frequent.  Two sets that
are similar enough must meet in the leading columns of each, so a join on these
columns finds every pair worth comparing.  A pair is discarded when the sizes of its
sets, or its common leading columns together with the columns that follow, cannot
reach the overlap it needs.  The full sets of the surviving pairs are then intersected.

A column with very many documents never gives all its pairs.  Each of its
documents is first compared with one head document, which joins the copies of
a text; afterwards only documents that are still apart from the head's
component are compared with the others.  No pair between different components
is left out, so the components are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelens.llm.components import components
from issuelens.llm.scratch import Scratch, sized
from issuelens.llm.textblocks import Block, byte_table, lower_ascii, text_blocks, text_shingles

IS_WORD = ~byte_table(b" \t\n\v\f\r")
# Hashes that a task holds before it reports which columns are frequent.
FREQUENT_BUFFER = 2_000_000
# Frequent columns that keep an order of their own; this bounds what every task is sent.
FREQUENT_COLUMNS = 1 << 18


def _sets(batch: pa.RecordBatch, size: int):
    """``(first row, hashes, offsets)``: the distinct n-grams of each text, sorted by hash."""
    for block in text_blocks(batch.column("text")):
        lowered = Block(block.first, lower_ascii(block.data), block.offsets)
        hashes, at, _ = text_shingles(lowered, IS_WORD, size)
        sets = [np.unique(hashes[at[i] : at[i + 1]]) for i in range(len(block))]
        ends = np.zeros(len(sets) + 1, np.int64)
        np.cumsum([len(s) for s in sets], out=ends[1:])
        yield block.first, np.concatenate(sets), ends


def _seen_often(held: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes that ``held`` has three times or more, with their counts; ``held`` is emptied.

    One sorted copy is all that a task needs besides what it holds.
    """
    hashes = np.concatenate(held)
    held.clear()
    hashes.sort()
    third = hashes[2:][hashes[2:] == hashes[:-2]]  # every place but the first two of each
    often, counts = np.unique(third, return_counts=True)
    return often, counts + 2


def _frequent_columns(texts: DataFrame, size: int) -> np.ndarray:
    """The most frequent n-grams, from frequent to less frequent.

    Every task counts over all its documents and reports what it has seen
    three times or more, so anything common in the corpus is found.  The list
    decides the order of columns, never which pairs are found.
    """

    def count(batches):
        held, total = [], 0

        def report():
            hashes, counts = _seen_often(held)
            return pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(counts)], ["column", "n"]
            )

        for batch in batches:
            for _, hashes, _ in _sets(batch, size):
                held.append(hashes)
                total += len(hashes)
                if total >= FREQUENT_BUFFER:
                    yield report()
                    total = 0
        if held:
            yield report()

    counted = texts.select("text").mapInArrow(count, "column long, n long")
    top = counted.groupBy("column").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "column")
    return top.limit(FREQUENT_COLUMNS).toArrow()["column"].to_numpy().view(np.uint64)


def _leading_columns(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``(doc_id, n, low, high, columns)``: set size, set fingerprint and leading columns."""
    frequent = _frequent_columns(texts, size)
    order = np.argsort(frequent)
    known, rank = frequent[order], (len(frequent) - order).astype(np.int64)

    def lead(batches):
        for batch in batches:
            for first, hashes, ends in _sets(batch, size):
                n = np.diff(ends)
                ranks = np.zeros(len(hashes), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    ranks = np.where(known[at] == hashes, rank[at], 0)
                kept = np.where(n > 0, n - (n * percent + 99) // 100 + 1, 0)
                out, low, high = [], np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)
                for i in range(len(n)):
                    own = slice(ends[i], ends[i + 1])
                    if n[i]:
                        low[i] = hashes[own].sum()
                        high[i] = (hashes[own] * (hashes[own] >> np.uint64(17))).sum()
                    by_rank = ranks[own]
                    if by_rank.any():
                        out.append(hashes[own][np.argsort(by_rank, kind="stable")[: kept[i]]])
                    else:
                        out.append(hashes[own][: kept[i]])
                starts = np.zeros(len(n) + 1, np.int32)
                np.cumsum(kept, out=starts[1:])
                columns = pa.ListArray.from_arrays(
                    pa.array(starts), pa.array(np.concatenate(out).view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(first, len(n)),
                        pa.array(n.astype(np.int32)),
                        pa.array(low.view(np.int64)),
                        pa.array(high.view(np.int64)),
                        columns,
                    ],
                    ["doc_id", "n", "low", "high", "columns"],
                )

    return texts.mapInArrow(
        lead, "doc_id long, n int, low long, high long, columns array<long>"
    )


def _reaching(pairs: DataFrame, lead: DataFrame, percent: int) -> DataFrame:
    """The pairs whose overlap in the leading columns leaves them a chance.

    Behind its leading columns a set of ``n`` has fewer than ``percent`` of ``n``.
    """
    left = f"ceil({percent} * greatest(n_a, n_b) / 100D - 1e-9) - 1"
    needed = f"ceil({percent} * (n_a + n_b) / {100 + percent}D - 1e-9)"
    return (
        pairs.join(lead.selectExpr("doc_id as a", "n as n_a", "lead as lead_a"), "a")
        .join(lead.selectExpr("doc_id as b", "n as n_b", "lead as lead_b"), "b")
        .where(f"size(array_intersect(lead_a, lead_b)) + {left} >= {needed}")
        .select("a", "b")
    )


def _links(texts: DataFrame, pairs: DataFrame, size: int, percent: int, scratch: Scratch):
    """The pairs ``(a, b)`` that are similar enough, by the full product of their rows."""

    def full(batches):
        for batch in batches:
            for first, hashes, ends in _sets(batch, size):
                rows = pa.ListArray.from_arrays(
                    pa.array(ends.astype(np.int32)), pa.array(hashes.view(np.int64))
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(ends) - 1), rows], ["doc_id", "row"]
                )

    wanted = scratch.store(
        pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    )
    rows = scratch.store(
        texts.join(sized(wanted), "doc_id", "left_semi").mapInArrow(
            full, "doc_id long, row array<long>"
        )
    )
    common = F.size(F.array_intersect("row_a", "row_b")).cast("long")
    return scratch.store(
        pairs.join(rows.selectExpr("doc_id as a", "row as row_a"), "a")
        .join(rows.selectExpr("doc_id as b", "row as row_b"), "b")
        .select("a", "b", common.alias("common"), F.expr("size(row_a) + size(row_b)").alias("total"))
        .where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent)
        .select("a", "b")
    )


def similar_groups(
    spark: SparkSession, docs: DataFrame, size: int = 5, percent: int = 80
) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two
    documents link when their common n-grams are at least ``percent`` of all
    n-grams of both, and ``component_id`` is the smallest ``doc_id`` that links
    lead to.  A text of fewer than ``size`` words is one n-gram.  A null,
    empty or blank text has no n-grams and is linked with nothing.  A repeated row is
    returned once for each time it occurs; a row without an id has no component.
    """
    scratch = Scratch(spark, "jaccard-join")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = scratch.store(_leading_columns(texts, size, percent))
    texts = texts.where("doc_id is not null")
    same = ["n", "low", "high"]
    # Documents with equal sets act as one, so a large group of copies is one row from here on.
    first = scratch.store(
        sets.where("n > 0 and doc_id is not null")
        .groupBy(*same)
        .agg(F.min("doc_id").alias("first_id"))
    )
    entries = (
        sets.where("n > 0")
        .join(sized(first.select(F.col("first_id").alias("doc_id"))), "doc_id", "left_semi")
        .select("doc_id", "n", F.posexplode("columns").alias("at", "column"))
    )
    repeated = entries.groupBy("column").count().where("count > 1").select("column")
    of_document = Window.partitionBy("doc_id")
    shared = scratch.store(
        entries.join(repeated, "column").withColumn(
            "following", F.count("at").over(of_document) - F.row_number().over(of_document.orderBy("at")) + 1
        )
    )

    lead = scratch.store(
        shared.groupBy("doc_id").agg(F.first("n").alias("n"), F.collect_list("column").alias("lead"))
    )

    # The document with the fewest rarer n-grams before the common one is nearest to what all share.
    head = scratch.store(
        shared.groupBy("column")
        .agg(
            F.min(
                F.struct((F.col("at") / F.col("n")).alias("lead"), "doc_id", "n", "at", "following")
            ).alias("head")
        )
        .select("column", "head.*")
        .drop("lead")
    )
    needed = f"ceil({percent} * (n + other_n) / {100 + percent}D - 1e-9)"
    behind = f"ceil({percent} * greatest(n, other_n) / 100D - 1e-9) - 1"
    possible = (
        f"100L * least(n, other_n) >= {percent}L * greatest(n, other_n) and "
        f"least(at, other_at) + least(n - at, other_n - other_at) >= {needed} and "
        f"least(following, other_following) + {behind} >= {needed}"
    )
    as_other = ["column", "doc_id as other", "n as other_n", "at as other_at", "following as other_following"]
    pair = ["least(doc_id, other) as a", "greatest(doc_id, other) as b"]
    with_head = shared.join(head.selectExpr(*as_other), "column")
    tested = scratch.store(
        with_head.where("doc_id <> other").where(possible).selectExpr(*pair).distinct()
    )
    reaching = scratch.store(_reaching(tested, lead, percent))
    links = _links(texts, reaching, size, percent, scratch)
    groups = scratch.store(components(links, scratch))

    placed = (
        shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component", F.coalesce("component", "doc_id"))
    )
    placed = scratch.store(placed)
    of_head = head.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").selectExpr(
        "column", "doc_id as head", "coalesce(component, doc_id) as head_component"
    )
    apart = placed.join(of_head, "column").where("component <> head_component")
    others = placed.selectExpr(*as_other, "component as other_component")
    rest = (
        apart.join(others, "column")
        .where("component <> other_component and other <> head")
        .where(possible)
        .selectExpr(*pair)
        .distinct()
    )
    rest = scratch.store(_reaching(rest.join(tested, ["a", "b"], "left_anti"), lead, percent))
    more = _links(texts, rest, size, percent, scratch)
    groups = scratch.store(components(links.union(more), scratch))

    first = first.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
    found = first.select(*same, F.coalesce("component", "first_id").alias("component_id"))
    return sets.select("doc_id", *same).join(found, same, "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
    )
