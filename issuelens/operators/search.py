"""Word search over issue titles, ranked by BM25."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Saturation of repeated terms, and how much the length of a title counts.
K1, B = 1.2, 0.75


def terms(text: Column) -> Column:
    """The runs of letters and decimal digits of a text in lower case, repeats included."""
    runs = F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), 1)
    return F.coalesce(runs, F.array().cast("array<string>"))


def search_titles(issues: DataFrame, queries: Sequence[str], k: int = 10) -> DataFrame:
    """``(query, position, repo, issue_id, title, score)``: the ``k`` best titles of each query.

    ``issues`` has one row per issue; it is read twice.  Only titles with a term of the
    query count as matches.  Equal scores are ordered by repository and issue id.  A null title is
    one without terms.  A query given twice counts once, and without ``queries`` or matches there are no rows.

    The first pass counts the titles that hold each term of the queries, and brings back a
    row per such term.  The second scores titles where they are read, and forwards at
    most ``k`` per query and task.
    """
    spark = issues.sparkSession
    wanted = list(dict.fromkeys(queries))
    listed = spark.createDataFrame([(q,) for q in wanted], "query string")
    query_terms = {r.query: r.terms for r in listed.select("query", F.array_distinct(terms(F.col("query"))).alias("terms")).collect()}
    known = sorted({t for own in query_terms.values() for t in own})
    titles = issues.select("repo", F.col("id").alias("issue_id"), "title", terms(F.col("title")).alias("terms"))

    # The empty term, which no text has, stands for all titles.
    searched = F.array(*map(F.lit, ["", *known]))
    held = F.array_intersect(F.concat(F.array(F.lit("")), "terms"), searched)
    counted = titles.select(F.explode(held).alias("term"), F.size("terms").alias("length"))
    counts = {
        r.term: (r.titles, r.length)
        for r in counted.groupBy("term").agg(F.count(F.lit(1)).alias("titles"), F.sum("length").alias("length")).collect()
    }
    total, length = counts.pop("", (0, 0))
    weights = {t: math.log(1 + (total - n + 0.5) / (n + 0.5)) for t, (n, _) in counts.items()}
    searches = [(q, [(t, weights[t]) for t in own if t in weights]) for q, own in query_terms.items()]
    searches = [s for s in searches if s[1]]
    if not searches:
        empty = "query string, position int, repo string, issue_id bigint, title string, score double"
        return spark.createDataFrame([], empty)

    norm = K1 * (1 - B + B * F.size("terms") / F.lit(length / total))

    def gain(term: str, weight: float) -> Column:
        found = F.size(F.filter("terms", lambda t: t == term)).cast("double")
        return weight * found * (K1 + 1) / (found + norm)

    scores = F.array(
        *(F.struct(F.lit(q).alias("query"), sum(gain(*t) for t in own).alias("score")) for q, own in searches)
    )
    hits = (
        titles.where(F.arrays_overlap("terms", F.array(*map(F.lit, weights))))
        .select("repo", "issue_id", "title", F.inline(scores))
        .where("score > 0")
        .withColumn("score", F.round("score", 6))
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "repo", "issue_id")
    return (
        hits.withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= k)
        .select("query", "position", "repo", "issue_id", "title", "score")
    )
