"""Quality rules as a ledger of failure bits, and policies over it.

Every rule is evaluated once.  The ledger keeps what was measured and one bit
for each rule that failed, so a policy, which is a version's set of rules, is a mask,
and changing it or asking what each rule costs reads no text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "#*$%&|<>"

# Rules in bit order: what fails, over the measurements.  Append new ones; bits never change.
RULES = {
    "few_words": "measured.n_words < 50",
    "repeated_words": "100 * measured.n_repeat_words > 50 * measured.n_words",
    "symbols": "5 * measured.n_symbols > measured.n_words",
    "long_words": "measured.word_chars > 20 * measured.n_words",
    "repeated_lines": "2 * measured.n_dup_lines > measured.n_lines",
}
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "standard": ("few_words", "repeated_words", "symbols", "long_words"),
    "strict": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    return sum(map(rule_bit, POLICIES[policy]))


def measure(docs: DataFrame) -> DataFrame:
    """``(row, measured, failures)``: each row of ``docs``, its measurements and failure bits.

    Words are runs of characters that are no white space.  A repeated word lies
    in a window of three words that the text holds twice or more.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    out = docs.select(F.struct(*docs.columns).alias("row"), text.alias("_text"))
    out = out.withColumn("_words", F.array_remove(F.split("_text", f"{SPACE}+", -1), ""))
    out = out.withColumn(
        "_lines", F.expr(r"filter(split(_text, '\n', -1), line -> line rlike '[^\\x20\\x09-\\x0D]')")
    )
    out = out.withColumn(
        "_windows",
        F.expr(
            "transform(slice(_words, 3, greatest(size(_words) - 2, 0)),"
            " (word, i) -> xxhash64(_words[i], _words[i + 1], word))"
        ),
    )
    # Equal windows meet when sorted.  Most texts have none, and only a distinct count is taken.
    out = out.withColumn(
        "_sorted",
        F.expr(
            "if(size(array_distinct(_windows)) = size(_windows), null,"
            " array_sort(transform(_windows, (hash, i) -> struct(hash, i))))"
        ),
    )
    out = out.withColumn(
        "_twice",
        F.expr(
            "array_sort(transform(filter(_sorted, (w, k) -> w.hash = get(_sorted, k - 1).hash"
            " or w.hash = get(_sorted, k + 1).hash), w -> w.i))"
        ),
    )
    covered = (
        "coalesce(aggregate(_twice, struct(0L as n, -3 as last), (seen, i) ->"
        " struct(seen.n + least(3, i - seen.last) as n, i as last), seen -> seen.n), 0L)"
    )
    measured = F.struct(
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(covered).alias("n_repeat_words"),
    )
    bits = [F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())]
    return out.select("row", measured.alias("measured")).withColumn(
        "failures", sum(bits[1:], bits[0]).cast("int")
    )


def ledger(docs: DataFrame) -> DataFrame:
    """``(doc_id, measurements, failures)``: bit ``k`` of ``failures`` is set if rule ``k`` failed.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text is an empty one, which has too few words.  Repeated rows and rows
    without an id are judged like any other.
    """
    rows = measure(docs.select("doc_id", "text"))
    return rows.select("row.doc_id", "measured.*", "failures")


def passing(docs: DataFrame, policy: str = "standard") -> DataFrame:
    """The rows of ``docs`` that pass a policy, as they are."""
    # The row number keeps the filter behind the measurements.  Moved ahead of them, it would
    # hold a copy of every expression for each place that uses it.
    judged = measure(docs).withColumn("number", F.monotonically_increasing_id())
    return judged.where(kept(policy) & (F.col("number") >= 0)).select("row.*")


def kept(policy: str = "standard"):
    """Whether a ledger row passes a policy."""
    return F.col("failures").bitwiseAND(policy_mask(policy)) == 0


def ablations(rows: DataFrame, policy: str = "standard") -> DataFrame:
    """``(rule, n_failed, n_kept_without)`` for each rule of a policy.

    ``n_kept_without`` counts the documents that only this rule rejects.
    Documents are counted by their failures first, so the rules meet a few
    combinations and not the documents.
    """
    mask = policy_mask(policy)
    counts = rows.groupBy(F.col("failures").bitwiseAND(mask).alias("failed")).agg(
        F.count(F.lit(1)).alias("n")
    )
    rules = F.array(
        *[F.struct(F.lit(r).alias("rule"), F.lit(rule_bit(r)).alias("bit")) for r in POLICIES[policy]]
    )
    each = counts.select("failed", "n", F.explode(rules).alias("r")).select("failed", "n", "r.*")
    return each.groupBy("rule").agg(
        F.sum(F.expr("if(failed & bit = bit, n, 0)")).alias("n_failed"),
        F.sum(F.expr("if(failed = bit, n, 0)")).alias("n_kept_without"),
    )


def rule_bit(rule: str) -> int:
    return 1 << list(RULES).index(rule)
