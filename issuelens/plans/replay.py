"""Replaying the loads of the raw issue table, each as a full replacement of the one before."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from issuelens.functions.time import instant
from issuelens.session import store_root, use_utc
from issuelens.sources.snapshots import Replacement, current_record, read_published
from issuelens.sources.tables import read_table

TABLE = "issues"


def digest(rows: DataFrame) -> str:
    """Tells whether rows have changed, whatever their order."""
    total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    n, summed = rows.agg(F.count(F.lit(1)), total).first()
    return f"{n}:{summed}"


def replay_loads(spark: SparkSession, rows: DataFrame, root: str) -> list[str]:
    """Publish every load of ``rows`` that is not published yet; returns their instants.

    A load is all rows with the same ``loaded_at`` instant, and loads follow each other in time.
    The published table notes its load and a digest of it.  If ``rows`` still hold that load
    unchanged, the replay goes on behind it, so a repeated run writes nothing.  Rows
    without a readable load time belong to no load.
    """
    # A few texts for each load, such as 12:00Z and 13:00+01:00.
    stamps = rows.select("loaded_at", instant("loaded_at").alias("at")).where("at is not null")
    texts = defaultdict(list)
    for text, at in stamps.select("loaded_at", F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")).distinct().collect():
        texts[at].append(text)

    def load(at: str) -> DataFrame:
        return rows.where(F.col("loaded_at").isin(texts[at]))

    pending = sorted(texts)
    held = (current_record(spark, root, TABLE) or {}).get("note")
    if held and held["load"] in texts and digest(load(held["load"])) == held["digest"]:
        pending = [at for at in pending if at > held["load"]]
    table = Replacement(spark, root, TABLE)
    for at in pending:
        own = load(at)
        # Only the last one is compared with later.
        own_digest = digest(own) if at == pending[-1] else ""
        table.publish(own, {"load": at, "digest": own_digest})
    return pending


def load_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the raw issue table once for each load; returns it as the last load leaves it."""
    use_utc(spark)
    root = f"{store_root(spark, data_dir)}/replayed"
    replay_loads(spark, read_table(spark, data_dir, "issue_rows"), root)
    return read_published(spark, root, TABLE)
