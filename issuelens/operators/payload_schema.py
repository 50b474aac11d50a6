"""Which fields and value types landed responses hold, at any depth.

Spark's own JSON functions need a schema or a known depth, so bodies are walked in Python,
where they are read.  A body leaves as one row per field and type with a count.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from issuelens.operators.landings import successful

FIELDS = "array<struct<path:string,type:string,records:bigint>>"
_FIELDS = pa.list_(pa.struct([("path", pa.string()), ("type", pa.string()), ("records", pa.int64())]))
_NAMES = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


# Numbers are only told apart, not read: their size does not matter.
_DECODER = json.JSONDecoder(parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_no_number)


def _fields(record: dict) -> set[tuple[str, str]]:
    """``(path, type)`` of every value within a record."""
    found = set()
    inside = [("", record)]
    while inside:
        path, value = inside.pop()
        if isinstance(value, dict):
            children = [(f"{path}.{key}" if path else key, v) for key, v in value.items()]
        else:
            children = [(f"{path}[]", v) for v in value]
        for place, child in children:
            found.add((place, _NAMES[type(child)]))
            if isinstance(child, (dict, list)):
                inside.append((place, child))
    return found


def body_fields(body: str | None, listed: bool) -> list[dict]:
    """Fields and types of the records of one body, with the number of records that have them."""
    try:
        value = _DECODER.decode(body or "")
    except (ValueError, RecursionError):
        return []
    records = value if listed and isinstance(value, list) else [] if listed else [value]
    counts = Counter(field for r in records if isinstance(r, dict) for field in _fields(r))
    # A key may hold half a surrogate pair, which no column can.
    return [
        dict(path=path.encode("utf-8", "replace").decode(), type=kind, records=n) for (path, kind), n in counts.items()
    ]


def _profile(batches: Iterator[pa.RecordBatch], listed: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fields = [body_fields(body.as_py(), listed) for body in batch.column("body")]
        kept = batch.drop_columns(["body"])
        yield kept.append_column("fields", pa.array(fields, _FIELDS))


def payload_schema(landings: DataFrame, source: str, key: list[str], listed: bool) -> DataFrame:
    """``(source, path, type, records, first_seen, last_seen)``: what the records of landings hold.

    ``listed`` bodies are arrays of records, others are one record; whatever else a body or an
    array holds is passed over, like bodies that are no valid JSON or nested deeper than
    Python's parser can follow.  Landings with equal ``key`` columns, null being equal to null,
    are copies and count once.  They are told by their fields, so no body is shuffled.
    """
    read = successful(landings).select(*key, "body")
    kinds = ", ".join(f"`{c}` {t}" for c, t in read.dtypes if c != "body")
    profiles = read.mapInArrow(partial(_profile, listed=listed), f"{kinds}, fields {FIELDS}")
    once = profiles.groupBy(*key).agg(F.first("fields").alias("fields"))
    return (
        once.select("fetched_at", F.inline("fields"))
        .groupBy(F.lit(source).alias("source"), "path", "type")
        .agg(
            F.sum("records").alias("records"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
