"""Landed bodies count as JSON only if all of the text is one strict JSON value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from issuelens.functions import payload

# Deliberately corrupted bodies, made up for the test.
BAD_ARRAYS = ['[{"id":1}] <html>cut', '[{"id":1}][{"id":2}]', "[{'id':1}]", '[{"id":1}],[{"id":2}]', '[{"id":1}', ""]
BAD_OBJECTS = ['{"id":1} x', '{"id":1}{"id":2}', "{'id':1}", '[{"id":1}]', '{"id":1', ""]


@pytest.mark.parametrize(
    "parse, bad, good",
    [
        (payload.item_maps, BAD_ARRAYS, ['[{"id":1}]', "[]", ' [{"id":1},2] ']),
        (payload.array_length, BAD_ARRAYS, ['[{"id":1}]', "[]", "[1, 2]"]),
        (payload.object_map, BAD_OBJECTS, ['{"id":1}', "{}", ' {"a":[1]} ']),
    ],
)
def test_only_whole_values_parse(spark, parse, bad, good):
    df = spark.createDataFrame([(x,) for x in [*bad, *good]], "body string")
    got = {r["body"]: r["ok"] for r in df.select("body", parse("body").isNotNull().alias("ok")).collect()}
    assert got == {**{b: False for b in bad}, **{g: True for g in good}}


def test_all_rows_of_a_mixed_array_are_kept(spark):
    df = spark.createDataFrame([('[{"id":1},2]',)], "body string")
    assert df.select(F.size(payload.item_maps("body"))).first()[0] == 2
