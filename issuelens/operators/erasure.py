"""Removing authors from raw issue rows and from landed responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def erased_rows(issues: DataFrame, logins: Sequence[str]) -> DataFrame:
    """``issues`` with a null ``author_login`` where it is one of ``logins``, upper and lower case told apart."""
    author = F.col("author_login")
    return issues.withColumn("author_login", F.when(~author.isin(*logins), author))


def _contains_any(text: Column, parts: Sequence[str]) -> Column:
    found = F.lit(False)
    for part in parts:
        found = found | F.contains(text, F.lit(part))
    return found


def erased_body(body: Column, logins: Sequence[str]) -> Column:
    """A landed body in which no item has one of ``logins`` as its user.

    Such an item gets a null user and keeps its other values.  A body that can't be read as
    JSON, or repeats a key within an object, is emptied if it contains one of ``logins``.  All
    other bodies stay as they are, to the character.
    """
    names = F.array(*map(F.lit, logins))

    def without_user(item: Column) -> Column:
        fields = F.try_variant_get(item, "$", "map<string,variant>")
        others = F.map_filter(fields, lambda key, _: key != "user")
        nobody = F.create_map(F.lit("user"), F.parse_json(F.lit("null")))
        return F.to_variant_object(F.map_concat(others, nobody))

    def is_named(item: Column) -> Column:
        login = F.try_variant_get(item, "$.user.login", "string")
        return F.coalesce(F.array_contains(names, login), F.lit(False))

    def rewritten(values: Column) -> Column:
        items = F.try_variant_get(values[0], "$", "array<variant>")
        cleared = F.to_json(F.transform(items, lambda i: F.when(is_named(i), without_user(i)).otherwise(i)))
        unreadable = values.isNull() | (F.size(values) != 1)
        return (
            F.when(unreadable, F.when(_contains_any(body, logins), F.lit("")).otherwise(body))
            .when(F.exists(items, is_named), cleared)
            .otherwise(body)
        )

    # A parser stops after the first value; within brackets, text behind it is an error or a second value.
    whole = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    parsed = F.transform(F.array(F.try_variant_get(whole, "$", "array<variant>")), rewritten)[0]
    # A name is in the text as it is or with escapes; bodies with neither need no parsing.
    return F.when(_contains_any(body, [*logins, "\\"]), parsed).otherwise(body)


def erased_landings(pages: DataFrame, logins: Sequence[str]) -> DataFrame:
    """Landed issue responses whose bodies name none of ``logins`` as a user."""
    return pages.withColumn("body", erased_body(F.col("body"), logins))
