"""Expressions over landed JSON response bodies.

A body is parsed once into an array of ``map<string,string>``: one map per
item, holding each top-level key with its raw value (text for strings, the
JSON text for numbers, objects and arrays, and null for JSON null).  Key
presence is then a map lookup, so "missing" and "null" stay distinct, which a
struct-typed ``from_json`` cannot tell apart.  Everything stays inside Spark
SQL expressions; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys every issue item must carry at top level (a null value is allowed).
ISSUE_REQUIRED_KEYS = [
    "id",
    "number",
    "title",
    "state",
    "created_at",
    "closed_at",
    "labels",
    "comments",
]

# Keys every repository body must carry at top level (a null value is allowed).
REPO_REQUIRED_KEYS = [
    "id",
    "name",
    "full_name",
    "stargazers_count",
    "forks_count",
    "language",
    "open_issues_count",
    "created_at",
]

# The key whose top-level presence, whatever its value, marks a pull request.
PULL_REQUEST_KEY = "pull_request"

RAW_OBJECT = "map<string,string>"
RAW_OBJECTS = "array<map<string,string>>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole(body: Column | str, kind: str) -> Column:
    """The body parsed as ``kind``; null unless all of it is one strict JSON value of that kind.

    A JSON parser stops after the first value and would accept any text behind it.
    Within brackets such text is an error or a second element.
    """
    outer = F.from_json(
        F.concat(F.lit("["), _col(body), F.lit("]")), f"array<{kind}>", {"allowSingleQuotes": "false"}
    )
    # Bound to a lambda's variable, as a body named twice would be parsed twice.
    return F.transform(F.array(outer), lambda values: F.when(F.size(values) == 1, values[0]))[0]


def item_maps(body: Column | str) -> Column:
    """Items of a JSON array body as raw-value maps.

    Null when the body is not a JSON array (invalid or truncated text, an
    object, a scalar).  An item that is not an object becomes a null entry.
    The common all-objects body is parsed once; only a mixed array falls back
    to parsing item by item.
    """
    return F.coalesce(
        _whole(body, RAW_OBJECTS),
        F.transform(_whole(body, "array<string>"), lambda x: F.from_json(x, RAW_OBJECT)),
    )


def object_map(body: Column | str) -> Column:
    """A JSON object body as a raw-value map; null for anything else."""
    return _whole(body, RAW_OBJECT)


def all_objects(maps: Column) -> Column:
    """True when the parsed body is an array and every item is an object."""
    return F.coalesce(maps.isNotNull() & F.forall(maps, lambda m: m.isNotNull()), F.lit(False))


def array_length(body: Column | str) -> Column:
    """Length of a JSON array body, null when the body is not an array."""
    items = _whole(body, "array<string>")
    return F.when(items.isNotNull(), F.size(items)).cast("long")


def has_key(m: Column, key: str) -> Column:
    """Top-level presence of ``key``, false for a null map."""
    return F.coalesce(F.map_contains_key(m, F.lit(key)), F.lit(False))


def is_pull_request(m: Column) -> Column:
    """An item is a pull request when its top level has the key, even holding null."""
    return has_key(m, PULL_REQUEST_KEY)


def missing_keys(m: Column, required: list[str]) -> Column:
    """Required keys absent at top level, in the order given."""
    return F.filter(
        F.array(*[F.lit(k) for k in required]),
        lambda k: ~F.coalesce(F.map_contains_key(m, k), F.lit(False)),
    )


def label_maps(m: Column) -> Column:
    """The item's labels as raw-value maps; null when labels is absent, null or not a list."""
    return item_maps(m["labels"])


def labels_unnamed(labels: Column) -> Column:
    """True when some entry of parsed labels is not an object with a ``name`` key."""
    return F.coalesce(
        F.exists(labels, lambda x: ~F.coalesce(F.map_contains_key(x, "name"), F.lit(False))),
        F.lit(False),
    )


def item_violations(m: Column, labels: Column | None = None) -> Column:
    """Every rule a non-pull-request issue item breaks, as names.

    An absent required key gives its name; a labels value that is null or
    not a list gives ``labels``; a label without a name gives ``labels.name``.
    ``labels`` is the item's parsed labels when a caller has them already.
    """
    labels = label_maps(m) if labels is None else labels
    absent = missing_keys(m, ISSUE_REQUIRED_KEYS)
    null_labels = has_key(m, "labels") & labels.isNull()
    return F.concat(
        absent,
        F.when(null_labels, F.array(F.lit("labels"))).otherwise(F.array().cast("array<string>")),
        F.when(labels_unnamed(labels), F.array(F.lit("labels.name"))).otherwise(
            F.array().cast("array<string>")
        ),
    )


def item_is_valid(m: Column, labels: Column | None = None) -> Column:
    """A non-pull-request item that carries every required key and well-formed labels."""
    return F.size(item_violations(m, labels)) == 0


def issue_fields(m: Column, labels: Column | None = None) -> list[Column]:
    """The raw-issue columns of one item, text and timestamps kept as given."""
    labels = label_maps(m) if labels is None else labels
    return [
        m["id"].try_cast("bigint").alias("id"),
        m["number"].try_cast("bigint").alias("number"),
        m["title"].alias("title"),
        m["state"].alias("state"),
        F.get_json_object(m["user"], "$.login").alias("author_login"),
        m["created_at"].alias("created_at"),
        m["closed_at"].alias("closed_at"),
        F.transform(labels, lambda x: x["name"]).alias("labels"),
        m["comments"].try_cast("bigint").alias("comments"),
    ]


def repo_fields(m: Column) -> list[Column]:
    """The raw-repository columns of one repository body."""
    return [
        m["id"].try_cast("bigint").alias("id"),
        m["name"].alias("name"),
        m["full_name"].alias("full_name"),
        m["stargazers_count"].try_cast("bigint").alias("stars"),
        m["forks_count"].try_cast("bigint").alias("forks"),
        m["language"].alias("language"),
        m["open_issues_count"].try_cast("bigint").alias("open_issues_count"),
        m["created_at"].alias("created_at"),
    ]


def item_numbers(body: Column | str) -> Column:
    """The ``number`` of every item of a JSON array body; null where it is no whole number.

    Null when the body is not a JSON array.  Only this key is read from the items.
    """
    numbered = "struct<number:bigint>"
    items = F.coalesce(
        _whole(body, f"array<{numbered}>"),
        F.transform(_whole(body, "array<string>"), lambda x: F.from_json(x, numbered)),
    )
    return F.transform(items, lambda x: x["number"])
