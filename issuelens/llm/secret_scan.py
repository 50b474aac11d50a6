"""Finds credentials in texts and drops false alarms with a random forest.

Long runs of letters and digits are candidates, and so is every value assigned to the
name of a credential.  Labelled findings train the forest on the candidate's length, its changes between kinds of character, how much
of it dictionary words cover, the document's path and the neighbouring words.
Everything runs as Spark SQL expressions and Spark's own forest.
"""

from __future__ import annotations

import random

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from issuelens.llm.scratch import Scratch

CREDENTIAL = (
    r"(?i)(token|secret|passw(or)?d|passwd|passphrase|pwd|api[_-]?key|access[_-]?key|private[_-]?key"
    r"|auth(?!or(?!iz))|credential)"
)
# The name of a credential, the rest of a longer name, and a sign of assignment.
ASSIGNED = rf"""{CREDENTIAL}[\w-]{{0,20}}["'`\]]{{0,2}}[ \t]{{0,4}}(=>|:=|[=:])[ \t]{{0,4}}"""
# A value may follow the name of its scheme.
SCHEME_BEFORE = r"(?i:bearer|basic|digest|negotiate)[ \t]"
# Short tests come first: few places follow such a sign.
VALUE = "|".join(
    [
        *(
            rf"(?<=[=:>][ \t]{{0,4}}{q})(?<={ASSIGNED}{q})(?!{q})[^\n]+?(?<!\\)(?={q})"
            for q in ('"', "'", "`")
        ),
        rf"""(?<=[=:>][ \t]{{0,4}})(?<={ASSIGNED})(?!{SCHEME_BEFORE})[^\s"'`=>:][^\s"'`]*(?<![,;.)}}\]])""",
    ]
)
# A whole run of at least 16 characters with a digit among them.
RUN = r"[A-Za-z0-9+/_\-]"
CANDIDATE = rf"{VALUE}|(?<!{RUN})(?={RUN}{{16}}){RUN}*[0-9]{RUN}*"
AROUND = 48
LABELLED = 20_000
EXAMPLES = 2_000
TEST_PATH = r"(?i)(^|[/_.-])(tests?|examples?|fixtures?|samples?|docs?|mocks?)([/_.-]|$)"
# Names of values that look like keys and are public.
IDENTIFIER = (
    r"(?i)(^|[^a-z])(commit|sha-?[0-9]*|md5|checksum|digest|hash|etag|integrity|revision|rev|build|version"
    r"|uuid|guid|id|order|invoice|serial)[^a-zA-Z0-9]{0,6}$"
)
UUID = "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
PLACEHOLDER = "(?i)your|change.?me|example|placeholder|dummy|sample|insert|replace|redacted|x{4}|[*]{3}|[_-]here$"
SCHEME = "(?i)^(bearer|basic|digest|negotiate)$"
# Words that names, paths and placeholders are made of.
DICTIONARY = (
    "account admin alpha archive article author backup branch build cache category change class client"
    " code color commit config content copy count country create customer data date default delete demo"
    " detail display document domain download dummy edit element email error event example export file"
    " filter final first folder font format function group header height hello history home host image"
    " import index info input insert internal item label language last level library license light link"
    " list local login main manager master media menu message method model module month name network"
    " number object option order output package page parent part password path person picture place"
    " placeholder player plugin point post price primary private process product profile project public"
    " query random read record release report request reset resource response result sample schema"
    " screen script search section select server service session setting shared simple site size source"
    " start state static status storage store stream string style submit summary system table target"
    " task template test text theme thread time title today token total type unit update upload user"
    " value version video view visit week width window world write year your"
).split()

FEATURES = {
    "length": "length(secret)",
    "changes": r"length(regexp_replace(shape, '(.)\\1+', '$1')) / length(secret)",
    "digits": "length(regexp_replace(secret, '[^0-9]', '')) / length(secret)",
    "capitals": "length(regexp_replace(secret, '[^A-Z]', '')) / length(secret)",
    "characters": "size(array_distinct(split(secret, ''))) / length(secret)",
    "dictionary": f"1 - length(regexp_replace(lower(secret), '{'|'.join(DICTIONARY)}', '')) / length(secret)",
    "test_path": f"cast(path rlike '{TEST_PATH}' as int)",
    "path_depth": "length(path) - length(replace(path, '/', ''))",
    "credential_before": f"cast(before rlike '{CREDENTIAL}' as int)",
    "assigned": "cast(before rlike '[=:]>?[ \\t]*.?$' as int)",
    "letters": "cast(secret rlike '^[A-Za-z_ -]+$' as int)",
    "spaces": "length(secret) - length(replace(secret, ' ', ''))",
    "code": "cast(secret rlike '[(<{$]|^[A-Za-z_]+([.][A-Za-z_]+)+$' as int)",
    "identifier": f"cast(before rlike '{IDENTIFIER}' or secret rlike '(?i)^(sha[0-9]+|md5)[-:]' as int)",
    "uuid": f"cast(secret rlike '{UUID}' as int)",
    "placeholder": f"cast(secret rlike '{PLACEHOLDER}' as int)",
    "scheme": f"cast(secret rlike '{SCHEME}' as int)",
    "after_scheme": "cast(before rlike '(?i)(bearer|basic)[ \\t]+$' as int)",
    "quoted": "cast(before rlike '.*[\"`]$' and after rlike '^[\"`].*' as int)",
}
FINDINGS = ["doc_id", "path", "start", "secret", "before", "after"]


def candidates(docs: DataFrame) -> DataFrame:
    """``(doc_id, path, start, secret, before, after)`` and the forest's features.

    ``start`` counts characters; ``before`` and ``after`` are the neighbouring text.
    """
    texts = docs.select("doc_id", F.coalesce("path", F.lit("")).alias("path"), "text").where(
        F.col("text").rlike(CANDIDATE)
    )
    # The text between the matches gives their places.
    cut = texts.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        "path",
        F.split("text", CANDIDATE, -1).alias("gaps"),
        F.regexp_extract_all("text", F.lit(CANDIDATE), F.lit(0)).alias("runs"),
    )
    found = cut.select(
        "row",
        "doc_id",
        "path",
        F.posexplode(
            F.expr(
                f"transform(runs, (run, i) -> struct(run as secret, length(gaps[i]) as gap,"
                f" right(gaps[i], {AROUND}) as before, left(gaps[i + 1], {AROUND}) as after))"
            )
        ).alias("at", "found"),
    ).select("row", "doc_id", "path", "at", "found.*")
    so_far = Window.partitionBy("row").orderBy("at")
    size = F.length("secret")
    placed = found.withColumn("start", F.sum(F.col("gap") + size).over(so_far) - size).select(*FINDINGS)
    return _measured(placed)


def _measured(placed: DataFrame, *more: str) -> DataFrame:
    shaped = placed.withColumn(
        "shape",
        F.expr("regexp_replace(regexp_replace(regexp_replace(secret, '[0-9]', '0'), '[a-z]', 'a'), '[A-Z]', 'A')"),
    )
    return shaped.select(*FINDINGS, *[F.expr(e).cast("double").alias(f) for f, e in FEATURES.items()], *more)


def examples(spark: SparkSession, seed: int = 7, count: int = EXAMPLES) -> DataFrame:
    """Generated labelled findings: passwords and keys, and what else stands in such places.

    Corpora rarely have enough short passwords to learn from, and their hashes and ids
    carry no label.
    """
    rng = random.Random(seed)
    lower, digits, hexes = "abcdefghijklmnopqrstuvwxyz", "0123456789", "0123456789abcdef"

    def of(letters: str, low: int, high: int) -> str:
        return "".join(rng.choices(letters, k=rng.randint(low, high)))

    def word() -> str:
        return of(lower, 4, 8)

    def uuid() -> str:
        return "-".join(of(hexes, n, n) for n in (8, 4, 4, 4, 12))

    def secret() -> str:
        kind = rng.randrange(9)
        if kind < 2:
            return rng.choice([word(), word().capitalize()]) + of(digits, 2, 5)
        if kind < 4:
            return of(lower + lower.upper() + digits + "!@#%&*?", 8, 20)
        if kind < 6:
            return of(lower + lower.upper(), 16, 48)
        return uuid() if kind == 8 else of(hexes, 8, 64)

    def other() -> str:
        kind = rng.randrange(6)
        if kind == 0:
            return rng.choice([word(), rng.choice(DICTIONARY)])
        if kind == 1:
            return rng.choice([f"{word()}.{word()}", f"{word()}({word()})", f"${{{word()}}}", f"<{word()}>", f"{word()}()"])
        if kind == 2:
            return rng.choice("-_ ").join(rng.choices(DICTIONARY, k=rng.randint(2, 4)))
        if kind == 3:
            return rng.choice(["null", "none", "true", "false", "undefined", "required", "string"])
        if kind == 4:
            return rng.choice(["Bearer", "Basic", "bearer", "Digest"])
        joint, name = rng.choice("_-"), rng.choice(["key", "token", "password", "secret", "value"])
        held = rng.choice(
            [f"your{joint}{name}", f"your{joint}api{joint}{name}", f"changeme{of(digits, 0, 4)}", f"{name}{joint}here",
             f"example{joint}{name}", f"insert{joint}{name}", "x" * rng.randint(4, 20), f"dummy{joint}{name}{of(digits, 0, 3)}"]
        )
        return rng.choice([held, held.upper()])

    def public() -> tuple[str, str]:
        """A hash, id or number with the text before it."""
        name = rng.choice(
            "commit sha sha1 sha256 md5 checksum digest hash etag integrity revision build uuid guid id order invoice".split()
        )
        value = rng.choice([of(hexes, 16, 20), of(hexes, 32, 32), of(hexes, 40, 40), of(hexes, 64, 64), uuid(), of(digits, 16, 20)])
        if rng.randrange(5) == 0:
            return f"{word()} ", f"{rng.choice(['sha256', 'sha512', 'md5'])}-{value}"
        return f"{word()} {rng.choice([name, name.capitalize()])}{rng.choice([' ', ': ', '=', ' = ', ': ' + chr(34)])}", value

    rows = []
    for i in range(count):
        name = rng.choice(["password", "passwd", "secret", "api_key", "token", "DB_PASSWORD", "access_key", "auth"])
        quote = rng.choice(["", '"', "'"])
        before = f"{word()} {name}{rng.choice([' = ', '=', ': '])}{quote}"
        value = secret() if i % 2 else other()
        if i % 4 == 0:
            before, value = public()
        elif i % 16 == 1:
            before = f"{word()} Authorization: {rng.choice(['Bearer', 'Basic'])} "
        path = rng.choice(["", f"src/{word()}.py", f"{word()}/{word()}/{word()}.yml", word()])
        rows.append((-1, path, len(before), value, before, quote + "\n", float(i % 2)))
    columns = "doc_id long, path string, start long, secret string, before string, after string, label double"
    return _measured(spark.createDataFrame(rows, columns), "label")


def seed_labels(found: DataFrame) -> DataFrame:
    """Labelled findings for a corpus that has none: only the clear cases get a label.

    A varied value with digits assigned to the name of a credential is one; numbers, hashes
    and ids named as such, and names made of dictionary words, are none.
    """
    is_secret = F.expr(
        "credential_before = 1 and assigned = 1 and digits > 0 and digits < 1 and code = 0 and spaces = 0"
        " and length * characters >= 8 and placeholder = 0 and scheme = 0 and identifier = 0"
    )
    is_none = F.expr("credential_before = 0 and (digits = 1 or identifier = 1 or dictionary >= 0.5 or changes <= 0.2)")
    label = F.when(is_secret, 1.0).when(is_none, 0.0)
    return found.withColumn("label", label).where("label is not null")


def find_secrets(
    spark: SparkSession, docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5
) -> DataFrame:
    """``(doc_id, path, start, secret, before, after, probability, is_secret)`` of every candidate.

    ``docs`` needs ``doc_id``, ``path`` and ``text``; other columns are
    ignored, and null or empty texts hold nothing.  ``labelled`` has the columns of
    ``candidates`` and a ``label`` of 1 or 0; without it ``seed_labels``
    and ``examples`` give them.  The forest is fitted on at most ``LABELLED`` of these rows, picked by
    hash, and applied to every candidate.  If they are all of one kind no
    forest can be fitted, and a candidate has the probability of its seed label, or 0.
    """
    scratch = Scratch(spark, "secret-scan")
    found = scratch.store(candidates(docs))
    given = seed_labels(found) if labelled is None else labelled
    sample = (
        given.select(*FEATURES, "label", F.xxhash64("secret", "before").alias("pick"))
        .orderBy("pick", *FEATURES)
        .limit(LABELLED)
        .drop("pick")
    )
    if labelled is None:
        sample = sample.union(examples(spark).select(*FEATURES, "label"))
    sample = scratch.store(sample)
    if len(sample.select("label").distinct().collect()) < 2:
        sure = seed_labels(found).select(*FINDINGS, "label").distinct()
        judged = found.join(sure, FINDINGS, "left").withColumn(
            "probability", F.coalesce("label", F.lit(0.0))
        )
    else:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        forest = RandomForestClassifier(numTrees=20, maxDepth=5, seed=7)
        model = forest.fit(assembler.transform(sample))
        judged = model.transform(assembler.transform(found)).withColumn(
            "probability", vector_to_array("probability")[1]
        )
    return judged.select(*FINDINGS, "probability", (F.col("probability") >= threshold).alias("is_secret"))


def redact(docs: DataFrame, findings: DataFrame, mark: str = "[secret]", key: str = "doc_id") -> DataFrame:
    """``docs`` with every found secret replaced by ``mark``; other documents stay as they are.

    A secret is masked wherever its document has it as a whole, not as a part of a longer word.
    ``key`` is the column of ``docs`` that the findings name as ``doc_id``.  Rows without
    a key stay as they are, so give one that every row has.
    """
    found = F.struct(F.length("secret").alias("size"), "secret")
    own = (
        findings.where("is_secret").groupBy(F.col("doc_id").alias("key")).agg(F.collect_set(found).alias("secrets"))
    )
    literal = mark.replace("\\", "\\\\").replace("$", "\\$")

    def masked(text: Column, one: Column) -> Column:
        quoted = F.concat(F.lit("\\Q"), F.replace(one["secret"], F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))
        whole = F.concat(F.lit("(?<![A-Za-z0-9])"), quoted, F.lit("(?![A-Za-z0-9])"))
        return F.regexp_replace(text, whole, F.lit(literal))

    # Long secrets first, as they may hold short ones.
    clean = F.aggregate(F.sort_array("secrets", asc=False), F.col("row.text"), masked)
    rows = docs.select(F.col(key).alias("key"), F.struct(*docs.columns).alias("row")).join(own, "key", "left")
    text = F.when(F.col("secrets").isNull(), F.col("row.text")).otherwise(clean)
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
