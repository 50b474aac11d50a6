"""Every operator on small odd rows, compared with a brute-force version of what it promises."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from issuelens.llm import (
    bytebpe,
    decontaminate,
    html_text,
    jaccard_join,
    license_scan,
    quality_rules,
    secret_scan,
    substring_dedup,
    tokenfiles,
)
from issuelens.llm.jobs import tokenizer_text

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")

def test_similar_groups(spark, docs, texts, empty):
    sets = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    links = [
        (a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    ]
    for _ in sets:  # the smallest id spreads along links
        for a, b in links:
            root[a] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similar_groups(spark, docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    assert jaccard_join.similar_groups(spark, empty).count() == 0


def test_frequent_columns_are_counted_in_little_memory():
    hashes = np.random.default_rng(1).integers(0, 1 << 63, 1 << 20, np.uint64)
    hashes[:12] = [7, 7, 7, 7, 8, 8, 8, 9, 9, 5, 5, 5]
    held = [hashes[:500], hashes[500:]]
    tracemalloc.start()
    columns, counts = jaccard_join._seen_often(held)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert dict(zip(columns.tolist(), counts.tolist())) == {5: 3, 7: 4, 8: 3} and not held
    assert peak < 1.5 * hashes.nbytes


def test_benchmark_overlap(spark, docs, texts, empty):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    passage = words.findall(texts[35].translate(LOWER))[20:45]
    items = [("b", " ".join(passage)), ("a", "ONE"), (None, "two words"), ("c", None), ("d", ""), ("b", "one")]
    items.append(("e", " ".join(passage[3:12])))
    windows = collections.defaultdict(set)
    for item, text in items:
        cut = words.findall((text or "").translate(LOWER))
        size = min(10, len(cut))
        for k in range(len(cut) - size + 1 if size else 0):
            windows[tuple(cut[k : k + size])].add(item)
    want = {}
    for i, text in texts.items():
        cut = words.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for window, own in windows.items():
            for k in range(len(cut) - len(window) + 1):
                if tuple(cut[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= own - {None}
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[i] = (len(cut), len(hit), len(found), digest, bool(hit))
    table = spark.createDataFrame(items, "item_id string, text string")
    got = {r[0]: tuple(r)[1:] for r in decontaminate.benchmark_overlap(spark, docs, table).collect()}
    assert got == want and any(w[4] for w in want.values())
    none = decontaminate.benchmark_overlap(spark, docs, table.where("false"))
    assert none.where("contaminated").count() == 0 and none.count() == len(texts)
    assert decontaminate.benchmark_overlap(spark, empty, table).count() == 0


@pytest.mark.parametrize("frequent", [20_000, 3])
def test_repeated_strings_are_removed(spark, docs, texts, empty, monkeypatch, frequent):
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
    seen, want = {}, {}
    for i, text in texts.items():
        data = (text or "").encode()
        gone = [False] * len(data)
        for k in range(len(data) - 99):
            if seen.setdefault(data[k : k + 100], (i, k)) != (i, k):
                gone[k : k + 100] = [True] * 100
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want[i] = (len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g))
    got = substring_dedup.remove_repeats(spark, docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == want
    assert substring_dedup.remove_repeats(spark, empty).count() == 0


def test_rows_that_repeat_a_document_remove_nothing_from_it(spark):
    text = "a text that is long enough to be cut out of another document if it came from one " * 2
    twice = spark.createDataFrame([(1, text[:120])] * 2, "doc_id long, text string")
    assert [r.n_removed for r in substring_dedup.remove_repeats(spark, twice).collect()] == [0, 0]


def test_text_that_repeats_nowhere_is_left_out_of_the_search_for_repeats(spark):
    rng = random.Random(5)
    made_up = ["".join(rng.choices("abcdefgh ijklmnop", k=2000)) for _ in range(300)]
    rows = [*enumerate(made_up), *enumerate(made_up[:100], 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    repeated = substring_dedup.key_filter(substring_dedup._anchor_counts(docs, 100), "anchor")
    runs = substring_dedup._runs(docs, 100, repeated)
    single = runs.where("doc_id between 100 and 299").count()
    assert single * 5 < runs.where("doc_id < 100").count() * 2


def test_tokens_match_the_library_and_come_back(spark, docs, texts, empty):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer_text())
    odd = ["I'll 've'd\n\n 's", "x<|endoftext|> \n<|endoftext|>", "  a  \t b\r\n", "٣½ Ⅷ！😀　z", "'" * 9 + "re"]
    more = spark.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string")
    table = docs.select("doc_id", "text").union(more)
    whole = {**texts, **{1000 + i: t for i, t in enumerate(odd)}}
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in whole.items()}
    back = bytebpe.decode(bytebpe.encode(table, tokenizer_text()), tokenizer_text()).collect()
    as_ids = lambda data: [int.from_bytes(data[k : k + 4], "little") for k in range(0, len(data), 4)]
    assert {r.doc_id: (as_ids(r.ids), r.text) for r in back} == {i: (want[i], whole[i] or "") for i in whole}
    start = 0
    stored = {r.doc_id: r for r in tokenfiles.stored_tokens(spark, table, tokenizer_text()).collect()}
    for i in sorted(want):
        assert (stored[i].start, as_ids(stored[i].ids)) == (start, [*want[i], tokenfiles.END_ID])
        start += stored[i].n_tokens
    assert tokenfiles.stored_tokens(spark, empty, tokenizer_text()).count() == 0


def test_quality_ledger(docs, texts, empty):
    want = {}
    for i, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        twice = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want[i] = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(twice))
    rows = quality_rules.ledger(docs)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) for r in rows.collect()}
    assert got == want
    kept = {r.doc_id for r in rows.where(quality_rules.kept()).collect()}
    passed = quality_rules.passing(docs)
    assert {r.doc_id for r in passed.collect()} == kept and passed.columns == docs.columns
    for row in quality_rules.ablations(rows).collect():
        bit = quality_rules.rule_bit(row.rule)
        assert row.n_failed == rows.where(F.col("failures").bitwiseAND(bit) == bit).count()
    assert quality_rules.ledger(empty).count() == 0


def test_secrets_are_told_from_other_runs(spark, empty):
    """All credentials here are random strings made up for the test."""
    rng = random.Random(11)
    rows, secret = [], {}
    for i in range(300):
        value = "".join(rng.choices("0123456789abcdef", k=rng.randint(30, 40)))
        number = "".join(rng.choices("0123456789", k=16))
        secret[i] = value
        rows.append((i, f'set token = "{value}" here' if i % 2 else f"order {number} of report-2024-summary-table", None))
    table = spark.createDataFrame([*rows, (900, None, "a/b"), (901, "", None)], "doc_id long, text string, path string")
    labelled = secret_scan.seed_labels(secret_scan.candidates(table.where("doc_id < 200")))
    found = secret_scan.find_secrets(spark, table, labelled)
    held_out = found.where("doc_id >= 200").collect()
    assert held_out and all(r.is_secret == (r.secret == secret[r.doc_id]) for r in held_out)
    assert all(rows[r.doc_id][1][r.start :].startswith(r.secret) for r in held_out)
    clean = {r.doc_id: r.text for r in secret_scan.redact(table, found).collect()}
    assert clean[1] == 'set token = "[secret]" here' and clean[0] == rows[0][1] and clean[900] is None
    no_path = empty.withColumn("path", F.lit(""))
    assert secret_scan.find_secrets(spark, no_path).count() == 0


def test_short_odd_and_letter_only_secrets_are_found_and_masked(spark):
    """All credentials here are made up for the test."""
    secrets = ["hunter2024", "P@ssw0rd!2024", "qWmZkRtYpLsXvBnHgJdFcTqa"]
    texts = [
        f'password = "{secrets[0]}" for hunter2024x',
        f"DB_PASSWORD={secrets[1]}\nnext",
        f"{{'api_key': '{secrets[2]}'}}",
        "password: required",
        "token = get_token(request)",
        'author: Johnathan, password = ""',
    ]
    table = spark.createDataFrame([(i, "", t) for i, t in enumerate(texts)], "doc_id long, path string, text string")
    found = secret_scan.find_secrets(spark, table).cache()
    assert {r.doc_id: r.secret for r in found.where("is_secret").collect()} == dict(enumerate(secrets))
    masked = [r.text for r in secret_scan.redact(table, found).orderBy("doc_id").collect()]
    assert masked[0] == 'password = "[secret]" for hunter2024x'
    assert masked[1:] == [t.replace(s, "[secret]") for t, s in zip(texts[1:3], secrets[1:])] + texts[3:]


def test_hashes_ids_and_placeholders_are_no_secrets(spark):
    """Hashes, ids and credentials here are made up for the test."""
    rng = random.Random(23)
    hexes = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    public, secrets = [], []
    for _ in range(40):
        uuid = "-".join(hexes(n) for n in (8, 4, 4, 4, 12))
        public += [f"id: {uuid}", f"see commit {hexes(40)} of it", f"sha256-{hexes(40)}", f"checksum = {hexes(32)}"]
        public += ["api_key: YOUR_API_KEY", f"password: changeme{rng.randint(0, 999)}", f'etag: "{hexes(40)}"']
        secrets += [f"api_key: {hexes(32)}", f'password = "{hexes(5)}T!{hexes(4)}"', f"Authorization: Bearer {hexes(40)}"]
    table = spark.createDataFrame(
        [(i, "", t) for i, t in enumerate([*public, *secrets])], "doc_id long, path string, text string"
    )
    found = secret_scan.find_secrets(spark, table).where("is_secret").collect()
    assert [r.secret for r in found if r.doc_id < len(public)] == []
    assert {r.doc_id for r in found} == set(range(len(public), len(public) + len(secrets)))
    assert not any(r.secret == "Bearer" for r in found)


def test_secrets_of_any_length_are_masked_as_wholes(spark):
    """The credentials are made up for the test."""
    short, long = "a$b.c1", "\\Qx\\E" + "k9" * 12
    text = f"pw {short} and {long}, again {short}; not {short}2 or x{long}"
    docs = spark.createDataFrame([(1, text)] * 2 + [(2, text)], "doc_id long, text string")
    rows = [(1, 3, s, True) for s in (short, long)] + [(2, 3, short, False)]
    found = spark.createDataFrame(rows, "doc_id long, start long, secret string, is_secret boolean")
    masked = f"pw <$1> and <$1>, again <$1>; not {short}2 or x{long}"
    assert [r.text for r in secret_scan.redact(docs, found, "<$1>").orderBy("doc_id").collect()] == [masked, masked, text]


def test_page_text(spark):
    page = """<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>
    <main><article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>
    text, long enough to count as prose.<p>Second&nbsp;part<br>goes on.
    <div class="ad">Buy</div><script>x="</p>"</script><form>Mail <input></form></article>
    <section id="comments"><p>Nice!</p></section></main><aside>More</aside><footer>End</footer>"""
    rows = [(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<p>Only this"), (5, "u", "<nav>menu")]
    got = html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    article = "A & B\nFirst bold text, long enough to count as prose.\nSecond part goes on."
    assert {r.page_id: r.text for r in got} == {1: article, 2: "", 3: "", 4: "Only this", 5: ""}
    assert all(r.n_chars == len(r.text) for r in got)


def test_page_text_is_whole_whatever_the_classes_say():
    one, two, three = ("A sentence that is long enough to be prose, number %d of the page. " % i * 3 for i in range(3))
    article = "\n".join(t.strip() for t in (one, two, three))
    body = f"<p>{one}</p><p>{two}</p><p>{three}</p>"
    menu = "<nav><a href=/>Home</a></nav><div class='ad'>Buy</div>"
    for page in (
        f"{menu}<article class='post tag-cookies'>{body}</article>",
        f"{menu}<div class='layout has-sidebar'>{body}</div>",
        f"{menu}<div class='notice'>{body}<div class='share'>Send</div></div>",
        f"{menu}<article>{body}</article><div class='comments'>{'<p>Nice words, and many of them. ' * 60}</div>",
        f"{menu}<div><p>{one}</p><div class='body'><p>{two}</p><p>{three}</p></div></div>",
    ):
        assert html_text.main_text(f"<html><body>{page}</body></html>") == article


def test_page_text_of_forms_compound_names_and_broken_markup():
    """Pages are made up for the test."""
    one, two = ("A sentence that is long enough to be prose, number %d of the page. " % i * 3 for i in range(2))
    body, article = f"<p>{one}</p><p>{two}</p>", f"{one.strip()}\n{two.strip()}"
    aside = "".join(
        f"<div class='{name}'><p>Words that are no part of the article.</p></div>"
        for name in ("main-nav", "site-footer", "cookie-banner", "cookie_notice", "sidebar-left", "share-buttons", "comment-list")
    )
    for page in (
        f"<form><article>{body}</article>{aside}</form>",
        f"<form><div>{body}</div>{aside}</form>",
        f"{aside}<article>{body}<form>Mail <input></form></article>",
        f"<article><![foo[bar]]>{body}</article>",
        f"<article><![CDATA[x]]>{body}<!-- oops </article>",
        f"<article>{body}</article><![if",
    ):
        assert html_text.main_text(f"<html><body>{page}") == article
    assert html_text.main_text("<div>" * 20_000 + body + "</i></div>" * 20_000) == article


def test_pages_that_repeat_and_clashing_names(spark, empty):
    rows = [(1, "u", "<p>Same page", "t", 7)] * 2 + [(None, None, "<p>" + "word " * 300_000, None, None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    got = html_text.extract(table).collect()
    assert sorted(r.n_chars for r in got) == [9, 9, 1_499_999] and got[0].text == "Same page"
    assert html_text.extract(table.where("false")).count() == 0


def test_license_notices(spark, docs):
    text = "Words.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License. No license to kill"
    table = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = license_scan.scan(table).collect()
    assert [(r.license, text[r.start : r.end]) for r in got] == [
        ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
        ("MIT", "Released under the MIT License"),
    ]
    assert license_scan.align("a x b c".split(), "a b y c".split()) == [(0, 0), (2, 1), (3, 3)]
    assert license_scan.scan(docs).count() == 0


def test_license_headers_and_full_texts():
    words = {name: license_scan.WORD.findall(text.lower()) for name, text in license_scan.TEMPLATES.items()}
    gnu = """This program is free software: you can redistribute it and/or modify it
    under the terms of the GNU General Public License as published by the Free Software Foundation, either
    version 3 of the License, or (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: * Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. * Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution. * Neither the name of Example Inc. nor the names of its contributors may
    be used to endorse or promote products derived from this software without specific prior written permission."""
    cases = {"GPL-3.0 header": gnu, "BSD-3-Clause conditions": bsd, "GPL header": gnu[74:180]}
    cases |= {name: text for name, text in license_scan.TEMPLATES.items() if name.endswith(" text")}
    for name, text in cases.items():
        got = license_scan.notices(f"Some words of the author. {text} And the code of it.", words, 0.8)
        assert name in [n for n, *_ in got], (name, got)


def test_pipeline_keeps_documents_whole(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    first = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        docs = stage(spark, before, folder).cache()
        assert docs.columns == first.columns
        assert 0 < docs.count() <= before.count()
    tokens = corpus_pipeline.run(spark, folder)
    texts = bytebpe.decode(tokens, tokenizer_text()).select("doc_id", "text")
    assert sorted(texts.collect()) == sorted(docs.select("doc_id", "text").collect())


def test_pipeline_drops_and_masks_rows_without_an_id_or_with_a_shared_one(spark, tmp_path):
    """Texts and credentials are made up for the test."""
    rng = random.Random(5)
    prose = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(80)) for _ in range(6)]
    key = "".join(rng.choices("0123456789abcdef", k=36))
    spark.createDataFrame([(1, prose[0])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    def after(stage, rows):
        table = spark.createDataFrame([(i, t, "s", 0) for i, t in rows], "doc_id long, text string, source string, n_chars long")
        return sorted(((r.doc_id, r.text) for r in stage(spark, table, str(tmp_path)).collect()), key=str)

    rows = [(None, prose[0]), (None, prose[1]), (7, prose[0]), (7, prose[2])]
    assert after(corpus_pipeline.drop_benchmark_texts, rows) == [(7, prose[2]), (None, prose[1])]
    rows = [(None, prose[1]), (4, prose[1]), (None, prose[3]), (None, prose[3]), (5, prose[4]), (5, prose[4]), (5, prose[5])]
    kept = [(4, prose[1]), (5, prose[4]), (5, prose[5]), (None, prose[3])]
    assert after(corpus_pipeline.keep_one_of_near_copies, rows) == sorted(kept, key=str)
    rows = [(None, f'token = "{key}"'), (3, "plain"), (3, f'token = "{key}"')]
    assert after(corpus_pipeline.mask_secrets, rows) == [(3, "plain"), (3, 'token = "[secret]"'), (None, 'token = "[secret]"')]
