"""Clusters, importance resampling and repeated passages, compared with brute-force versions."""

from __future__ import annotations

import collections
import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest

from issuelens.llm import centroids, crc, passages, resampling

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
VECTORS = "vec_id long, embedding array<float>, cluster string, distance int"


def clustered(rows, clusters, rounds):
    """Whole-number k-means over ``(vec_id, components)`` that tries every centroid."""
    kept = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in rows
        if v and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    named = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    middles = [v for _, v in named][:clusters]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), k) for k, m in enumerate(middles))

    for _ in range(rounds):
        members = collections.defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        for k, own in members.items():
            middles[k] = [sum(c) // len(own) for c in zip(*own)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = collections.Counter()
    for _, distance, k in found:
        inertia[k] += distance
    return sorted(((i, k, d, inertia[k], inertia.total(), middles[k]) for i, d, k in found), key=str)


def test_clusters_match_a_full_search(spark):
    rng = random.Random(4)
    bases = [[rng.gauss(0, 1) for _ in range(64)] for _ in range(6)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(bases)]) for i in range(300)]
    rows = [(i, np.array(v, np.float32).tolist()) for i, v in rows]
    same = rows[0][1]
    rows += [(400 + i, same) for i in range(30)] + [(7, rows[7][1]), (None, rows[8][1])]
    odd = [None, [], [1.0] * 63, [None, *same[1:]], [math.nan, *same[1:]], [*same[1:], math.inf]]
    rows += [(900 + i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS).repartition(4)
    got = centroids.cluster(spark, table, clusters=12, rounds=3)
    assert sorted(map(tuple, got.collect()), key=str) == clustered(rows, 12, 3)
    few = centroids.cluster(spark, table.where("vec_id < 3"))
    assert {(r.cluster, r.distance) for r in few.collect()} == {(0, 0), (1, 0), (2, 0)}
    assert centroids.cluster(spark, table.where("false")).count() == 0


@pytest.mark.parametrize("size", [1, 64])
def test_nearest_centroid_is_exact_whatever_the_scan_skips(size):
    rng = np.random.default_rng(size)
    middles = rng.integers(-50, 50, (40, size))
    vectors = np.concatenate([rng.integers(-60, 60, (500, size)), middles, np.full((1, size), 1 << 26)])
    distances = ((vectors[:, None, :] - middles) ** 2).sum(axis=2)
    number, distance = centroids.CentroidIndex(middles).nearest(vectors)
    assert (number == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_checksums_of_strings_in_a_row():
    parts = [b"", b"a", b"word", bytes(range(256)) * 3, "日本".encode(), b"x" * 64]
    data = np.frombuffer(b"".join(parts), np.uint8)
    ends = np.cumsum([len(p) for p in parts])
    single = crc.checksums(data, ends - [len(p) for p in parts], ends)
    assert single.tolist() == [zlib.crc32(p) for p in parts]
    for shift in range(len(parts)):
        turned = parts[shift:] + parts[:shift]
        sizes = np.array([len(p) for p in turned])
        both = crc.joined(single, np.array([zlib.crc32(p) for p in turned], np.uint32), sizes)
        assert both.tolist() == [zlib.crc32(a + b) for a, b in zip(parts, turned)]


def test_resampling_matches_plain_sums(spark, docs, texts, empty):
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def buckets(text):
        own = words.findall((text or "").translate(LOWER))
        runs = [" ".join(own[i : i + n]) for n in (1, 2, 3) for i in range(len(own) - n + 1)]
        return len(own), collections.Counter(zlib.crc32(r.encode()) % 10_000 for r in runs)

    target = [texts[3], None, "Other WORDS altogether", texts[40]]
    counted = {i: buckets(t) for i, t in texts.items()}
    source = sum((c for _, c in counted.values()), collections.Counter())
    wanted = sum((buckets(t)[1] for t in target), collections.Counter())
    s_all, t_all = source.total() + 10_000, wanted.total() + 10_000
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((n + 1) * t_all))) for b, n in source.items()}
    want = {}
    for i, (n_words, own) in counted.items():
        weight = sum(n * gain[b] for b, n in own.items())
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = [n_words, own.total(), weight, score, None]
    ranked = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    for rank, i in enumerate(ranked[: 30 * len(ranked) // 100]):
        want[i][4] = rank + 1
    table = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(spark, docs, table, percent=30).collect()
    assert {r.doc_id: list(r)[1:] for r in got} == want and len(got) == len(want)
    assert resampling.resample(spark, empty, table).count() == 0
    assert resampling.resample(spark, docs, table.where("false")).count() == len(want)


def test_resampling_draws_repeated_rows_each_and_none_without_an_id(spark):
    text = "some words of a text " * 10
    rows = [(i, text) for i in (1, 1, 2, 3)] + [(None, text), (4, "too short")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampling.resample(spark, table, table, percent=100).collect()
    drawn = {r["rank"]: r.doc_id for r in got if r["rank"]}
    assert sorted(drawn) == [1, 2, 3, 4] and sorted(drawn.values()) == [1, 1, 2, 3]
    assert [r.score for r in got if r.doc_id is None] == [None]


def without_repeats(texts: list[str | None], size: int) -> list[tuple[int, int, str]]:
    cut = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = collections.Counter(tuple(w[k : k + size]) for w in cut for k in range(len(w) - size + 1))
    out = []
    for own in cut:
        gone = set()
        for k in range(len(own) - size + 1):
            if seen[tuple(own[k : k + size])] > 1:
                gone |= set(range(k, k + size))
        out.append((len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return out


@pytest.mark.parametrize("bits", [16, 7])
def test_repeated_passages_are_removed_whatever_the_sketch_lets_through(spark, docs, texts, empty, monkeypatch, bits):
    monkeypatch.setattr(passages, "LEAST_BITS", bits)
    monkeypatch.setattr(passages, "MOST_BITS", bits)
    want = dict(zip(texts, without_repeats(list(texts.values()), 35)))
    got = passages.remove_repeats(spark, docs).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want
    assert any(n for _, n, _ in want.values()) and any(not n for _, n, _ in want.values())
    assert passages.remove_repeats(spark, empty).count() == 0


def test_repeated_passages_of_long_texts_repeated_rows_and_rows_without_an_id(spark):
    rng = random.Random(9)
    long = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(250_000))
    words = long.split()
    rows = [
        (1, long), (2, " ".join(words[1000:1040])), (3, " ".join(words[9:43])), (None, "own " * 34),
        (None, " ".join(words[5000:5100]) + " end"), (4, " ".join(["one"] * 36)), (5, "twice " + "x y " * 9), (5, "z " * 40),
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = [tuple(r)[1:] for r in passages.remove_repeats(spark, table).collect()]
    assert sorted(got) == sorted(without_repeats([t for _, t in rows], 35))
