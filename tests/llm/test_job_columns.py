"""The columns that the training-data jobs derive, against plain versions over a whole small folder."""

from __future__ import annotations

import hashlib
import re
import zlib

import pytest

from issuelens.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, odd) -> dict[int, str]:
    rows = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def by_id(df) -> dict:
    return {r.doc_id: r for r in df.collect()}


def test_token_jobs(spark, odd, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(jobs.tokenizer_text())
    trips, files = by_id(jobs.token_round_trip(spark, odd)), by_id(jobs.token_files(spark, odd))
    start = 0
    for i, text in sorted(texts.items()):
        ids = library.encode(text, add_special_tokens=False).ids
        packed = b"".join(k.to_bytes(4, "little") for k in ids)
        back = library.decode(ids, skip_special_tokens=False)
        assert tuple(trips[i]) == (i, len(ids), sha256(packed), sha256(back))
        whole = packed + (2).to_bytes(4, "little")
        assert tuple(files[i]) == (i, start, len(ids) + 1, zlib.crc32(whole))
        start += len(ids) + 1


def test_quality_verdicts(spark, odd, texts):
    got = by_id(jobs.quality_verdicts(spark, odd))
    for i, text in texts.items():
        words = WORD.findall(text)
        row = got[i]
        assert (row.n_words, row.n_symbols) == (len(words), len(re.findall(r"[#*$%&|<>]", text)))
        failed = len(words) < 50 or 100 * row.n_repeat_words > 50 * len(words)
        assert row.base_failed == failed and not (failed and row.kept)


def test_passage_and_string_digests(spark, odd, texts):
    cut = {i: WORD.findall(t) for i, t in texts.items()}
    seen: dict[tuple, int] = {}
    for own in cut.values():
        for k in range(len(own) - 34):
            window = tuple(own[k : k + 35])
            seen[window] = seen.get(window, 0) + 1
    passages = by_id(jobs.repeated_passages(spark, odd))
    strings, first = by_id(jobs.repeated_strings(spark, odd)), {}
    for i, own in sorted(cut.items()):
        gone = {k + j for k in range(len(own) - 34) if seen[tuple(own[k : k + 35])] > 1 for j in range(35)}
        left = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert tuple(passages[i]) == (i, len(own), len(gone), sha256(left))
        data = texts[i].encode()
        mask = bytearray(len(data))
        for k in range(len(data) - 99):
            if first.setdefault(data[k : k + 100], (i, k)) != (i, k):
                mask[k : k + 100] = b"\1" * 100
        runs = len(re.findall(rb"\x01+", bytes(mask)))
        kept = bytes(b for b, m in zip(data, mask) if not m)
        assert tuple(strings[i]) == (i, len(data), sum(mask), runs, sha256(kept))


def test_cluster_digests(spark, odd):
    rows = jobs.vector_clusters(spark, odd).collect()
    assert len({(r.cluster, r.cluster_inertia, r.inertia, r.centroid_sha256) for r in rows}) <= 40
    sums: dict[int, int] = {}
    for r in rows:
        sums[r.cluster] = sums.get(r.cluster, 0) + r.distance
    assert all((r.cluster_inertia, r.inertia) == (sums[r.cluster], sum(sums.values())) for r in rows)
