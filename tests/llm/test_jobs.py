"""The text jobs against plain versions of what they return, on tables with nulls and repeated rows."""

import hashlib
import re
import string
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
import xxhash

from chainlake.llm import jobs

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@pytest.fixture(scope="module")
def docs(spark, odd):
    return [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]


def rows(frame, *columns):
    return Counter(map(tuple, frame.select(*columns).collect()))


def digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def fold(doc_id, folds):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % folds


def test_near_duplicates(spark, odd, docs):
    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        values = np.array([xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles], np.uint64)
        ones = (values[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).sum(axis=0)
        return sum(1 << b for b in range(64) if 2 * int(ones[b]) > len(values))

    prints = [fingerprint(t) for _, t in docs]
    smallest = {}
    for (doc_id, _), p in zip(docs, prints):
        smallest[p] = min((x for x in (smallest.get(p), doc_id) if x is not None), default=None)
    values, group = list(smallest), {p: p for p in smallest}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= 3:
                group[root(a)] = root(b)
    lowest = {}
    for p in values:
        lowest[root(p)] = min((x for x in (lowest.get(root(p)), smallest[p]) if x is not None), default=None)
    assert rows(jobs.near_duplicates(spark, odd), "doc_id", "fingerprint", "component_id") == Counter(
        (doc_id, f"{p:016x}", lowest[root(p)]) for (doc_id, _), p in zip(docs, prints))


def test_certain_credentials(spark, odd, docs):
    def found(text):
        spans = [("assign", *m.span()) for m in re.finditer(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 6]
        spans += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        spans += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        return sorted(spans, key=lambda s: (s[1], ["assign", "access", "hex"].index(s[0])))

    want = Counter()
    for doc_id, text in docs:
        spans = found(text or "")
        want[(doc_id, *(sum(s[0] == k for s in spans) for k in ("assign", "access", "hex")), digest(spans))] += 1
    assert rows(jobs.credential_scan(spark, odd), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_strict_personal_data(spark, odd, docs):
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def number(match):
        return re.sub("[^0-9]", "", match)

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(number(m)) <= 19 and luhn(number(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(number(m)) <= 15)}
    want = Counter()
    for doc_id, text in docs:
        spans = [(k, *m.span()) for k, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text or "") if holds(m[0])]
        want[(doc_id, *(sum(s[0] == k for s in spans) for k in kinds), digest(spans))] += 1
    assert rows(jobs.personal_data_scan(spark, odd), "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == want


def test_benchmark_leaks(spark, odd, docs):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))

    windows = {}
    for r in spark.read.parquet(f"{odd}/benchmark.parquet").select("item_id", "text").collect():
        item = words(r["text"])
        for i in range(max(1, len(item) - 9) if item else 0):
            windows.setdefault(tuple(item[i:i + 10]), set()).add(str(r["item_id"]))
    want = Counter()
    for doc_id, text in docs:
        found, hit, items = words(text), set(), set()
        for width in {len(w) for w in windows}:
            for i in range(len(found) - width + 1):
                here = windows.get(tuple(found[i:i + width]))
                if here:
                    hit.update(range(i, i + width))
                    items |= here
        want[(doc_id, len(found), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))] += 1
    assert rows(jobs.benchmark_leaks(spark, odd), "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == want


def test_word_frequency_scores(spark, odd, docs):
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(LOWER)), ""] for _, t in docs]
    counts = Counter(w for (doc_id, _), words in zip(docs, tokens) if fold(doc_id, 7) != 2 for w in words)
    total, norm = counts.total(), counts.total() + len(counts) + 1
    found = jobs.language_model_scores(spark, odd).collect()
    exact = lambda r: (r[0] is None, r[0] or 0, r[3], r[2])
    got = sorted(((r["doc_id"], r["held_out"], r["n_known"], r["n_tokens"], r["train_tokens"], r["base_score"], r["score"]) for r in found), key=lambda r: exact(r) + (r[5],))
    want = sorted(((doc_id, fold(doc_id, 7) == 2, sum(w in counts for w in words), len(words), total, sum(log10((counts[w] + 1) / norm) for w in words))
                   for (doc_id, _), words in zip(docs, tokens)), key=lambda r: exact(r) + (r[5],))
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert np.allclose([r[5] for r in got], [r[5] for r in want], rtol=1e-9) and all(np.isfinite(r[6]) and r[6] <= 0 for r in got)


def test_nearest_vectors(spark, odd):
    vectors = {r["vec_id"]: np.floor(256 * np.array(r["embedding"], float)).astype(int) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()
               if r["embedding"] is not None and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    want = set()
    for q in (i for i in vectors if i % 50 == 0):
        best = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q)[:5]
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert set(map(tuple, jobs.top_neighbours(spark, odd).select("query_id", "rank", "vec_id", "score").collect())) == want


def test_language_and_quality_return_every_document_with_its_fold(spark, odd, docs):
    ids = Counter((doc_id, fold(doc_id, 5) == 0) for doc_id, _ in docs)
    languages, quality = jobs.document_languages(spark, odd), jobs.document_quality(spark, odd)
    assert rows(languages, "doc_id", "held_out") == ids == rows(quality, "doc_id", "held_out")
    assert languages.where("score < 0 or score > 1 or score is null or lang_pred is null").count() == 0
    assert quality.where("score < 0 or score > 1 or score is null or predicted <> int(score >= 0.3)").count() == 0


def test_source_mixture_reads_every_document(spark, odd, docs):
    found = jobs.source_mixture(spark, odd)
    assert {r["doc_id"] for r in found.select("doc_id").collect()} == {doc_id for doc_id, _ in docs}
    weights = {r["source"]: r["weight"] for r in found.select("source", "weight").distinct().collect()}
    assert sum(weights.values()) == pytest.approx(1)
