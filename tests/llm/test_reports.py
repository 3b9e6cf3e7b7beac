"""The reports on whole tables against plain Python versions, on the small tables with nulls and repeated rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from faultscope.llm import fingerprints, frames, mixing, near_duplicates, repeated_passages, secret_scan, sharding, toxicity, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark, odd_tables):
    return [(r.doc_id, r.text or "", r.text is None, r.source) for r in frames.read(spark, odd_tables, "documents").select("doc_id", "text", "source").collect()]


def rows(report, *columns):
    return Counter(tuple(r) for r in report.select(*columns).collect())


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_shards(spark, odd_tables, docs):
    report = sharding.shard_documents(spark, odd_tables)
    want = Counter((d, len(t.encode()) + 1, zlib.crc32(t.encode()), "key") for d, t, *_ in docs)
    assert rows(report, "doc_id", "size", "text_crc32", "law") == want
    slots, place = defaultdict(list), defaultdict(set)
    for r in report.collect():
        slots[r.shard].append(r.slot)
        place[r.doc_id].add((r.shard, r.grown_shard))
        assert r.grown_shard in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(8))
    assert all(len(p) == 1 for p in place.values())


def test_secrets(spark, odd_tables, docs):
    assign = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = Counter()
    for doc_id, text, *_ in docs:
        found = [("assign", m.start(), m.end()) for m in assign.finditer(text) if len(m[1]) >= 6]
        found += [("access", m.start(), m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [("hex", m.start(), m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        kinds = [f[0] for f in found]
        found.sort(key=lambda f: (f[1], ("assign", "access", "hex").index(f[0])))
        want[doc_id, *map(kinds.count, ("assign", "access", "hex")), sha(",".join(f"{k}:{a}:{b}" for k, a, b in found))] += 1
    assert rows(secret_scan.secret_report(spark, odd_tables), "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == want


def test_repeated_passages(spark, odd_tables, docs):
    words = [WORD.findall(t) for _, t, *_ in docs]
    uses = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    want = Counter()
    for (doc_id, *_), w in zip(docs, words, strict=True):
        gone = {i + k for i in range(len(w) - 34) if uses[tuple(w[i : i + 35])] > 1 for k in range(35)}
        want[doc_id, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))] += 1
    assert rows(repeated_passages.repeat_report(spark, odd_tables), "doc_id", "n_words", "n_removed", "kept_sha256") == want


def test_fingerprints(spark, odd_tables, docs):
    report = fingerprints.fingerprint_report(spark, odd_tables)
    assert rows(report, "doc_id", "n_chars") == Counter((d, len(t)) for d, t, *_ in docs)
    assert report.where("near_edited between 0 and 1 and near_next between 0 and 1").count() == len(docs)


def test_near_duplicates(spark, odd_tables, docs):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for _, text, *_ in docs:
        w = WORD.findall(text.translate(lower))
        sets.append({tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    holders, root = defaultdict(set), list(range(len(docs)))
    for i, s in enumerate(sets):
        for shingle in s:
            holders[shingle].add(i)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in enumerate(sets):
        for j, common in Counter(j for shingle in s for j in holders[shingle] if j < i).items():
            if 100 * common >= 85 * (len(s) + len(sets[j]) - common):
                root[find(i)] = find(j)
    ids = defaultdict(list)
    for i, (doc_id, *_) in enumerate(docs):
        ids[find(i)].append(doc_id)
    want = Counter()
    for i, (doc_id, *_) in enumerate(docs):
        first = min((d for d in ids[find(i)] if d is not None), default=None)
        want[doc_id, len(sets[i]), first, doc_id == first] += 1
    assert rows(near_duplicates.near_duplicate_report(spark, odd_tables), "doc_id", "n_shingles", "component_id", "kept") == want


def test_mixture(spark, odd_tables, docs):
    size = lambda t: len(WORD.findall(t))
    of_source = Counter()
    for _, text, _, source in docs:
        of_source[source] += size(text)
    report = mixing.mix_report(spark, odd_tables)
    assert rows(report, "doc_id", "size", "source_size") == Counter((d, size(t), of_source[s]) for d, t, _, s in docs)
    rows_found = report.collect()
    assert all(r.taken <= 3 * r.size and r.target <= 3 * r.source_size for r in rows_found)


def test_toxicity_and_urls_judge_every_row(spark, odd_tables, docs):
    scores = toxicity.toxicity_scores(spark, odd_tables).collect()
    assert Counter(r.doc_id for r in scores) == Counter(d for d, *_ in docs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scores if r.doc_id is not None)
    want = Counter()
    for page in frames.read(spark, odd_tables, "pages").select("page_id", "url").collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", page.url or "")
        host, path = found.groups() if found else ("", "")
        want[page.page_id, re.sub("[A-Z]", lambda m: m[0].lower(), host), path] += 1
    assert rows(url_filter.url_verdicts(spark, odd_tables), "page_id", "host", "path") == want
