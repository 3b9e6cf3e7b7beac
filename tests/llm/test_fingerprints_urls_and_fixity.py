"""Fingerprints against exact similarity, url verdicts by hand, and planted damage in an archive."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from faultscope.llm import fingerprints, fixity, url_filter


def test_fingerprints_estimate_generalised_jaccard_similarity(spark):
    rng = random.Random(1)
    pairs = []
    for i in range(300):
        word = lambda: f"{i}-{rng.randrange(40)}"
        a = [word() for _ in range(60)]
        pairs.append((i, " ".join(a), " ".join(a[: rng.randint(0, 60)] + [word() for _ in range(30)])))
    texts = spark.createDataFrame(pairs, "id long, a string, b string")
    found = fingerprints.fingerprints(texts, ["id"], ("a", "b")).select("id", fingerprints.likeness(F.col("a"), F.col("b")).alias("near"))
    off = []
    exact = {i: (Counter(a.split()), Counter(b.split())) for i, a, b in pairs}
    for r in found.collect():
        a, b = exact[r.id]
        off.append(r.near - sum((a & b).values()) / sum((a | b).values()))
    assert abs(sum(off) / len(off)) < 0.02
    assert (sum(x * x for x in off) / len(off)) ** 0.5 < 0.11


def test_edited_texts_follow_the_order_of_ids(spark):
    rows = [(5, "é" * 10), (9, "one two three four"), (2, ""), (7, None), (1, "one two three four"), (-3, "x")]
    docs = spark.createDataFrame([(*r, "key") for r in rows], "doc_id long, text string, id string")
    found = {r.doc_id: r for r in fingerprints.compare_edited(docs).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1], strict=True):
        text, third = text or "", len(text or "") // 3
        edited = text[: len(text) - third] + (following or "")[:third]
        assert found[doc_id].n_chars == len(text)
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[9].fingerprint == found[1].fingerprint != found[5].fingerprint
    assert (found[2].fingerprint, found[7].fingerprint) == ("", "")
    repeated = docs.union(docs).union(spark.createDataFrame([(None, "x", "")], docs.schema))
    assert fingerprints.compare_edited(repeated).count() == 13
    assert fingerprints.compare_edited(docs.limit(0)).count() == 0


def test_more_text_is_dealt_to_more_tasks(spark, monkeypatch):
    rows = [(i, f"word{i} and some more words {i % 7}") for i in range(60)] + [(3, "word3 and some more words 3"), (None, None), (None, "no id"), (61, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counted, work = [], fingerprints.fingerprints

    def noted(texts, *args):
        counted.append(texts.rdd.getNumPartitions())
        return work(texts, *args)

    monkeypatch.setattr(fingerprints, "fingerprints", noted)
    found = []
    for chars in (fingerprints.TASK_CHARS, 100):
        monkeypatch.setattr(fingerprints, "TASK_CHARS", chars)
        found.append(sorted(map(str, fingerprints.compare_edited(docs).collect())))
    assert found[0] == found[1] and len(found[0]) == len(rows)
    assert counted[0] == 1 and counted[1] == sum(len(text or "") for text in dict(rows).values()) // 100 + 1


def test_urls_are_judged_by_rule_and_by_links(spark):
    link = lambda *hosts: "".join(f'<a class="x" href="https://{h}/p">x</a>' for h in hosts)
    pages = [
        (1, "HTTP://Shop.COM/a?b=/c", link("good.org")), (2, "https://www.example.com/en/x", None),
        (3, "https://m.example.com/en/", ""), (4, "http://bad.net/fr/1#x", ""), (5, "http://bad.net/de", ""),
        (6, "https://friend.org/a", link("bad.net")), (7, "https://good.org/", ""), (8, None, None), (9, "no host", ""),
        (10, "https://example.com", ""), (11, "https://notcom/", ""),
    ]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[1] == ("shop.com", "/a", "com/", "allow")
    assert found[2][2:] == ("www.example.com/en/", "allow")
    assert found[3][2:] == ("example.com/en/", "block")
    assert found[4] == ("bad.net", "/fr/1", "net/fr/", "block")
    assert found[5][2:] == (None, "block")  # half of the host's pages are blocked
    assert found[6][2:] == (None, "block")  # it links to a blocked host
    assert found[7][2:] == (None, "allow")
    assert found[8] == found[9] == ("", "", None, "allow")
    assert found[10][:3] == ("example.com", "", None)
    assert found[11][2] is None


def test_a_long_chain_of_links_leads_to_a_blocked_host(spark):
    link = lambda i: f'<a href="//h{i + 1}.org/">x</a>'
    pages = [(i, f"http://h{i}.org/", link(i)) for i in range(15)] + [(15, "http://h15.org/de/", '<a href="//bad.net/">x</a>'), (16, "http://bad.net/fr/", "")]
    found = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    # Distrust fades with every link, but after 16 of them it still exceeds a host's share of the pages.
    assert 0.85**16 > 1 / 17
    assert {r.page_id: r.verdict for r in found} == dict.fromkeys(range(17), "block")


def test_link_scores_equal_a_matrix_computation(spark):
    rng = np.random.default_rng(7)
    links = np.where(rng.random((25, 25)) < 0.15, rng.integers(1, 5, (25, 25)), 0)
    np.fill_diagonal(links, 0)
    edges = [(f"h{a}", f"h{b}", int(links[a, b])) for a, b in zip(*np.nonzero(links), strict=True)]
    seeds = {"trust": rng.random(25) / 25, "distrust": rng.random(25) / 25}
    rows = [(kind, f"h{i}", float(v)) for kind, values in seeds.items() for i, v in enumerate(values)]
    got = url_filter.spread(spark.createDataFrame(edges, "a string, b string, n long"), spark.createDataFrame(rows, "kind string, host string, score double"))
    want = {}
    for kind, matrix in (("trust", links), ("distrust", links.T)):
        share = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        want[kind] = np.linalg.solve(np.eye(25) - url_filter.DAMPING * share.T, (1 - url_filter.DAMPING) * seeds[kind])
    for r in got.collect():
        i = int(r.host[1:])
        assert abs(r.trust - want["trust"][i]) < url_filter.TOLERANCE and abs(r.distrust - want["distrust"][i]) < url_filter.TOLERANCE


def test_a_record_cut_from_a_file_is_one_fault(spark):
    def archive(records):
        offsets = np.cumsum([0, *map(len, records)]).tolist()
        return spark.createDataFrame([("f", o, r) for o, r in zip(offsets, records)], "file string, offset long, record binary"), offsets

    records = [b"record %d " % (i % 40) * 300 for i in range(50)]
    original, offsets = archive(records)
    damage = lambda changed: sorted(map(tuple, fixity.locate_damage(original, archive(changed)[0]).collect()))
    assert damage(records[:7] + records[8:]) == [("f", offsets[7], "missing")]
    assert damage(records[:45] + [b"new"] + records[45:]) == [("f", offsets[45], "added")]
    assert damage(records[:20] + [records[21], records[20]] + records[22:]) == [("f", offsets[21], "moved")]
    assert damage(records[:7] + records[8:30] + [b"x"] + records[31:]) == [
        ("f", offsets[7], "missing"), *sorted([("f", offsets[30], "missing"), ("f", offsets[30] - len(records[7]), "added")], key=lambda r: r[1])]


def test_planted_damage_is_located(spark):
    rows = [(f"f{i % 3}", i * 5000, f"record {i}".encode()) for i in range(400)] + [(None, None, None), ("f0", 0, b"record 0")]
    schema = "file string, offset long, record binary"
    original = spark.createDataFrame(rows, schema)
    changed = [(f, o, b"x" if o == 25000 else r) for f, o, r in rows if o != 50000] + [("new", 0, b"n")]
    found = fixity.locate_damage(original, spark.createDataFrame(changed, schema)).collect()
    assert sorted(map(tuple, found)) == [("f1", 50000, "missing"), ("f2", 25000, "changed"), ("new", 0, "added")]
    # A repeated record that is lost changes its place.
    assert [tuple(r) for r in fixity.locate_damage(original, original.distinct()).collect()] == [("f0", 0, "changed")]
    assert fixity.locate_damage(original, original.repartition(7)).count() == 0
    assert fixity.locate_damage(original.limit(0), original.limit(0)).count() == 0
