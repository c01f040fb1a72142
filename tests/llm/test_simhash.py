import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from marquee.llm import simhash

WORD = re.compile("[^ \t\n\v\f\r]+")


def vote(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(rows):
    """Compare all pairs of ``rows`` (id, fingerprint)."""
    prints = np.array([p for _, p in rows], np.uint64)
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(1, len(rows)):
        for j in np.flatnonzero(np.bitwise_count(prints[:i] ^ prints[i]) <= 2):
            root[find(i)] = find(int(j))
    members = {}
    for i, (doc, _) in enumerate(rows):
        members.setdefault(find(i), []).append(doc)
    low = {r: min((d for d in ids if d is not None), default=None) for r, ids in members.items()}
    return [low[find(i)] for i in range(len(rows))]


def check(df):
    rows = [(r.doc_id, vote(r.text)) for r in df.select("doc_id", "text").collect()]
    want = sorted(((i, p, c) for (i, p), c in zip(rows, groups(rows))), key=str)
    got = [(r.doc_id, r.print % 2**64, r.component_id) for r in simhash.near_fingerprints(df).collect()]
    assert sorted(got, key=str) == want


def test_tables_and_odd_rows(documents, odd_documents):
    for df in [*documents, odd_documents]:
        check(df)
    assert simhash.near_fingerprints(odd_documents.limit(0)).count() == 0


def test_hash_equals_the_one_of_spark(spark):
    text = "Exactly three words"
    got = spark.range(1).select(F.xxhash64(F.lit(text.lower()))).first()[0]
    assert simhash.fingerprint(text.encode()) == got % 2**64


@pytest.mark.parametrize("crowd", [256, 8])
def test_near_fingerprints_are_never_missed(spark, monkeypatch, crowd):
    """Chains, a dense cluster and far ones; with a small crowd limit most go through the search by single bits."""
    monkeypatch.setattr(simhash, "CROWD", crowd)
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(1500)} | {0, 2**64 - 1}
    for start in rng.sample(sorted(prints), 300):
        for _ in range(rng.randrange(6)):
            start ^= sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 5))})
            prints.add(start)
    center = rng.getrandbits(64)
    prints |= {center ^ sum({1 << rng.randrange(64) for _ in range(rng.randrange(1, 7))}) for _ in range(1200)}
    rows = [(p, p) for p in sorted(prints)]
    signed = [(p - 2**64 if p >= 2**63 else p,) for p in prints]
    df = spark.createDataFrame(signed, "print long")
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for r in simhash.links(df).collect():
        a, b = r.a % 2**64, r.b % 2**64
        assert (a ^ b).bit_count() <= 2
        a, b = sorted((find(a), find(b)))
        root[b] = a
    assert [find(p) for p, _ in rows] == groups(rows)
