import random

import numpy as np
import xxhash

from tripmart.llm import simhash
from tripmart.llm.links import components
from tripmart.llm.simhash import drop_near_duplicates, fingerprint, fingerprint_links, near_duplicate_groups


def plain_fingerprint(text, size):
    words = "".join(c.lower() if c < "\x7f" else c for c in text or "").replace("\x1c", "\x1c").split(" ")
    words = [w for part in words for w in part.replace("\t", "\n").split("\n") if w]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(values, distance):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if ((values[i] ^ values[j]) & (1 << 64) - 1).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


def test_fingerprint_matches_plain_version():
    for text in [None, "", "One", "one two", "A b\tc\nD é É ß", "x " * 50, "the cat sat on the mat " * 9, "a\x1cb c d"]:
        assert fingerprint(text, 3) % 2**64 == plain_fingerprint(text, 3)


def test_links_connect_what_is_close(spark, monkeypatch):
    rng = random.Random(5)
    values = []
    for _ in range(60):  # chains of near fingerprints
        value = rng.getrandbits(64)
        for _ in range(rng.randint(1, 12)):
            values.append(value)
            for _ in range(rng.randint(1, 3)):
                value ^= 1 << rng.randrange(64)
    values = sorted(set(np.array(values, np.uint64).view(np.int64).tolist()))
    want = brute_groups(values, 2)
    items = spark.createDataFrame([(v,) for v in values], "bits long")
    at = {v: i for i, v in enumerate(values)}
    for share in (8192, 3):
        monkeypatch.setattr(simhash, "CELL_SHARE", share)
        links = fingerprint_links(items, 2).collect()
        a, b = (np.array([at[r[k]] for r in links]) for k in (0, 1))
        assert components(len(values), [(a, b)]).tolist() == want


def test_groups_with_odd_rows(spark):
    long = "word%d " * 300 % tuple(range(300))
    rows = [(5, long, 1), (3, long + "more", 1), (9, "alone here now", 1), (7, None, 1), (8, "", 1), (8, "", 1), (None, long, 1), (9, "alone here now", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    got = sorted(((r.doc_id or 0), r.component_id, r.fingerprint) for r in near_duplicate_groups(docs).collect())
    assert [g[:2] for g in got] == [(0, 3), (3, 3), (5, 3), (7, 7), (8, 7), (8, 7), (9, 9), (9, 9)]
    assert got[3][2] == "0" * 16
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 3, 7, 9]
    assert near_duplicate_groups(docs.limit(0)).count() == 0
