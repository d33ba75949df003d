import random

import numpy as np
import pytest

from tripmart.llm import byte_repeats
from tripmart.llm.byte_repeats import merged_intervals, remove_repeated_bytes

LENGTH = 24


def brute_force(docs):
    seen, out = {}, {}
    for doc, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - LENGTH + 1):
            if seen.setdefault(data[i : i + LENGTH], (doc, i)) != (doc, i):
                gone[i : i + LENGTH] = True
        out[doc] = (bytes(np.frombuffer(data, np.uint8)[~gone]), len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()))
    return out


def made_up_texts(seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdeé ") for _ in range(rng.randint(5, 60)))
    pool = [word() for _ in range(25)]
    texts = ["".join(rng.choice(pool) if rng.random() < 0.5 else word() for _ in range(rng.randint(0, 9))) for _ in range(60)]
    texts += [texts[3], texts[4] + "x" * 200, "ab" * 150, "ab" * 90 + "é", None, "", "x" * 23, "x" * 24]
    # The same line in many different surroundings.
    texts += [word() + "one passage of twenty-one" + word() for _ in range(40)]
    return [(int(i), t) for i, t in zip(rng.sample(range(-50, 500), len(texts)), texts)]


@pytest.mark.parametrize("seed, hot", [(1, 20_000), (2, 1), (3, 5)])
def test_removed_bytes_match_brute_force(spark, monkeypatch, seed, hot):
    monkeypatch.setattr(byte_repeats, "HOT_SNIPPETS", hot)
    monkeypatch.setattr(byte_repeats, "SHARD_SNIPPETS", 20)
    monkeypatch.setattr(byte_repeats, "TASK_BYTES", 3_000)
    monkeypatch.setattr(byte_repeats, "BUCKET_BYTES", 3_000)
    monkeypatch.setattr(byte_repeats, "PART", 100)
    monkeypatch.setattr(byte_repeats, "SHARD_ANCHORS", 200)
    docs = made_up_texts(seed)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {r[0]: (bytes(r[1]), *r[2:]) for r in remove_repeated_bytes(df, LENGTH).collect()}
    want = brute_force(docs)
    assert {d: v for d, v in got.items() if v != want[d]} == {}
    assert len(got) == len(docs)


def test_merged_transforms_group_equal_strings():
    rng = random.Random(4)
    shards = [["".join(rng.choice("ab") for _ in range(rng.randint(1, 30))).encode() for _ in range(9)] for _ in range(3)]
    groups = {}
    for shard, found in zip(shards, merged_intervals(shards, 5)):
        at = 0
        for text in shard:
            for i in range(len(text) - 4):
                groups.setdefault(text[i : i + 5], set()).add(int(found[at + i]))
            at += len(text) + 1
    assert all(len(g) == 1 for g in groups.values())
    assert len(set.union(*groups.values())) == len(groups)


def test_repeated_rows_are_one_document(spark):
    text = "a passage that is long enough to be found again"
    df = spark.createDataFrame([(2, text, 1), (2, text, 1), (None, text, 2), (2, text + "!", 3)], "doc_id long, text string, digest int")
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in remove_repeated_bytes(df, LENGTH).collect())
    assert got == [(0, 47, 0), (2, 47, 47), (2, 47, 47), (2, 48, 47)]
    assert remove_repeated_bytes(df.limit(0), LENGTH).count() == 0
