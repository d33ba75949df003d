import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tripmart.llm import lm_scoring
from tripmart.llm.lm_scoring import score_texts


def plain_scores(docs):
    """The same model with dictionaries, one text at a time."""
    tokens = {i: (t or "").lower().split() + ["</s>"] for i, t, _ in docs}
    words, pairs, follow, runs = Counter(), Counter(), defaultdict(set), defaultdict(Counter)
    for i, _, learn in docs:
        if learn:
            for a, b in zip(["</s>", *tokens[i]], tokens[i]):
                words[b] += 1
                pairs[a, b] += 1
                follow[a].add(b)
            for a, b, c in zip(["</s>", *tokens[i]], tokens[i], tokens[i][1:]):
                runs[a, b][c] += 1
    total, once, twice = sum(words.values()), *(sum(c == n for c in pairs.values()) for n in (1, 2))
    discount = once / (once + 2 * twice) if once and twice else 0.75

    def root(word):
        return (words[word] + 0.5) / (total + 0.5 * (len(words) + 1))

    def after_one(a, b):
        if not words[a]:
            return root(b)
        return max(pairs[a, b] - discount, 0) / words[a] + discount * len(follow[a]) / words[a] * root(b)

    def chance(before, a, b):
        arcs = {w: n - discount for w, n in runs[before, a].items() if n > 1} if before else {}
        if not arcs:
            return after_one(a, b)
        return arcs.get(b, 0) / pairs[before, a] + (1 - sum(arcs.values()) / pairs[before, a]) * after_one(a, b)

    return {
        i: (
            len(t), sum(w in words for w in t), total, sum(math.log10(root(w)) for w in t),
            sum(math.log10(chance(*run)) for run in zip([None, "</s>", *t], ["</s>", *t], t)),
        )
        for i, t in tokens.items()
    }, chance, [*words, "never seen"], max(runs, key=lambda pair: max(runs[pair].values(), default=0))


@pytest.mark.parametrize("block_bytes", [24_000_000, 500])
def test_scores_match_plain_model(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", block_bytes)
    rng = random.Random(1)
    vocabulary = [f"w{int(rng.expovariate(0.1))}" for _ in range(200)] + ["É", "The"]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(0, 40))), i % 5 != 1) for i in range(80)]
    docs += [(100, None, True), (101, "", False), (102, "unknown words only", False), (103, docs[3][1], True)]
    df = spark.createDataFrame(docs, "doc_id long, text string, learn boolean")
    got = {r.doc_id: r for r in score_texts(df, F.col("learn")).collect()}
    want, chance, words, frequent = plain_scores(docs)
    for i, _, learn in docs:
        assert got[i].held_out != learn
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == want[i][:3]
        assert got[i].base_score == pytest.approx(want[i][3]) and got[i].score == pytest.approx(want[i][4])
    for state in ((None, words[0]), (None, words[5]), (None, "never seen"), frequent):
        assert sum(chance(*state, w) for w in words) == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(None, "a b", 1), (1, "a b", 2), (1, "a b", 2)], "doc_id long, text string, score int")
    got = score_texts(df, F.lit(None).cast("boolean")).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in got] == [(3, 0, 0)] * 3
    assert all(r.score == r.base_score == 0 for r in got)
    assert score_texts(df.limit(0), F.lit(True)).count() == 0


def test_a_block_is_scored_in_little_memory():
    """The peak stays below ten numbers of eight bytes a token, so several blocks fit on one machine."""
    rng = np.random.default_rng(3)
    texts = [" ".join(map(str, row)) for row in rng.zipf(1.3, (1000, 300)) % 50_000]
    block = next(lm_scoring._store_block(0, list(range(1000)), texts, [True] * 1000).itertuples(index=False))
    pairs = lm_scoring._total_pairs(lm_scoring._count_block(block, "pair", 0), 0)
    follow = pairs[pairs.kind == "follow"]
    words = lm_scoring._total_words(pd.concat([lm_scoring._count_block(block, "word", 0), follow]))
    runs = lm_scoring._total_runs(lm_scoring._count_runs(block, pairs, 0))
    sent = pd.concat([pairs[pairs.kind == "pair"], words[words.kind == "word"], runs])
    tracemalloc.start()
    scores = lm_scoring._score_block(block, sent, lm_scoring.Corpus(301_000, 50_000, 0.7))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert scores.n_tokens.sum() == 301_000
    assert peak < 80 * 301_000


def test_counts_travel_in_few_bits():
    """Most runs of words occur once, so their counts need far less room than their keys."""
    counts = np.random.default_rng(4).zipf(3, 100_000)
    sent = lm_scoring._frame(list(lm_scoring._by_shard("pair", 0, 2, np.arange(100_000, dtype=np.uint64) << np.uint64(47), counts)))
    assert (lm_scoring._totals_of(sent, "pair") == counts).all()
    assert sum(map(len, sent["counts"])) < 25_000
