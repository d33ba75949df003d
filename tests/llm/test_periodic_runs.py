import hashlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart.llm import periodic_runs
from tripmart.llm.periodic_runs import collapse_runs, find_runs, run_report


def _plain_runs(words, least):
    """Every run by trying each period at each place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, 2 * period):
                found.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    return sorted((s, e, p) for (s, e), p in found.items())


piece = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 9))
text = st.lists(piece, min_size=1, max_size=5).map(lambda parts: [w for p, times in parts for w in p * times])


@settings(max_examples=400, deadline=None)
@given(st.lists(text, min_size=1, max_size=5), st.sampled_from([2, 5, 12]))
def test_runs_are_those_of_trying_every_period(texts, least):
    texts.append(texts[0])
    want, begin = [], 0
    for words in texts:
        want += [(s + begin, e + begin, p) for s, e, p in _plain_runs(words, least)]
        begin += len(words)
    got = find_runs(np.array(sum(texts, [])), np.cumsum([len(t) for t in texts]), least)
    assert [tuple(r) for r in got.tolist()] == sorted(want, key=lambda r: (r[0], r[2]))


def test_one_word_thousands_of_times_and_a_long_text():
    rng = np.random.default_rng(1)
    words = np.concatenate([np.zeros(30_000, int), rng.integers(1, 50, 40_000), np.tile(rng.integers(1, 50, 7_001), 3)])
    got = find_runs(words, np.array([len(words)]))
    assert [0, 30_000, 1] in got.tolist()
    assert any(e == len(words) and p == 7_001 for _, e, p in got.tolist())


@pytest.mark.parametrize("batch_words", [1, 50, 400_000])
def test_texts_keep_one_period(spark, monkeypatch, batch_words):
    monkeypatch.setattr(periodic_runs, "BATCH_WORDS", batch_words)
    line = "so it goes on and on again "
    texts = [None, "", " \n", "no run here", "start " + line * 4 + "end", "é" + " \tla" * 13, "a\x1cb " * 12, line * 4, line * 4]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r.periodic for r in collapse_runs(docs).collect()}
    assert [got[i].collapsed for i in range(9)] == [
        "", "", "", "no run here", f"start {line}end", "é la", "a\x1cb", line.strip(), line.strip()
    ]
    assert [tuple(r) for r in got[4].runs] == [(1, 28, 7)]
    assert [tuple(r) for r in got[5].runs] == [(1, 13, 1)]
    assert collapse_runs(docs.limit(0)).count() == 0


def test_report_names_the_longest_run(spark):
    texts = ["a b " * 8 + "x " + "c " * 16, "no run", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in run_report(collapse_runs(docs)).collect()}
    assert tuple(rows[0])[1:6] == (2, 0, 16, 2, 8000)
    assert rows[0].runs_sha256 == hashlib.sha256(b"0,16,2\n17,16,1\n").hexdigest()
    assert rows[0].collapsed_sha256 == hashlib.sha256(b"a b x c").hexdigest()
    assert tuple(rows[1])[1:6] == tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[2].runs_sha256 == rows[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
