import random

import pytest

from tripmart.llm import decontaminate
from tripmart.llm.decontaminate import PassageIndex, find_passages, remove_passages, words_of


def brute_force(items, words, window):
    hit, names = set(), set()
    for name, item in items:
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j : j + size] == item[i : i + size]:
                    hit |= set(range(j, j + size))
                    names.add(name)
    return hit, names


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_brute_force(seed):
    rng = random.Random(seed)
    alphabet = [b"a", b"b", b"c", b"d"][: rng.randint(1, 4)]
    text = lambda n: [rng.choice(alphabet) for _ in range(n)]
    items = [(str(i), text(rng.randint(0, 12))) for i in range(rng.randint(0, 6))]
    items += items[:1]
    words = text(rng.randint(0, 60)) + [b"z"] + text(9)
    spans, names = PassageIndex(items, 4).search(words)
    hit, wanted = brute_force(items, words, 4)
    assert {i for a, b in spans for i in range(a, b + 1)} == hit
    assert names == wanted


@pytest.mark.parametrize("block_words", [200_000, 8])
def test_documents_with_odd_rows(spark, monkeypatch, block_words):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(decontaminate, "PIECE_WORDS", 3)
    bench = spark.createDataFrame(
        [(1, "One two THREE, four five six seven."), (2, "short item"), (2, "short item"), (3, None), (4, "?!"), (None, "no name here ok")],
        "item_id long, text string",
    )
    rows = [
        (1, "x one two three four -- five y", 5), (1, "x one two three four -- five y", 5), (2, "a Short\nitem é", 6),
        (None, "no name here ok", None), (3, None, 1), (4, "", 2), (5, "clean text of two three four", 3),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = sorted(
        (r.doc_id or 0, r.n_words, [tuple(s) for s in r.hit_spans], r.hit_items) for r in find_passages(docs, bench, 4).collect()
    )
    assert got == [
        (0, 4, [(0, 3)], []), (1, 7, [(1, 5)], ["1"]), (1, 7, [(1, 5)], ["1"]), (2, 4, [(1, 2)], ["2"]), (3, 0, [], []),
        (4, 0, [], []), (5, 6, [], []),
    ]
    kept = remove_passages(docs, bench, 4, max_coverage=0.75)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == sorted([
        (1, "x  y"), (1, "x  y"), (2, "a  é"), (3, None), (4, ""), (5, "clean text of two three four"),
    ], key=lambda r: r[0])
    assert find_passages(docs, bench.limit(0)).filter("size(hit_spans) > 0").count() == 0


def test_words_keep_digits_and_letters_of_all_scripts():
    assert words_of("It's 3É_x\x7fÉ") == ["it".encode(), b"s", "3É".encode(), b"x", "É".encode()]


def test_copies_of_an_item_spread_over_blocks(spark):
    text = " ".join(f"w{i}" for i in range(5000))
    items = spark.createDataFrame([(f"copy {i}", text) for i in range(200)], "item_id string, text string")
    sizes = [sum(len(words) for _, words in block) for block in decontaminate._item_blocks(items, 10)]
    assert sum(sizes) == 200 * 5000 and max(sizes) <= decontaminate.BLOCK_WORDS
