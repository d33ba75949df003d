import hashlib

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tripmart.llm.fill_middle import UNIT, UnitList, fill_in_middle, original_text

# Made-up texts with odd white space, marks and wide characters.
TEXTS = [
    None, "", " ", "\n\t ", "one", " lead", "trail  ", "two  words\n", "a <P> b", "half <P< S> marks <",
    "é 日本 \U0001f600 x　y\x1cz", "tie tie", "tie tie", "many words here " * 20_000,
]


@given(st.lists(st.integers(1, 9), max_size=700), st.data())
def test_lanes_lead_to_every_rank(lengths, data):
    rank = data.draw(st.integers(0, len(lengths)))
    assert UnitList(np.array(lengths, np.int64)).points_before(rank) == sum(lengths[:rank])


def _expected(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    units = UNIT.findall(text)
    n = len(units)
    if not text or h3 % 100 >= 50 or any(m in text for m in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    low, high = sorted((h1 % (n + 1), h2 % (n + 1)))
    a, b, c = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h4 % 100 < 80:
        return n, "spm", len(a), len(b), f"<S>{c}<P>{a}<M>{b}"
    return n, "psm", len(a), len(b), f"<P>{a}<S>{c}<M>{b}"


def test_texts_are_cut_by_rank_and_come_back(spark):
    rows = [(None if i == 5 else i, TEXTS[i % len(TEXTS)], "x") for i in range(len(TEXTS) * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    done = fill_in_middle(docs)
    assert done.columns == ["doc_id", "text", "form", "fim"]
    got = done.select("*", original_text(F.col("fim.output"), F.col("fim.form")).alias("back")).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r.fim) == _expected(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.fim.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
