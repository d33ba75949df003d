import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripmart.llm.packing import OpenSequences, pack_documents
from tripmart.llm.tokens import TextEncoder

# Made-up texts with irregular white space, marks, controls and special-token strings.
TEXTS = [
    None, "", " ", "a", "  two  spaces ", "line\n\nbreaks \n and\ttabs", "It's we'll ABC 123,456 !!",
    "café é x ́y", "a\x1cb \x1c c d 　e", "<|endoftext|> word <|endoftext|>",
    "日本語 text \U0001f600 ok", "word " * 9000, "tie tie tie", "tie tie tie",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_encode_like_whole_texts(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    for text, ids in zip(TEXTS, TextEncoder(path).encode(TEXTS)):
        assert ids.tolist() == whole.encode(text or "", add_special_tokens=False).ids


def test_packed_sequences_hold_all_pieces_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS * 3)], "doc_id long, text string, length int")
    rows = pack_documents(docs, path).collect()
    whole = Tokenizer.from_file(path)
    held = defaultdict(list)
    for r in rows:
        ids = whole.encode(TEXTS[r.doc_id % len(TEXTS)] or "", add_special_tokens=False).ids + [1]
        part = ids[r.start : r.start + r.length]
        assert r.start == r.piece * 4096 and len(part) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4"))
        held[r.sequence_id].append((r.offset, r.length))
    assert {r.doc_id for r in rows} == set(range(len(TEXTS) * 3))
    for spans in held.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 4096
    total = sum(r.length for r in rows)
    assert len(held) <= -(-total // 4096) + 1
    assert pack_documents(docs.limit(0), path).count() == 0


def test_tightest_open_sequence_is_chosen_and_fullest_closes():
    s = OpenSequences(10, limit=2)
    assert [s.place(n) for n in (6, 7, 3, 8, 4)] == [(0, 0), (1, 0), (1, 7), (2, 0), (0, 6)]
    s = OpenSequences(10, limit=1)
    assert [s.place(n) for n in (6, 7, 3)] == [(0, 0), (1, 0), (0, 6)]
