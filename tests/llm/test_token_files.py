import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripmart.llm import token_files
from tripmart.llm.range_coder import decode_blocks, encode_blocks
from tripmart.llm.token_files import read_token_files, write_token_files
from tripmart.llm.tokens import TextEncoder


@pytest.mark.parametrize("shape", [(1, 1), (2, 900), (40, 300)])
@pytest.mark.parametrize("most", [1, 3, 1000, 1 << 18])
def test_blocks_round_trip_and_stand_alone(shape, most):
    rng = np.random.default_rng(most)
    ids = rng.integers(0, most, shape)
    ids[:, shape[1] // 2 :] = ids[:, : shape[1] - shape[1] // 2]  # repeats to predict
    coded = encode_blocks(ids)
    assert (decode_blocks(coded, shape[1]) == ids).all()
    assert (decode_blocks(coded[-1:], shape[1]) == ids[-1:]).all()


def test_repeated_ids_take_little_room():
    ids = np.tile(np.arange(64) * 700, (4, 64))
    assert sum(map(len, encode_blocks(ids))) < ids.size // 2


def test_frequent_ids_far_apart_are_told_from_their_neighbours():
    ids = np.random.default_rng(1).choice(1024 + 64 * np.arange(16), (4, 4096))
    coded = encode_blocks(ids)
    assert (decode_blocks(coded, 4096) == ids).all()
    assert sum(map(len, coded)) * 8 < 9 * ids.size


def test_pieces_encoded_together_have_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder, whole = TextEncoder(path), Tokenizer.from_file(path)
    calls = []
    encode, encoder._whole = encoder._whole, lambda texts: calls.append(len(texts)) or encode(texts)
    texts = [" ".join(f"n{i}-{j}\u00e9." for j in range(60)) + "\n" * (i % 3) for i in range(20)] + ["a\tb-1  c-2 \u00a0 d-3 \u0120x-4", " e-5 "]
    got = encoder.encode(texts)
    assert [list(ids) for ids in got] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
    assert sum(calls) < 100


def test_files_give_back_all_documents_in_order(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "TASK_BYTES", 400)
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 150)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "One  text\n!", "tie", "tie", "long text here! " * 60, "some <|endoftext|> text", "é 日本 \U0001f600"]
    rows = [(None if i == 9 else i // 2 * 2, texts[i % 8], i) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int")
    write_token_files(df, f"{scratch}/ids", path)
    got = read_token_files(spark, f"{scratch}/ids").orderBy("start").collect()
    whole = Tokenizer.from_file(path)
    key = lambda d, ids: (-1 if d is None else d, ids)
    want = sorted(key(d, whole.encode(t or "", add_special_tokens=False).ids + [0]) for d, t, _ in rows)
    assert sorted(key(r.doc_id, list(r.ids)) for r in got) == want
    assert [key(r.doc_id, 0) for r in got] == sorted(key(r.doc_id, 0) for r in got)
    start = 0
    for r in got:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4")))
        start += r.n_tokens


def test_damage_is_found_and_empty_tables_are_fine(spark, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    df = spark.createDataFrame([(1, "some words to store")], "doc_id long, text string")
    write_token_files(df, f"{scratch}/good", path)
    bad = spark.read.parquet(f"{scratch}/good").withColumn("checksums", F.transform("checksums", lambda c: c + 1))
    bad.write.parquet(f"{scratch}/bad")
    with pytest.raises(Exception, match="damaged"):
        read_token_files(spark, f"{scratch}/bad").collect()
    write_token_files(df.limit(0), f"{scratch}/none", path)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
