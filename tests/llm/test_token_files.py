import os
import random
import zlib

import numpy as np
import pytest

from eventlens.llm import token_files as tf


@pytest.fixture(scope="module")
def tokenizer():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


def test_pack_round_trip():
    rng = np.random.default_rng(0)
    for size in (0, 1, 5, 1023, 1024, 1025, 5000):
        for most in (1, 2, 50257, 2 ** 32 - 1):
            ids = rng.integers(0, most, size, endpoint=True).astype(np.uint32)
            ids[: size // 2] //= max(1, most // 1000)
            assert (tf.unpack(size, *tf.pack(ids)) == ids).all()


def test_segments_stand_one_after_the_other():
    parts = [(np.array([3, 4]), np.array([2, 1]), np.array([7, 8, 9], np.uint32)), (np.array([5]), np.array([0]), np.array([], np.uint32))]
    found = list(tf.segments(b"".join(tf.segment(*p) for p in parts)))
    assert [[x.tolist() for x in p] for p in found] == [[x.tolist() for x in p] for p in parts]


def test_pieces_equal_the_tokenizer(tokenizer):
    encoder, rng = tf.Encoder(tokenizer, most=2000), random.Random(2)
    signs = [" ", " ", "\n", "\t", "a", "B", "'", "s", "re", "ll", "1", "²", ".", "é", "\x1c", "\x85", "　", "日", "́", "<|endoftext|>"]
    texts = ["", " ", "a   b  \n\n  c"] + ["".join(rng.choice(signs) for _ in range(25)) for _ in range(4000)]
    for part in (texts[:2000], texts[2000:], texts[:10]):
        want = [x.ids for x in encoder.tokenizer.encode_batch(part, add_special_tokens=False)]
        assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(part)] == want


def test_files_round_trip(spark, tmp_path, tokenizer):
    rows = [(i, f"Text number {i}, it's {'long ' * (i % 50)}") for i in range(300)] + [(7, "again"), (1000, None), (1001, ""), (None, "no id")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, start string").repartition(3)
    tf.write_token_files(docs, f"{tmp_path}/ids", tokenizer)
    encode, at, want = tf.Encoder(tokenizer).tokenizer.encode, 0, []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, tf.END_ID], "<u4")
        want.append((doc_id, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    got = sorted(map(tuple, tf.read_token_files(spark, f"{tmp_path}/ids").collect()), key=lambda r: r[1])
    assert got == want


def test_no_documents(spark, tmp_path, tokenizer):
    tf.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/ids", tokenizer)
    assert tf.read_token_files(spark, f"{tmp_path}/ids").count() == 0
