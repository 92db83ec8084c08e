"""Byte-level BPE against the tiktoken library, on small made-up texts."""

import base64
import os
import random

import pytest

from cohortlens.llm import byte_pairs

TEXTS = [None, "", " ", "  \n\t ", "don't  stop\r\n\r\nnow 12345", "Äpfel für 3 €", "日本語のテキスト", "👩‍👩‍👧 ok", "x" * 5000,
         "<|endoftext|> is text", "a\x00b", "the the the", "the the the", "word " * 20_000]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(rank_file):
    tiktoken = pytest.importorskip("tiktoken")
    with open(rank_file, encoding="ascii") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(str.split, file)}
    return tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_texts_encode_and_decode(spark, rank_file, reference):
    rows = [(i, text, "kept", [1]) for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, decoded string, token_ids array<int>").repartition(3)
    out = byte_pairs.decode_bytes(byte_pairs.encode_bytes(docs, rank_file), rank_file)
    assert sorted(out.columns) == ["decoded", "doc_id", "text", "token_ids"]
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert got[i].token_ids == reference.encode_ordinary(text or "")
        assert bytes(got[i].decoded) == (text or "").encode()


def test_random_words_merge_in_the_same_order(rank_file, reference):
    with open(rank_file, encoding="ascii") as file:
        pairs = byte_pairs.BytePairs.parse(file.read())
    assert pairs.in_order()
    draw = random.Random(5)
    words = ["".join(draw.choices("abeintsé", k=draw.randint(1, 40))) for _ in range(3000)]
    words += ["ab" * 300, "".join(draw.choices("etaoin", k=3000))]
    assert pairs.encode(words).to_pylist() == [reference.encode_ordinary(word) for word in words]


def test_ranks_out_of_order_are_refused(spark, tmp_path):
    tokens = [bytes([b]) for b in range(256)] + [b"abc", b"ab"]  # abc ranks before the part it is made of
    file = tmp_path / "ranks"
    file.write_text("".join(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens)))
    with pytest.raises(ValueError):
        byte_pairs.encode_bytes(spark.createDataFrame([("abc",)], "text string"), str(file))


def test_empty_table(spark, rank_file):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert byte_pairs.decode_bytes(byte_pairs.encode_bytes(none, rank_file), rank_file).collect() == []
