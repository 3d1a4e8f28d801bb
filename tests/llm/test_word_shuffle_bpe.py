"""Encoding each distinct word once gives what the tiktoken library gives for whole texts."""

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from folioflow.llm import word_shuffle_bpe as bpe


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("whole", pat_str=bpe.SPLIT, mergeable_ranks=bpe.load_ranks(bpe.rank_file()), special_tokens={})


def test_documents_encode_as_the_library_does_and_decode(spark, library):
    texts = ["It's a test.  We'll see,\n\n\tok?  ", "<|endoftext|>", "", None, "naïve Œuvre 12345 ½ ٣٤", "日本語のテキスト 🙂🙂", "a" * 5000, "x y  z\u0085", "word " * 3000,
             " " * 3000 + "x", "'S 's 'll''re"]
    rows = [(i, t, "kept") for i, t in enumerate(texts)] + [(0, texts[0], None), (None, "no id", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string").repartition(3)
    for size in (50, bpe.BLOCK):
        got = sorted((str(r.id), r.n_tokens, np.frombuffer(r.tokens, "<u4").tolist(), bytes(r.decoded)) for r in bpe.decode_documents(bpe.encode_documents(docs, block_size=size)).collect())
        want = sorted((str(i), len(ids := library.encode_ordinary(t or "")), ids, (t or "").encode()) for i, t, _ in rows)
        assert got == want


def test_places_of_a_large_block_fill_several_rows(spark, library):
    texts = ["a bc " * (bpe.PART // 2 + n) for n in range(3)] + ["", "d e"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(1)
    blocks = docs.mapInArrow(bpe._split_into_blocks(bpe.BLOCK), bpe.from_arrow_schema(bpe.BLOCKS)).select("block", "ids", "words").collect()
    assert len({r.block for r in blocks}) == 1 and [len(r.ids) for r in blocks] == [1, 1, 1, 2] and [bool(r.words) for r in blocks] == [False] * 3 + [True]
    got = {r.id: np.frombuffer(r.tokens, "<u4").tolist() for r in bpe.encode_documents(docs, "id").collect()}
    assert got == {i: library.encode_ordinary(t) for i, t in enumerate(texts)}


def test_decoded_texts_are_handed_on_before_all_are_done():
    table = bpe.pa.RecordBatch.from_pydict({"id": range(2500), "tokens": [b"" if n % 2 else b"\0\0\0\0" for n in range(2500)]})
    found = list(bpe._decode(None, ["id", "tokens"])(iter([table])))
    first = next(t for t, n in bpe.load_ranks(bpe.rank_file()).items() if n == 0)
    assert [t.num_rows for t in found] == [1000, 1000, 500]
    assert [x for t in found for x in t["decoded"].to_pylist()] == [b"" if n % 2 else first for n in range(2500)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode_documents(bpe.encode_documents(docs)).count() == 0


def test_unknown_ids_are_errors_and_null_ids_give_no_bytes(spark):
    tokens = spark.createDataFrame([(1, None), (2, bytearray(b""))], "id long, tokens binary")
    assert [bytes(r.decoded) for r in bpe.decode_documents(tokens).collect()] == [b"", b""]
    with pytest.raises(Exception, match="out of bounds"):
        bpe.decode_documents(spark.createDataFrame([(1, bytearray(b"\xff\xff\xff\x0f"))], "id long, tokens binary")).collect()


@settings(max_examples=300, deadline=None)
@given(st.text(max_size=60))
def test_words_are_encoded_alike_alone_and_in_their_text(library, text):
    encode = bpe._word_encoder(bpe.rank_file())
    assert [i for word in bpe.regex.findall(bpe.SPLIT, text) for i in encode(word)] == library.encode_ordinary(text)
