"""Byte-pair encoding against the tokenizers library."""

import time

import numpy as np
import pytest
from tokenizers import Tokenizer

from basketry.llm import merge_queue
from basketry.llm.jobs import WORD_TOKENIZER, tokenizer_file
from tests.llm.rows import odd_documents

# Made up for the test: accents, added tokens inside words, contractions, marks, control characters.
TEXTS = [
    "Hello, WORLD's <|endoftext|>end", "<|startoftext|><|endoftext|> a<|endoftext|", "ΑΣ Σ İstanbul ẞ ǅ µ ª", "中文12 \x00 \x1c a\x85b",
    "été été naïve, CAFÉ. Ångström", "it's'll''s 's 'S I'VE", ".. z. z., ,z !?x!", "x" * 3000 + " " + "ab." * 500, "🙂👩‍👩‍👧 ok",
]


@pytest.fixture(scope="module")
def definition():
    return tokenizer_file(WORD_TOKENIZER).decode()


def test_ids_and_texts_equal_the_library(spark, small_dir, definition):
    library = Tokenizer.from_str(definition)
    made = spark.createDataFrame(list(enumerate(TEXTS, 10_000)), "doc_id long, text string")
    real = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    docs = odd_documents(spark).select("doc_id", "text").unionByName(made).unionByName(real)
    want = []
    for i, text in docs.collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((str(i), len(ids), np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
    got = merge_queue.encode_documents(docs, definition).collect()
    assert sorted((str(r.doc_id), r.n_tokens, bytes(r.ids), r.decoded) for r in got) == sorted(want)


def test_time_grows_with_the_length_of_a_word(definition):
    queue, begin = merge_queue.MergeQueue(definition), time.perf_counter()
    word = "qzxy" * 100_000
    ids = queue.encode(word)
    assert queue.decode(np.array(ids), np.array([len(ids)]))[0].as_py().replace(" ", "") == word + queue.suffix
    assert time.perf_counter() - begin < 30


def test_extra_columns_and_no_documents(spark, definition):
    docs = odd_documents(spark).withColumnRenamed("start", "ids")
    assert merge_queue.encode_documents(docs, definition).columns == ["doc_id", "n_tokens", "ids", "decoded"]
    assert merge_queue.encode_documents(docs.limit(0), definition).count() == 0


def test_other_models_are_refused(definition):
    with pytest.raises(ValueError, match="plain BPE"):
        merge_queue.MergeQueue(definition.replace('"byte_fallback":false', '"byte_fallback":true').replace('"byte_fallback": false', '"byte_fallback": true'))
