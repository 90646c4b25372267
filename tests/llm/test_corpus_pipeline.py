"""Every step from raw documents to training ids, on odd rows, none, and a whole folder."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from basketry.llm import jobs
from basketry.session import run_dir
from tests.llm.rows import ODD_TEXTS, odd_documents

STEPS = dict(corpus_pipeline.STAGES)
# Names that the steps use for columns of their own.
CLASHING = ["_row", "_s", "_h", "_key", "_copy", "kept", "size", "fingerprint", "component_id", "score", "value", "label", "ids", "n_tokens"]


@pytest.fixture(scope="module")
def odd(spark):
    docs = odd_documents(spark).withColumn("n_chars", F.length("text").cast("long"))
    return docs.select("*", *[F.lit("theirs").alias(c) for c in CLASHING]).cache()


@pytest.mark.parametrize("name", STEPS)
def test_steps_take_odd_and_no_rows(spark, small_dir, odd, name):
    last = name == list(STEPS)[-1]
    for docs in (odd, odd.limit(0)):
        out = STEPS[name](spark, docs, small_dir)
        rows = out.collect()
        assert {r.doc_id for r in rows} <= {r.doc_id for r in docs.select("doc_id").collect()}
        if not last:
            assert out.columns == docs.columns
            assert all(r[c] == "theirs" for r in rows for c in CLASHING)


def test_steps_keep_what_they_should(spark, small_dir, odd):
    redacted = STEPS["secret scans"](spark, odd, small_dir)
    assert redacted.count() == odd.count()
    alone = STEPS["SimHash near-dedup"](spark, odd, small_dir).groupBy("doc_id").count().collect()
    assert all(r["count"] == 1 for r in alone)  # a repeated row stays once
    assert {r.doc_id for r in alone} >= {ODD_TEXTS.index("one"), ODD_TEXTS.index("x" * 20_000)}


def test_whole_folder(spark, small_dir):
    """A clean text comes through, its copy and a text of symbols don't, and a second run agrees."""
    folder = run_dir(spark, "pipeline_test")
    for table in ("secret_findings", "secret_reviews"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{folder}/{table}.parquet")
    # Made up for the test: common words in an order of their own for each document.
    words = "the of and to in is that it was for on with as his they at be this have from house garden river market school bridge letter window morning people water story".split()
    sentence = lambda draw: " ".join(draw.choices(words, k=12)).capitalize() + "."
    prose = lambda i: "\n".join(sentence(draw) for draw in [random.Random(i)] for _ in range(10))
    rows = [(i, prose(i), "a") for i in range(12)] + [(50, prose(3), "a"), (51, "### $$$ " * 100, "a"), (52, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{folder}/documents.parquet")
    first, second = (corpus_pipeline.run(spark, folder).collect() for _ in range(2))
    assert sorted(map(str, first)) == sorted(map(str, second))
    assert {r.doc_id for r in first} == set(range(12))


COLUMNS = {
    "compressed_token_files": "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint",
    "personal_data_spans": "doc_id bigint, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string",
    "near_duplicate_documents": "doc_id bigint, fingerprint string, component_id bigint",
    "mixed_sources": "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    "document_quality": "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean",
    "document_toxicity": "doc_id bigint, held_out boolean, score double, predicted int",
    "near_duplicate_vectors": "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    "merged_tokens": "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
}


@pytest.mark.parametrize("name", COLUMNS)
def test_jobs_return_a_row_for_each_input(spark, small_dir, name):
    out = getattr(jobs, name)(spark, small_dir)
    types = dict(out.dtypes)
    want = dict(c.split() for c in COLUMNS[name].split(", "))
    assert {c: types.get(c) for c in want} == want
    table = "embeddings" if name == "near_duplicate_vectors" else "documents"
    key = out.columns[0]
    got = out.select(key).collect()
    assert len(got) == len(set(got)) == spark.read.parquet(f"{small_dir}/{table}.parquet").count()
