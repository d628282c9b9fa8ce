"""The pipeline keeps clean documents once or twice and drops the rest."""

import corpus_pipeline
from jobsift.llm import decontaminate
from tests.conftest import tables


def test_stages_keep_columns_and_take_effect(spark):
    d = tables("sf0.01")
    docs = spark.read.parquet(f"{d}/documents.parquet")
    ids = [{r.doc_id for r in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, d)
        assert kept.columns == docs.columns
        docs = kept
        ids.append({r.doc_id for r in docs.collect()})
    assert all(after < before for before, after in zip(ids[:3], ids[1:4]))
    assert ids[4] <= ids[3]
    bench = spark.read.parquet(f"{d}/benchmark.parquet")
    assert decontaminate.find_leaks(docs, bench).isEmpty()


def test_run_gives_tokens_without_gaps(spark):
    rows = sorted(corpus_pipeline.run(spark, tables("odd")).collect(), key=lambda r: r.start)
    end = 0
    for r in rows:
        assert r.start == end and r.n_tokens > 0
        end += r.n_tokens
    assert rows
