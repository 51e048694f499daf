"""Every stage of the corpus pipeline bears odd rows and does its work."""

from __future__ import annotations

import corpus_pipeline
from starloom.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_on_odd_rows_and_an_empty_table(spark, data_root, odd_rows, tokenizer_dir):
    tables = f"{data_root}/sf0.001"
    for rows in ([(*r[:2], None, None, None) for r in odd_rows], []):
        docs = spark.createDataFrame(rows, SCHEMA)
        for name, stage in corpus_pipeline.STAGES:
            path = new_work_dir(spark, name)
            result = stage(spark, docs, tables)
            result.write.parquet(path)
            if name != "packing":
                assert result.columns == docs.columns
                assert spark.read.parquet(path).count() <= len(rows)


def test_stages_on_a_table(spark, data_root, tokenizer_dir):
    tables = f"{data_root}/sf0.001"
    packed = corpus_pipeline.run(spark, tables)
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    assert 0.5 * documents.count() < packed.select("doc_id").distinct().count() < documents.count()


def test_a_repeated_row_comes_out_once_with_its_whole_text(spark, odd_rows):
    text, other = odd_rows[8][1], odd_rows[6][1][:3000]
    rows = [(8, text), (8, text), (9, text), (None, text), (8, other), (None, other[:1000]), (None, "no id"), (3, "")]
    docs = spark.createDataFrame([(*r, None, None, None) for r in rows], SCHEMA)
    path = new_work_dir(spark, "one-copy")
    corpus_pipeline.keep_one_copy(spark, docs, "").write.parquet(path)
    kept = spark.read.parquet(path)
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted([(8, text), (8, other), (None, other[:1000]), (None, "no id"), (3, "")], key=str)
    whole = corpus_pipeline.cut_repeated_passages(spark, kept.where("text <> ''").where("length(text) <> 1000"), "")
    assert sorted((r.text for r in whole.collect())) == sorted([text, other, "no id"])


def test_leaks_are_dropped_by_text_not_by_id(spark, data_root):
    tables = f"{data_root}/sf0.001"
    item = spark.read.parquet(f"{tables}/benchmark.parquet").where("length(text) > 60").first().text
    rows = [(1, f"Before. {item} After."), (1, "A clean text with the same id."), (None, item), (None, "A clean text without one."), (2, None), (3, ""), (3, "")]
    docs = spark.createDataFrame([(*r, None, None, None, "x") for r in rows], f"{SCHEMA}, `row key` string")
    kept = corpus_pipeline.drop_leaks(spark, docs, tables)
    assert kept.columns == docs.columns
    assert sorted((tuple(r)[:2] for r in kept.collect()), key=str) == sorted([rows[1], *rows[3:]], key=str)


def test_whole_texts_reach_python_in_small_batches(spark, data_root, odd_rows, tokenizer_dir, monkeypatch, capsys):
    key, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", []
    docs = spark.createDataFrame([(*r[:2], None, None, None) for r in odd_rows], SCHEMA)
    before, to_python = spark.conf.get(key), type(docs).mapInPandas
    monkeypatch.setattr(type(docs), "mapInPandas", lambda self, *args: seen.append(int(spark.conf.get(key))) or to_python(self, *args))
    for stage in (corpus_pipeline.drop_leaks, corpus_pipeline.pack_sequences):
        stage(spark, docs, f"{data_root}/sf0.001")
    assert len(seen) == 2 and max(seen) <= 2_000
    assert spark.conf.get(key) == before
    corpus_pipeline.cut_repeated_passages(spark, docs, "").explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan
