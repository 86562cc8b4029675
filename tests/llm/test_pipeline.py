"""The whole corpus pipeline and its row-wise stages, on made-up rows with missing and repeated ids."""

import corpus_pipeline
from tests.conftest import tables_dir
from tests.llm.conftest import words


def test_one_row_of_each_group_stays_whatever_its_id(spark, documents, tmp_path):
    text, other, near = words(80, 1), words(80, 2), words(80, 1) + " more"
    rows = [(1, text), (1, other), (None, text), (None, near), (2, words(80, 3)), (2, words(80, 3)), (3, None), (3, ""), (4, None)]
    documents(rows).coalesce(1).write.parquet(f"file:{tmp_path}/docs")
    kept = corpus_pipeline.distinct_documents(spark, spark.read.parquet(f"file:{tmp_path}/docs"), "")
    got = [r.text for r in kept.collect()]
    assert len([t for t in got if t in (text, near)]) == 1
    assert got.count(other) == got.count(words(80, 3)) == 1 and len(got) == 6


def test_clean_documents_stay_when_leaks_go(spark, documents, tmp_path):
    item = words(40, 9)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"file:{tmp_path}/benchmark.parquet")
    rows = documents([(None, f"{words(30, 1)} {item}"), (None, words(30, 2)), (5, None), (5, item), (5, words(30, 3))])
    kept = corpus_pipeline.uncontaminated_documents(spark, rows, f"file:{tmp_path}").collect()
    assert sorted((r.text or "") for r in kept) == sorted(["", words(30, 2), words(30, 3)])


def test_pipeline_packs_what_its_stages_keep(spark):
    packed = corpus_pipeline.run(spark, tables_dir("sf0.001")).collect()
    assert packed and all(r.offset + r.length <= r.used <= r.capacity for r in packed)
    documents = {r.doc_id for r in spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet").select("doc_id").collect()}
    assert len(documents) / 3 < len({r.doc_id for r in packed}) < len(documents)
