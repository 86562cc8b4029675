import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from lastmile.llm import jobs
from lastmile.llm.decision_list import keeps, learn_decision_list
from lastmile.llm.language_id import train_language_model
from lastmile.llm.rule_ensemble import fit_rule_ensemble
from lastmile.llm.statistics import shares, text_statistics
from tests.conftest import tables_dir
from tests.llm.conftest import words


def test_language_of_held_out_documents(spark):
    documents = spark.read.parquet(f"{tables_dir()}/documents.parquet").select("doc_id", "lang")
    rows = jobs.document_languages(spark, tables_dir()).join(documents, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_language_model_on_odd_texts(documents):
    # Made-up training texts in two invented languages.
    rows = documents([(i, "bababa bobo " * 5) for i in range(30)], "b").union(documents([(i, "kikiki kuku " * 5) for i in range(40, 70)], "k"))
    model = train_language_model(rows, epochs=10)
    odd = documents([(1, None), (2, ""), (3, "12 345 !?"), (4, "Bobo"), (5, "KUKU " * 20_000)])
    got = {r.doc_id: r.p for r in odd.select("doc_id", model.predict(F.col("text")).alias("p")).collect()}
    assert [got[i].language for i in range(1, 6)] == ["und", "und", "und", "b", "k"]
    assert [got[i].score for i in range(1, 4)] == [0, 0, 0] and not got[1].accepted
    untaught = train_language_model(documents([]))
    assert untaught.probabilities(pa.array(["some text"])).tolist() == [[1.0]]


def labelled(documents, spark):
    good = [(i, words(40 + i, i)) for i in range(120)]
    poor = [(200 + i, " ".join(f"{w}***" for w in words(40 + i, i).split())) for i in range(60)]
    labels = [(i, 1) for i, _ in good] + [(i, 0) for i, _ in poor] + [(None, 1), (5, None), (999, 0)]
    return documents(good + poor), spark.createDataFrame(labels, "doc_id long, label int")


def test_rule_ensemble_separates_made_up_texts(documents, spark):
    table, labels = labelled(documents, spark)
    model = fit_rule_ensemble(table, labels)
    new = documents([(1, words(70, 999)), (2, " ".join(f"{w}***" for w in words(70, 998).split())), (3, None), (4, "")])
    scored = new.select("doc_id", text_statistics(F.col("text")).alias("c")).select("doc_id", model.score(shares(F.col("c"))).alias("s"))
    scores = {r.doc_id: r.s for r in scored.collect()}
    assert scores[1] > 0.7 > 0.3 > scores[2]
    assert all(0 <= s <= 1 for s in scores.values())
    assert fit_rule_ensemble(table, labels.limit(0)).weights == {}


def test_decision_list_rejects_only_poor_texts(documents, spark):
    table, labels = labelled(documents, spark)
    rules = learn_decision_list(table, labels)
    verdict = table.select("doc_id", text_statistics(F.col("text")).alias("c")).select("doc_id", keeps(rules, shares(F.col("c"))).alias("k"))
    assert {r.doc_id for r in verdict.collect() if not r.k} == set(range(200, 260))
    assert learn_decision_list(table, labels.where("label = 1")) == []


def test_quality_of_held_out_documents(spark):
    labels = jobs.quality_labels(spark, tables_dir())
    rows = jobs.document_quality(spark, tables_dir()).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.label for r in rows]) > 0.95
    kept = jobs.document_rules(spark, tables_dir()).where("NOT base_failed").join(labels, "doc_id").collect()
    assert np.mean([r.kept == bool(r.label) for r in kept]) > 0.95
