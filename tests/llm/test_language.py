import os

import pytest

from vendora.llm import language
from vendora.llm.language import identify, identify_job, train


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    found = identify_job(spark, sf001).join(truth, "doc_id").where("held_out").toPandas()
    assert len(found) > 200
    assert (found["lang_pred"] == found["lang"]).mean() > 0.97
    assert found["score"].between(0, 1).all()
    assert found["rejected"].mean() < 0.1


@pytest.fixture(scope="module")
def model(spark):
    rows = [(f"the weather and the house are there {i}", "en") for i in range(9)] + [
        (f"das wetter und das haus sind da {i}", "de") for i in range(9)] + [("12 34", "en"), (None, "de"), ("x", None)]
    return train(spark.createDataFrame(rows, "text string, lang string"))


def test_odd_texts(documents, model):
    long = "und das haus ist da " * 120_000
    texts = [None, "", "12 + 3", "Und das Haus", "AND THE HOUSE", "жук и дом", long, "Und das Haus"]
    found = {r.doc_id: r for r in identify(documents(texts), model).collect()}
    assert [found[i].lang_pred for i in (0, 1, 2, 3, 4, 6, 7)] == ["und", "und", "und", "de", "en", "de", "de"]
    assert found[5].rejected and found[5].lang_pred in ("de", "en")
    assert not found[6].rejected or found[6].score > 0.2


def test_copies_count_once_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(language, "SAMPLE_PER_LANGUAGE", 5)
    rows = [(f"das wetter und das haus {'abc'[i % 3]}", "de") for i in range(3000)] + [
        (f"the weather and the house {'abcdefgh'[i % 8]}", "en") for i in range(3000)]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    sample = [r.lang for r in language._sample(labelled).collect()]
    assert (sample.count("de"), sample.count("en")) == (3, 5)
    assert train(labelled).languages == ["de", "en"]


def test_without_labels(spark, documents):
    assert train(spark.createDataFrame([], "text string, lang string")) is None
    assert identify(documents(["a"]), None).first().lang_pred == "und"
    assert identify(documents([]), None).count() == 0
