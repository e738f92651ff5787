import os
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from vendora.llm import decontamination, quality_rules, simhash
from vendora.llm.shared import read_corpus


def test_every_stage_takes_effect(spark, tiny):
    docs, seen = read_corpus(spark, tiny, "documents"), []
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs
        docs = stage(spark, docs, tiny).cache()
        seen.append((name, docs.count()))
        if name != "tokens":
            assert docs.columns == columns
        if name == "near_duplicates":
            assert simhash.near_duplicates(docs).where("doc_id <> component_id").count() == 0
        if name == "decontamination":
            assert decontamination.contamination(docs, read_corpus(spark, tiny, "benchmark")).where("n_hit > 0").count() == 0
    counts = [n for _, n in seen]
    assert 0 < counts[2] < counts[1] < counts[0] < 200 and counts[3] == counts[4] > 0
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {r.doc_id: r.text for r in before.collect()}
    for row in docs.orderBy("start").limit(20).collect():
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids + [2]
        assert (row.n_tokens, row.ids_crc32) == (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))


def test_rows_are_dropped_by_their_own_verdict(spark, documents):
    good = [" ".join(f"{letter}{i}" for i in range(30)) for letter in "abcdef"]
    docs = documents([(1, good[0]), (1, "short"), (None, "short"), (None, good[1]), *enumerate(good[2:], 2)])
    assert sorted(r.text for r in quality_rules.drop_low_quality(docs).collect()) == good
    items = spark.createDataFrame([(1, "short")], "item_id long, text string")
    assert sorted(r.text for r in decontamination.drop_contaminated(docs, items).collect()) == good


def test_run_over_odd_rows(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
