import os
import time
from pathlib import Path

import pyarrow as pa

from vendora.llm.decontamination import drop_contaminated
from vendora.llm.quality_rules import drop_low_quality
from vendora.llm.shared import BATCH_BYTES, release_shuffles, store
from vendora.llm.simhash import drop_near_duplicates
from vendora.session import checkpoint_dir


def stored(spark):
    return set(os.listdir(checkpoint_dir(spark).removeprefix("file:")))


def test_dropping_documents_leaves_no_copy_of_the_texts(spark, documents, scratch):
    good = [" ".join(f"{letter}{i}" for i in range(30)) for letter in "abcd"]
    items = spark.createDataFrame([(1, good[3])], "item_id long, text string")
    rows = [(1, good[0]), (1, good[0]), (None, good[0]), (2, good[1]), (None, good[2]), (None, "short"), (3, "short"), (4, good[3])]
    documents(rows).repartition(3).write.parquet(f"{scratch}/documents")
    docs = spark.read.parquet(f"{scratch}/documents")
    for drop, kept in ((drop_low_quality, [0, 0, 0, 1, 2, 3]), (drop_near_duplicates, [0, 1, 2, 3, "short"]),
                       (lambda d: drop_contaminated(d, items), [0, 0, 0, 1, 2, "short", "short"])):
        before = stored(spark)
        found = drop(docs)
        assert sorted(r.text for r in found.collect()) == sorted(good[k] if k != "short" else k for k in kept)
        assert found.columns == docs.columns
        assert {name.partition("-")[0] for name in stored(spark) - before} == {"dropped"}


def test_shuffle_files_go_once_the_result_is_stored(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    files = lambda: {f for folder in folders for f in Path(folder).glob("*/shuffle_*")}
    before = files()
    result = store(spark.range(1000).repartition("id"), "shuffled")
    made = files() - before
    release_shuffles(spark)
    until = time.time() + 10
    while made & files() and time.time() < until:
        time.sleep(0.1)
    assert made and not made & files() and result.count() == 1000


def test_python_gets_long_texts_in_small_batches(spark):
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "bytes"])

    texts = spark.range(0, 5000, 1, 1).selectExpr("repeat('abcd', 500) AS text")
    found = store(texts.mapInArrow(sizes, "n long, bytes long"), "sizes").collect()
    assert sum(r.n for r in found) == 5000
    assert max(r.bytes for r in found) < 1.1 * BATCH_BYTES
    assert spark.conf.get(setting) == before
