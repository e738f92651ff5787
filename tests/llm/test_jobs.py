"""Every corpus job over the tables with odd rows: one row per input row, digests as stated."""

import hashlib

import pytest

from tests.llm.test_decontamination import plain as plain_hits
from vendora.llm import decontamination, language, licenses, mixing, quality_rules, repeats, secrets, simhash, tokens, warc
from vendora.llm.shared import read_corpus

PER_DOCUMENT = [simhash.near_duplicates_job, quality_rules.quality_job, language.identify_job,
                decontamination.contamination_job, repeats.remove_repeats_job, tokens.tokens_job, secrets.secrets_job]


@pytest.mark.parametrize("job", PER_DOCUMENT, ids=lambda j: j.__name__)
def test_one_row_per_document(spark, odd, job):
    ids = sorted(r.doc_id for r in read_corpus(spark, odd, "documents").select("doc_id").collect())
    assert sorted(r.doc_id for r in job(spark, odd).collect()) == ids


def test_other_jobs(spark, odd):
    assert warc.archives_job(spark, odd).count() == read_corpus(spark, odd, "pages").count()
    assert licenses.scan_licenses_job(spark, odd).count() > 0
    assert mixing.mix_sources_job(spark, odd).count() > 0


def test_contamination_digests(spark, tiny):
    docs = [(r.doc_id, r.text) for r in read_corpus(spark, tiny, "documents").limit(40).collect()]
    items = [(r.item_id, r.text) for r in read_corpus(spark, tiny, "benchmark").collect()]
    found = {r.doc_id: r for r in decontamination.contamination_job(spark, tiny).collect()}
    for doc, n_words, n_hit, names in plain_hits(docs, items):
        row = found[doc]
        assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (n_words, n_hit, len(names), n_hit > 0)
        assert row.items_sha256 == hashlib.sha256(",".join(names).encode()).hexdigest()
