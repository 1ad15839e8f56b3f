from __future__ import annotations

import os

from corpus_pipeline import STAGES, run

from verdant.session import read_table


def test_stages_keep_clean_documents_and_pack_all_they_keep(spark, small):
    docs = read_table(spark, small, "documents")
    columns, count = docs.columns, docs.count()
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == columns
        left = docs.count()
        assert 0.5 * count < left <= count
        count = left
    packed = run(spark, small)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_rows_pass_all_stages(spark, odd):
    assert os.path.isdir(odd)
    assert run(spark, odd).count() > 0
