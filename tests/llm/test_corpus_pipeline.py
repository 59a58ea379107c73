import sys
from pathlib import Path

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline


def test_stages_hand_on_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns
        assert 0 < docs.count() <= before
    tokens = corpus_pipeline.run(spark, sf001)
    assert tokens.count() == docs.count() and tokens.where("n_tokens = 0").count() == 0
