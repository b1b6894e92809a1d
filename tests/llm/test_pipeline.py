"""The corpus pipeline: every stage keeps the documents' columns and takes out what it should."""

from __future__ import annotations

import os
import re

import corpus_pipeline
import pandas as pd
import pytest
from conftest import data_root
from pyspark.sql import functions as F

from creditlake.llm.packing import pack_documents
from creditlake.llm.quality import score_quality
from creditlake.llm.simhash import with_fingerprint
from creditlake.llm.tokens import default_tokenizer, token_counter
from creditlake.sources.tables import read_table


def test_stages_over_a_small_corpus(spark):
    folder = os.path.join(data_root(), "sf0.01")
    docs = first = read_table(spark, folder, "documents")
    labels = {r.doc_id: r.quality for r in read_table(spark, folder, "labels").collect()}
    ids = [set(r.doc_id for r in docs.collect())]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == first.columns
        docs = spark.createDataFrame(docs.collect(), first.schema)
        ids.append({r.doc_id for r in docs.collect()})
        assert ids[-1] <= ids[-2]
    good = {i for i in ids[0] if labels.get(i) == 1}
    assert len(good & ids[1]) >= 0.99 * len(good)
    texts = [re.sub(r"[\x20\x09-\x0d]", "", r.text) for r in docs.dropDuplicates(["doc_id"]).collect()]
    assert len(set(texts)) == len(texts) == len(ids[3]) == len(ids[4])
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == ids[4]


@pytest.mark.parametrize(
    "step",
    [
        lambda docs: score_quality(docs, docs.selectExpr("doc_id", "1 AS quality")),
        lambda docs: with_fingerprint(docs, "text"),
        lambda docs: token_counter(docs.sparkSession, default_tokenizer()),
        pack_documents,
    ],
    ids=["quality", "fingerprints", "token counts", "packing"],
)
def test_long_texts_reach_python_a_few_megabytes_at_a_time(spark, documents, step):
    @F.pandas_udf("long")
    def sent_together(texts: pd.Series) -> pd.Series:
        return pd.Series([texts.str.len().sum()] * len(texts))

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    step(documents([(1, "a few words")]))
    long = spark.range(0, 400, numPartitions=1).select(F.repeat(F.lit("word "), 10_000).alias("text"))  # 20 MB
    assert long.select(sent_together("text").alias("n")).agg(F.max("n")).first()[0] < 4_000_000
