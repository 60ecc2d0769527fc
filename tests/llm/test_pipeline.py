"""The stages of the corpus pipeline one after another."""

import os

import corpus_pipeline
import numpy as np
from tokenizers import Tokenizer


def test_every_stage_passes_on_what_it_keeps(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, left = docs.columns, {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        kept = {r.doc_id for r in docs.collect()}
        assert docs.columns == columns and kept and kept <= left, name
        left = kept
    texts = {r.doc_id: r.text for r in docs.collect()}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    ids = {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in corpus_pipeline.run(spark, folder).collect()}
    assert ids == {k: tokenizer.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}
