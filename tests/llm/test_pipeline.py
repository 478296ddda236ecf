"""The corpus pipeline on made-up documents: what must go goes, and the rest arrives whole in the sequences."""

import os
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from benchscope.llm.encoding import word_vocabulary
from benchscope.session import ROWS_TO_PYTHON, TEXTS_TO_PYTHON, materialise

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(seed: int, count: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "ne", "su", "ka", "lo", "pe"], 4)) for _ in range(count))


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_stages_after_grading_keep_clean_documents_whole(spark, tmp_out):
    from tokenizers import Tokenizer

    passage = prose(1, 30)
    texts = {10: prose(2, 3000), 11: prose(3, 80), 12: prose(3, 80), 13: prose(3, 80) + " more",  # copies of 11
             14: f"{prose(4, 50)} {passage} {prose(5, 50)}", 15: f"{prose(6, 40)} write to jane.roe@example.org today",  # a made-up address
             16: "", 17: None, 18: "short"}
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{tmp_out}/benchmark.parquet")
    documents = spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in texts.items()], SCHEMA)
    stages = corpus_pipeline.STAGES[1:]
    found = {}
    for name, stage in stages:
        documents = materialise(stage(spark, documents, tmp_out))
        found[name] = documents
    for name, _ in stages[:-1]:
        assert found[name].columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = lambda table: sorted(row.doc_id for row in table.select("doc_id").distinct().collect())
    assert ids(found["near duplicates"]) == [10, 11, 14, 15, 16, 17, 18]
    assert ids(found["benchmark decontamination"]) == ids(found["packing"]) == [10, 11, 15, 16, 17, 18]
    masked = {row.doc_id: row.text for row in found["personal data"].collect()}
    assert "jane.roe" not in masked[15] and masked[15].startswith(prose(6, 40))
    assert all(masked[i] == texts[i] for i in (10, 11, 16, 18))

    pieces = sorted(found["packing"].collect(), key=lambda row: (row.sequence_id, row.offset))
    at = 0
    for row in pieces:  # without gaps, and cut at 2,048 ids only
        assert row.sequence_id * 2048 + row.offset == at and row.offset + row.length <= 2048
        at += row.length
    tokenizer = Tokenizer.from_file(word_vocabulary())
    for doc_id, text in masked.items():
        own = sorted((row for row in pieces if row.doc_id == doc_id), key=lambda row: row.start)
        joined = reduce(lambda data, row: data + row.ids, own, b"")
        assert np.frombuffer(joined, "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_grading_returns_documents_and_keeps_most_good_ones(spark, sf0001):
    documents = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = corpus_pipeline.keep_quality(spark, documents, sf0001)
    assert kept.columns == documents.columns
    good = spark.read.parquet(f"{sf0001}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")
    kept_ids = {row.doc_id for row in kept.select("doc_id").collect()}
    good_ids = {row.doc_id for row in good.collect()}
    assert len(kept_ids & good_ids) >= 0.9 * len(good_ids)


def test_masking_takes_a_bounded_number_of_texts_at_once(spark, tmp_out, monkeypatch):
    def count(documents, field):
        sizes = lambda batches: (pa.RecordBatch.from_pydict({"rows": [batch.num_rows]}) for batch in batches)
        return documents.select("doc_id").mapInArrow(sizes, "rows bigint")

    monkeypatch.setattr(corpus_pipeline, "mask_documents", count)
    monkeypatch.setattr(corpus_pipeline, "fit_field", lambda documents: None)
    before = spark.conf.get(ROWS_TO_PYTHON, None)
    sizes = [row.rows for row in corpus_pipeline.mask_personal_data(spark, spark.range(0, 5000, 1, 1).toDF("doc_id"), tmp_out).collect()]
    assert sum(sizes) == 5000 and max(sizes) == TEXTS_TO_PYTHON
    assert spark.conf.get(ROWS_TO_PYTHON, None) == before
