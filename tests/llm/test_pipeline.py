"""The corpus pipeline on made-up documents: clean ones arrive, the others don't."""

import os
import random

import pytest
import sentencepiece

import corpus_pipeline
from tillroll.llm.pieces import read_model

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_clean_documents_arrive_whole(spark, tmp_path):
    rng = random.Random(8)

    def prose(n):
        return " ".join("".join(rng.choices("aeinorstl", k=rng.randint(2, 9))) for _ in range(n))

    clean = {i: prose(rng.randrange(40, 300)) for i in range(60)}
    item, key = prose(30), "24be64439e3e49cf46b2d7c90f3602a3d0b907ff"  # made up
    texts = dict(clean)
    texts[100] = clean[0]
    texts[101] = clean[1] + " " + prose(3)
    texts[102] = f"{prose(50)} {item} {prose(50)}"
    texts[103] = " ".join(f"{w}###" for w in clean[2].split())
    texts[104] = "too short"
    texts[105] = None
    secret = prose(60)
    texts[106] = f"{secret} token={key} {secret[:40]}"
    rows = [(i, t, "en", "made up", t and len(t)) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == {*clean, 106}
    library = sentencepiece.SentencePieceProcessor(model_proto=read_model())
    for i, text in clean.items():
        assert library.decode(found[i].token_ids) == text
    assert library.decode(found[106].token_ids) == f"{secret} [SECRET] {secret[:40]}"


def test_stages_keep_the_columns_of_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"] and docs.count() == 0
