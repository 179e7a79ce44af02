"""From raw documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes all documents that the stage before it kept, stored as Parquet in between, so a
failed run loses at most one stage's work. All stages but the last return the columns that they
were given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.credentials import redact
from tillroll.llm.decontaminate import drop_contaminated
from tillroll.llm.jaccard_join import keep_one_of_each
from tillroll.llm.pieces import encode_and_decode, read_model
from tillroll.llm.quality import keep_good
from tillroll.sources import stored_path, table_path


# Texts that a stage hands to Python at a time. Whole documents are large rows: the usual 10,000 of
# them take several hundred MB in each task.
TEXTS_PER_BATCH = 1000


def _hand_over_few(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that are probably good."""
    _hand_over_few(spark)
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    _hand_over_few(spark)
    return keep_one_of_each(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold an item of the benchmark."""
    _hand_over_few(spark)
    return drop_contaminated(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets inside the texts."""
    return redact(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts: ``doc_id, lang, source`` with token ids, their number and digests."""
    _hand_over_few(spark)
    return encode_and_decode(docs, read_model(), "text", ["doc_id", "lang", "source"], with_ids=True)


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_items),
    ("secret scans", secrets),
    ("SentencePiece encoding and decoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages, each stored in a new folder of this run."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    folder = stored_path(spark, f"corpus_{uuid.uuid4().hex}")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage_{i}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
