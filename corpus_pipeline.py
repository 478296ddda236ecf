"""From raw documents to training sequences, in five stages.

Each stage takes the documents that the one before kept and returns their
columns again; the last returns packed sequences.  Each stage stores the
documents it keeps, so a lost executor costs at most part of one stage, and
hands their texts to Python a few MB at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from benchscope.llm.encoding import word_vocabulary
from benchscope.llm.near_duplicates import drop_near_duplicates
from benchscope.llm.packing import pack_sequences
from benchscope.llm.personal_data import fit_field, mask_documents
from benchscope.llm.phrase_index import drop_contaminated
from benchscope.llm.quality_grades import keep_top_grade
from benchscope.session import TEXTS_TO_PYTHON, materialise


def stored(docs: DataFrame) -> DataFrame:
    return materialise(docs, rows_to_python=TEXTS_TO_PYTHON)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents."""
    return stored(keep_top_grade(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return stored(drop_near_duplicates(docs))


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return stored(drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return stored(mask_documents(docs, fit_field(docs)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and cut them into sequences of 2,048 ids."""
    return pack_sequences(docs, word_vocabulary(), end_id=1)


STAGES = [
    ("quality classifier", keep_quality),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
    return docs
