"""From raw documents to encoded training text.

Each stage takes all that its predecessor kept, is written as Parquet and read again. Run it
with ``run(spark, tables_dir)``; the folder holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.llm.exact_dedup import drop_duplicates
from cohortlens.llm.mixing import mixed_documents
from cohortlens.llm.near_duplicates import drop_near_duplicates
from cohortlens.llm.pieces import encode_pieces, load_pieces
from cohortlens.llm.quality import good_documents
from cohortlens.session import run_folder
from cohortlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops poor and toxic texts, as graded by a model of the labelled ones."""
    return good_documents(docs, read_table(spark, tables_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of each set of equal texts."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources come near their target shares."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the ids of each text's pieces."""
    return encode_pieces(docs, load_pieces())


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the encoded documents."""
    docs = read_table(spark, tables_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
