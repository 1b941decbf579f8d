"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage works on all documents that the one before it kept, and its result
is stored before the next begins. All stages but the last return the columns
of the documents as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierflow.llm.bpe import encode_documents, vocabulary_path
from tierflow.llm.decontamination import find_benchmark_passages
from tierflow.llm.exact_dedup import drop_exact_duplicates
from tierflow.llm.near_dedup import drop_near_duplicates
from tierflow.llm.quality import fit_text_classifier, score_quality
from tierflow.sources.tables import read_table
from tierflow.workspace import new_workspace


def _with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """The named columns beside the whole row, which added columns then cannot overwrite."""
    return docs.select(*columns, F.struct("*").alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    classifier = fit_text_classifier(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(_with_row(docs, "text", "source", "lang"), classifier).where("accepted").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with the same text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    found = find_benchmark_passages(_with_row(docs, "text"), read_table(spark, sf_dir, "benchmark"))
    return found.where(~F.col("contaminated")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return encode_documents(docs, vocabulary_path())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; stage results go to the shared folder."""
    work = new_workspace(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = work.table(f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
