"""Jobs over the text tables of a data folder: ``(spark, data_dir) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html),
``benchmark`` (item_id, text), ``labels`` (doc_id, toxic) and ``embeddings`` (vec_id, embedding)
as ``<table>.parquet``. Every job works on whole tables and whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.llm import (
    alignment,
    decontaminate,
    extraction,
    fingerprints,
    language,
    likelihood,
    mixing,
    neardup,
    neighbours,
    passages,
    toxicity,
    warc,
)
from qalake.session import run_dir


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC and list the records read back from the archives."""
    return warc.archive_pages(_read(spark, data_dir, "pages"), f"{run_dir(spark, 'warc')}/archives")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extraction.main_text(_read(spark, data_dir, "pages"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return neardup.near_duplicates(_read(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of 50 words or more that an earlier document has too."""
    found = passages.repeated_passages(_read(spark, data_dir, "documents"))
    return found.select("doc_id", F.explode("passages").alias("p")).select("doc_id", "p.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.document_toxicity(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pseudo-log-likelihood of every document."""
    return likelihood.score_likelihood(_read(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document."""
    return language.document_languages(_read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    return decontaminate.contamination_report(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document goes into a mix of sources by weight."""
    return mixing.document_mix(_read(spark, data_dir, "documents"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness."""
    return fingerprints.edit_likeness(_read(spark, data_dir, "documents"))


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document."""
    return alignment.alignment_report(_read(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose id is divisible by 20."""
    return neighbours.neighbours(_read(spark, data_dir, "embeddings"))
