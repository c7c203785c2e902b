"""Ready-made queries over a folder of corpus tables.

Each takes the session and the folder of ``documents``, ``pages``, ``benchmark`` and
``labels``, and applies one operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cellguard.llm import importance, jaccard, language, layout, leaks, licenses, pieces, quality, sharding, toxicity, warc
from cellguard.session import new_workspace

# The model that segments texts, in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_vocabulary() -> pieces.Vocabulary:
    return pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, from its text, markup and address."""
    return language.identify_pages(table(spark, folder, "pages"), language.train(table(spark, folder, "documents")))


def visible_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as a reader sees it."""
    return layout.render_pages(table(spark, folder, "pages"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with each benchmark item that it contains."""
    return leaks.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of documents that share 90 percent of their three-word shingles."""
    return jaccard.jaccard_components(table(spark, folder, "documents"), shingle_words=3, percent=90)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that every document states."""
    return licenses.scan_licenses(table(spark, folder, "documents"))


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """The expected toxicity grade of every document."""
    return toxicity.score_documents(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 24 shards of equal row counts."""
    return sharding.shard_documents(table(spark, folder, "documents"), 24)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text statistics and whether it is kept."""
    return quality.judge_documents(table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and list what reading them back gives."""
    path = new_workspace(spark, "archives")
    warc.write_pages(table(spark, folder, "pages"), path)
    return warc.archived_pages(warc.read_chunks(spark, path))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document."""
    return pieces.encode_documents(table(spark, folder, "documents"), piece_vocabulary())


def importance_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank among the quarter drawn by it."""
    return importance.rank_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
