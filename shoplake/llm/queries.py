"""The operators applied to a folder of tables, one function per query.

Each takes a session and the folder that holds ``documents.parquet``,
``embeddings.parquet``, ``pages.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm import (
    mixing,
    packing,
    quality,
    quality_classifier,
    repeated_text,
    search,
    token_counts,
    toxicity,
    vector_duplicates,
    warc,
)
from shoplake.llm.labelled_pages import default_tagger
from shoplake.llm.page_text import extract_text
from shoplake.llm.similar_documents import similar_documents as join_similar
from shoplake.sources.tables import read_table
from shoplake.sources.workspace import new_work_dir


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words a weighted mix of all sources takes from each document."""
    mix = mixing.mix_sources(read_table(spark, sf_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file())


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of every document and whether voting rules keep it."""
    return quality.judge_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "quality",
    )


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of tokens of every document."""
    return token_counts.count_tokens(read_table(spark, sf_dir, "documents"), tokenizer_file())


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages as WARC, read the archives back and list the records."""
    pages = read_table(spark, sf_dir, "pages")
    path = new_work_dir(spark, "warc")
    warc.write_archives(pages, path)
    of_page = lambda c: F.col(c).cast(pages.schema["page_id"].dataType).alias(c)
    return warc.read_archives(spark, path, payloads=False).select(
        of_page("page_id"), "payload_bytes", "payload_digest", "record_type", of_page("refers_to")
    )


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The quarter of documents whose labels are kept for evaluation."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, sf_dir: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """A model of the labels outside the held-out quarter."""
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return toxicity.train(docs, labels)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is toxic, with the passages it rests on."""
    docs = read_table(spark, sf_dir, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, sf_dir, docs))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages",
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and duplicate groups of all embeddings within their label."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_text(read_table(spark, sf_dir, "pages"), default_tagger())


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share most of their runs of four words."""
    return join_similar(read_table(spark, sf_dir, "documents"), words=4, percent=85)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur
    again anywhere."""
    return repeated_text.repeated_passages(read_table(spark, sf_dir, "documents"), keep_first=False)


def classified_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the
    labels outside the held-out fifth."""
    docs = read_table(spark, sf_dir, "documents")
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality_classifier.train(docs, read_table(spark, sf_dir, "labels").filter(~apart))
    return quality_classifier.score_quality(docs, model).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def benchmark_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
