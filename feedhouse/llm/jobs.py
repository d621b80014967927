"""The corpus operators as jobs over a folder of tables: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedhouse.llm import (decontamination, fingerprints, language_id, mixing, near_duplicates, quality,
                           ranked_search, repeated_spans, secret_scan, token_counts, url_filter,
                           web_archives)
from feedhouse.session import checkpoint_dir

URL_RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _one_in(n: int, remainder: int):
    """Whether a document is held out: a fixed part by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % n == remainder, F.lit(False))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document, sources weighted 5, 2, 1."""
    return mixing.mix_sources(_table(spark, folder, "documents"), sizes_only=True).drop("source")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every crawled page by domain rules, else by the URL model."""
    pages = _table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).drop("url")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of a half-rewritten copy, with their likeness."""
    return fingerprints.fingerprint_edits(_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the documents is held out from training."""
    return quality.score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"), _one_in(3, 1))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the part of the item found."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark")).drop("key")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), model).drop("text")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of credentials in every document."""
    return secret_scan.secret_digest(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with the passages cut from the text that earlier ones hold."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeated_spans.remove_repeats(docs)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = _one_in(5, 0)
    return (language_id.identify_languages(docs.select("doc_id", "text", "lang"), held_out)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", "group_id", "group_size")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    index = ranked_search.build_index(_table(spark, folder, "documents"))
    return ranked_search.search(index, _table(spark, folder, "benchmark"), 10)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all crawled pages into web archives, then list the records that these archives hold."""
    archives = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    web_archives.write_archives(_table(spark, folder, "pages"), archives)
    page = lambda column: F.regexp_replace(column, "^urn:page:", "").try_cast("bigint").alias(column)
    return web_archives.read_archives(spark, archives).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to"))
