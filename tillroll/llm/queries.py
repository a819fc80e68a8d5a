"""Complete jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    byte_bpe,
    code_search,
    embedding_links,
    language_id,
    license_scan,
    near_duplicates,
    packing,
    quality,
    repeated_passages,
    target_resampling,
    token_alignment,
    token_archive,
    web_archive,
)
from tillroll.sources.tables import new_version, read_table, shared_root

TOKENIZER_DIR = os.environ.get("TOKENIZER_DIR", "")
CRAWL_START = 1_704_067_200  # 2024-01-01, in seconds since 1970


def predict_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language; a fifth of the documents is never learned from."""
    documents = read_table(spark, source_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = language_id.train(documents.where(~held_out))
    return language_id.predict(documents, model, ["doc_id", held_out.alias("held_out")])


def grades(labels: DataFrame) -> DataFrame:
    """Grade labelled documents: 0 for toxic ones, 1 for other poor ones, 2 for good ones."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(
        F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def rate_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate every document by a model of the labelled ones."""
    documents = read_table(spark, source_dir, "documents")
    model = quality.train(documents, grades(read_table(spark, source_dir, "labels")))
    return quality.rate(documents, model, ["doc_id"])


def archive_tokens(
    spark: SparkSession, source_dir: str, tokenizer_dir: str = TOKENIZER_DIR
) -> DataFrame:
    """Store the token ids of all documents in a compressed archive and read it back."""
    folder = new_version(shared_root(spark, "token_archive"))
    token_archive.write_archive(
        read_table(spark, source_dir, "documents"), folder,
        f"{tokenizer_dir}/word_bpe_49k.json", end_id=2)
    return token_archive.read_archive(spark, folder)


def pack_sequences(
    spark: SparkSession, source_dir: str, tokenizer_dir: str = TOKENIZER_DIR
) -> DataFrame:
    """Pack all documents into training sequences of 1024 tokens."""
    return packing.pack_documents(
        read_table(spark, source_dir, "documents"), f"{tokenizer_dir}/byte_bpe_50k.json", end_id=0)


def encode_bytes(
    spark: SparkSession, source_dir: str, tokenizer_dir: str = TOKENIZER_DIR
) -> DataFrame:
    """Encode all documents with a byte-level vocabulary and decode them again."""
    return byte_bpe.encode_and_decode(
        read_table(spark, source_dir, "documents"), f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group all documents whose texts are near copies of one another."""
    return near_duplicates.group_near_duplicates(read_table(spark, source_dir, "documents"))


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of twenty words or more that occurred before from all documents."""
    return repeated_passages.digest_kept_words(read_table(spark, source_dir, "documents"))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC files and return the merged index of what these hold.

    Pages carry no time of capture.  Their ids follow the crawl, so each stands for a second.
    """
    folder = new_version(shared_root(spark, "web_archive"))
    captured_at = F.timestamp_seconds(F.coalesce("page_id", F.lit(0)) + CRAWL_START)
    boundary = web_archive.write_records(
        read_table(spark, source_dir, "pages"), folder, captured_at)
    index = web_archive.merge_captures(web_archive.read_captures(spark, folder, boundary))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
                        "url_key", "captured_at")


def link_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.9 and group what is connected."""
    return embedding_links.group_embeddings(read_table(spark, source_dir, "embeddings"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the ten nearest binary codes for every fiftieth embedding, among all."""
    codes = code_search.binary_codes(read_table(spark, source_dir, "embeddings"))
    return code_search.nearest_codes(codes, F.col("vec_id") % 50 == 0)


def draw_benchmark_like(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those whose words resemble the benchmark's."""
    return target_resampling.resample_documents(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def align_tokenizers(
    spark: SparkSession, source_dir: str, tokenizer_dir: str = TOKENIZER_DIR
) -> DataFrame:
    """Align two encodings of all documents and count which tokens stand for each other."""
    return token_alignment.align_tokens(
        read_table(spark, source_dir, "documents"), f"{tokenizer_dir}/byte_bpe_50k.json",
        f"{tokenizer_dir}/piece_bpe_32k.model")


def find_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the licences that documents name or quote."""
    return license_scan.scan_licenses(read_table(spark, source_dir, "documents"))
