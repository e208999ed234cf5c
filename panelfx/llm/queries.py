"""Jobs of the text operators over a folder of tables: each applies one
operator to its whole table and returns what a check of the result needs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm import bpe, decontamination, embedding_dedup, language, line_dedup, ngram_join, quality, resampling, spelling, substring_dedup, toxicity, warc
from panelfx.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of repeated line runs."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def toxicity_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity, grade and toxic flag of every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit_severity(docs, _table(spark, folder, "labels"))
    return toxicity.score_severity(docs, model).drop("text")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near-duplicate embeddings."""
    return embedding_dedup.link_vectors(_table(spark, folder, "embeddings"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Chance of good quality and the decision to keep, for every document."""
    docs = _table(spark, folder, "documents")
    model = quality.fit_quality(docs, _table(spark, folder, "labels"))
    return quality.score_quality(docs.select("doc_id", "text", "lang", "source"), model).drop("text", "lang", "source")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words removed as parts of recurring passages, and a
    digest of the text that is left."""
    kept = substring_dedup.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words and items of the benchmark found in it."""
    found = decontamination.find_benchmark_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the number of tokens and digests of the token ids and of the
    text decoded from them. The tokenizer is in the folder TOKENIZER_DIR."""
    coded = bpe.encode_documents(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return ngram_join.join_similar_texts(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the pages to WARC files, reads them back and describes each
    capture by what its records say."""
    pages = _table(spark, folder, "pages")
    path = work_dir(spark, "warc")
    warc.write_archive(pages, path)
    id_type = pages.schema["page_id"].dataType
    captures = warc.assemble_captures(warc.read_records(spark, path))
    return captures.select(
        F.col("metadata.fields")["page-id"].try_cast(id_type).alias("page_id"), F.col("response.payload_bytes").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"), F.col("response.kind").alias("record_type"),
        F.col("metadata.fields")["first-page-id"].try_cast(id_type).alias("refers_to"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the documents with the frequent word each is a variant of. One in
    97 words of a document first loses a letter, so the corpus holds typing
    errors of a known share."""
    return spelling.group_variants(spelling.count_words(_table(spark, folder, "documents"), drop_rate=97))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document. A third of the documents, by a checksum of
    the id, is held out: their languages are not learned from."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = language.fit_languages(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draws a quarter of the documents, by preference those that read like the
    benchmark."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
