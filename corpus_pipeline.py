"""Cleans a folder's documents for language-model training and tokenizes them.

Each stage takes (spark, docs, sf_dir), keeps the columns of ``docs`` (the last
one returns tokens) and acts on all that the stage before it left. ``run``
writes every stage's result to the shared work folder and reads it back, so a
lost executor costs one stage at most."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfx.llm.bpe import encode_documents
from panelfx.llm.decontamination import find_benchmark_passages
from panelfx.llm.frames import row_keys
from panelfx.llm.line_dedup import remove_repeated_lines
from panelfx.llm.ngram_join import join_similar_texts
from panelfx.llm.toxicity import fit_severity, score_severity
from panelfx.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without those of severity grade 1 or more."""
    model = fit_severity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_severity(docs, model)
    return scored.where(~F.col(scored.columns[-1])).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without repeated line runs; what consisted of nothing else
    goes."""
    cleaned = remove_repeated_lines(docs)
    removed = F.col(cleaned.columns[-1])
    left = cleaned.where((removed == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(removed > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each class of similar ones.
    Rows that repeat both id and text are one document, of which one row stays;
    where only the id repeats, each text is judged for itself."""
    keys = ["key_id", "key_text"]
    others = join_similar_texts(docs).where("NOT kept").select(row_keys("doc_id", "text_key")[0].alias("key_id"), F.col("text_key").alias("key_text"))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    once = docs.select(row, *(key.alias(name) for key, name in zip(row_keys("doc_id", "text"), keys))).dropDuplicates(keys)
    return once.join(others, keys, "left_anti").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), keep=docs.columns)
    return found.where("n_hit = 0").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document and the text decoded from them."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
