"""From raw documents to a training mix.

``STAGES`` lists the steps in order.  Each takes the documents its predecessor kept
and returns what it keeps; ``run`` applies them one after another and stores every
result in the shared checkpoint folder, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.decontaminate import find_contamination
from trendlens.llm.frames import read_documents, saved
from trendlens.llm.language import UNKNOWN, fit_languages, identify_languages
from trendlens.llm.line_dedup import drop_common_lines
from trendlens.llm.mixing import mix_sources, repeated
from trendlens.llm.near_duplicates import drop_near_duplicates

# Below this score a text is in none of the languages, or none wins against all others.
MIN_LANGUAGE_SCORE = 0.5


def _columns_of(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter or in no language that the labelled ones teach."""
    judged = identify_languages(docs, fit_languages(docs.select("text", "lang")))
    known = (F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SCORE)
    return _columns_of(judged.filter(known), docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many documents share; a document left without text goes."""
    cleaned = drop_common_lines(docs).filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return _columns_of(cleaned, docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain questions or answers of the benchmark."""
    benchmark = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return _columns_of(find_contamination(docs, benchmark).filter(~F.col("contaminated")), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources by weights 5, 2 and 1 in turn; one row per copy taken."""
    return repeated(mix_sources(docs, [5, 2, 1]))


STAGES = [
    ("language", keep_known_languages),
    ("common_lines", drop_shared_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", drop_benchmark_text),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
