"""From raw documents to a training mixture, in stages that are each stored before the next begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattframe.llm.decontamination import leaked_items
from wattframe.llm.language_id import UNDETERMINED, fit_language_filters, held_out, predicted_language
from wattframe.llm.personal_data import masked, personal_spans
from wattframe.llm.shared import read_documents, stored
from wattframe.llm.simhash_dedup import near_duplicate_groups
from wattframe.llm.source_mixing import mixed

#: Texts of which a language contains less than this share of trigrams are in none of the languages.
MIN_LANGUAGE_SCORE = 0.25


def _without(docs: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``docs`` without those listed; a document without an id stays."""
    return docs.join(stored(ids.select("doc_id").distinct(), name), "doc_id", "left_anti").select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones have."""
    found = predicted_language(spark, "text", fit_language_filters(docs.where(~held_out())))
    judged = docs.withColumn("_language", found)
    known = (F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= MIN_LANGUAGE_SCORE)
    return judged.where(known).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id, and of rows that repeat id and text one."""
    kept = _without(docs, near_duplicate_groups(docs).where("doc_id <> component_id"), "near_duplicates")
    twice = stored(docs.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated_ids")
    # only the rows of repeated ids are shuffled with their texts
    once = kept.join(twice, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.join(twice, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no item of the benchmark."""
    return _without(docs, leaked_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")), "leaks")


def personal_data_masked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    found = docs.withColumn("_spans", personal_spans(F.col("text")))
    changed = F.size("_spans") > 0
    text = found.withColumns({"text": masked(F.col("text"), F.col("_spans")), "_changed": changed})
    n_chars = F.when(F.col("_changed"), F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return text.withColumn("n_chars", n_chars).select(*docs.columns)


def target_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the target weights of domains, languages and sources, with the epoch that takes them."""
    return mixed(docs)


STAGES = [
    ("language ID", known_languages),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("personal data", personal_data_masked),
    ("source mixing", target_mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline/" + name.replace(" ", "_"))
    return docs
