"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each stage's result is written below the
session's shared folder and read again by the next, so a lost executor never
repeats an earlier stage. All stages but the last return documents with their
columns; ``n_chars`` follows the text where a stage changes it.

Documents with a null id pass the filters that need an id, and rows that repeat
an id stay or go together. Extra columns are kept up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailrisk.llm import decontaminate, packing, personal_data, quality_rules, shingle_join
from mailrisk.llm.tables import stored
from mailrisk.llm.token_ids import tokenizer_file
from mailrisk.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _without(docs, quality_rules.judge(docs).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group whose word 5-grams overlap by 80 %."""
    return _without(docs, shingle_join.near_duplicates(docs).where("component_id < doc_id"))


def cut_test_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return _counted(decontaminate.remove_test_passages(docs, read_table(spark, data_dir, "benchmark")))


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return _counted(personal_data.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(docs, tokenizer_file(spark))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_test_passages),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs what is left of the ``documents`` table after all stages."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
