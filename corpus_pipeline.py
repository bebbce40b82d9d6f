"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and returns what it keeps; every
result is written as Parquet and read again before the next step, so a lost executor costs no more than
the step it worked on. All steps but the last return the columns of the documents they were given.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbook.llm.languages import UNKNOWN, fit_languages, predicted_languages
from signalbook.llm.near_duplicates import near_duplicates
from signalbook.llm.packing import packed
from signalbook.llm.quality import quality_verdicts
from signalbook.sources.sinks import new_run_dir
from signalbook.sources.tables import read_table

#: Posterior below which no single language explains a text.
LEAST_SURE = 0.5
#: Rows that Spark hands to a Python worker at a time. Its usual 10,000 whole texts fill much memory on both sides.
BATCH_ROWS = 1_000


def _only(docs: DataFrame, kept_ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is listed, with their own columns."""
    listed = kept_ids.select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(listed, docs.doc_id == listed.kept_id, "left_semi")


def _hand_over_few_texts(spark: SparkSession) -> None:
    """Lower the session's batch size for Python workers, unless it is lower already."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting, "10000")) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a recognised language; those without letters or without a clear language go."""
    _hand_over_few_texts(spark)
    found = predicted_languages(docs, fit_languages(docs))
    return _only(docs, found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_SURE)))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    _hand_over_few_texts(spark)
    return _only(docs, quality_verdicts(docs).where("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one of smallest id."""
    _hand_over_few_texts(spark)
    return _only(docs, near_duplicates(docs).where("kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences of 2048 tokens, neighbours in content side by side."""
    _hand_over_few_texts(spark)
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; their results stay under the output folder."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.mode("errorifexists").parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
