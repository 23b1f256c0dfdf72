"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step
before kept, and the data folder; all but the last return the columns they were given.
:func:`run` writes each step's result to the shared folder and reads it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import jaccard_join, language, line_quality, packing
from stockroom.llm.common import stored, tokenizer_json
from stockroom.sources.tables import read_table

#: Least score of a document's language; below it, no language holds most of the text.
LEAST_LANGUAGE_SCORE = 0.5


def keep_one_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents written mostly in one known language; texts without letters go."""
    found = language.identify(docs, language.train(docs))
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def keep_clean_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them."""
    # The partition number keeps the filter above the judgement, so that each text is judged once.
    judged = line_quality.clean_lines(docs).withColumn("part", F.spark_partition_id())
    kept = judged.where("judged.kept and part >= 0")
    clean = F.col("judged.clean_text")
    changed = {"text": clean, "n_chars": F.length(clean).cast("bigint")}
    return kept.select(*[changed[c].alias(c) if c in changed else F.col(f"row.`{c}`") for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id."""
    first = jaccard_join.link_documents(docs).where("doc_id = component_id")
    return docs.join(first.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of every document and their place in sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_json(None, "byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("language", keep_one_language),
    ("quality", keep_clean_text),
    ("near copies", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
