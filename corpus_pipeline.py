"""From raw documents to packed training sequences.

Each stage reads what the one before it kept, written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentlake.llm.common import read_table, tokenizer_file, written
from talentlake.llm.mixing import mix_documents
from talentlake.llm.near_duplicates import drop_near_duplicates
from talentlake.llm.packing import pack_documents
from talentlake.llm.quality_rules import keep_good_texts
from talentlake.llm.repeats import drop_repeats


def quality(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Drop documents whose texts split unlike others of their language."""
    return keep_good_texts(docs, tokenizer_file("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def repeats(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Cut long passages that stand earlier in the corpus."""
    return drop_repeats(docs)


def mixture(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Draw the sources by their weights; a document can be drawn twice."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, input_dir: str) -> DataFrame:
    """Fill training sequences with lexically close documents."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("near-duplicate removal", near_duplicates),
    ("repeated passage removal", repeats),
    ("source mixture", mixture),
    ("sequence packing", packing),
]


def run(spark: SparkSession, input_dir: str) -> DataFrame:
    """The packed pieces of the documents that all stages keep."""
    docs = read_table(spark, input_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, input_dir), name.replace(" ", "-"))
    return docs
