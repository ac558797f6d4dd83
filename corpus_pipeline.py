"""From raw documents to token ids: the stages a text corpus passes before training.

Each stage takes the documents its predecessor kept and returns those it keeps, with the same
columns; the last one returns their token ids. ``run`` writes every stage's result as Parquet and
reads it again, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.byte_bpe import RANK_FILE, encode_texts
from tillroll.llm.decontamination import drop_contaminated
from tillroll.llm.ngram_join import drop_similar
from tillroll.llm.personal_data import fit_classifier, mask_personal_data
from tillroll.llm.text import read_table
from tillroll.llm.toxicity import drop_toxic, fit_toxicity
from tillroll.session import new_run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among ``docs``, does not find toxic."""
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, source_dir, "labels")))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return drop_similar(docs)


def remove_benchmark_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return mask_personal_data(docs, fit_classifier(docs))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, with the hash of the text decoded from them."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_items),
    ("personal_data", mask_private_data),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pass the whole ``documents`` table through all stages."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
