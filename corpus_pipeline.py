"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept, and returns them
with the same columns; the last adds their token ids. Stages are written to the
shared checkpoint folder as they finish, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tiermart.llm.bpe import encode_texts, vocabulary_file
from tiermart.llm.mixing import mix
from tiermart.llm.quality import keep_good
from tiermart.llm.repeats import drop_repeats
from tiermart.llm.simhash import keep_one_each
from tiermart.llm.storage import stored


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that fail a quality rule."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group whose fingerprints link."""
    return keep_one_each(docs, shingle=4, distance=4)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages of 100 bytes or more that an earlier document, or the same one, already has."""
    return drop_repeats(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Samples or repeats documents until each source has its share of words."""
    return mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds each text's token ids."""
    return encode_texts(docs, vocabulary_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
