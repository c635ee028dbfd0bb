"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote. All but the last return the columns of the
documents table; the last returns where every piece of a document lies in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from kredo.llm.language_id import UNKNOWN, identify_languages, learn_languages
from kredo.llm.line_dedup import remove_repeated_passages
from kredo.llm.mixing import mix
from kredo.llm.packing import pack_documents
from kredo.llm.simhash import one_of_each_group
from kredo.sources.sinks import store
from kredo.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter and fill missing ``lang`` values.

    If no document tells its language, none can be learned and missing values become ``und``.
    """
    model = learn_languages(docs)
    has_letters = F.col("lang_pred") != UNKNOWN if model.languages else F.col("own_text").rlike(r"\p{L}")
    own = docs.toDF(*[f"own_{name}" for name in docs.columns])
    found = identify_languages(own, model, text="own_text").where(has_letters)
    return found.withColumn("own_lang", F.coalesce("own_lang", "lang_pred")).select(own.columns).toDF(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has; every document stays."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each_group(docs)


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents until the sources have their target shares."""
    return mix(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("line dedup", without_repeated_passages),
    ("near dedup", without_near_duplicates),
    ("mixing", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, writing the result of each."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), "corpus_" + name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
