"""Corpus preparation pipeline: filter and deduplicate raw documents, then pack them into training sequences.

Each stage consumes the full output of the previous one. All stages but the last return document rows and pass extra
columns through unchanged. Each can also run standalone, never truncates text, and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from reelmart.llm.corpus import read_table
from reelmart.llm.jaccard_join import drop_near_duplicates
from reelmart.llm.language import filter_by_language, train_language_model
from reelmart.llm.packing import pack_documents
from reelmart.llm.substring_dedup import remove_repeated_spans
from reelmart.llm.toxicity import drop_toxic, train_toxicity_model
from reelmart.storage.scratch import staged


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``docs`` and the ``labels`` table in ``data_dir``.

    Rows are scored on text only, with null text treated as empty. Duplicate rows and rows with a null id are kept.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, data_dir, "labels"))
    )


def in_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents with no letters (including null or empty text) or no confidently identified language.

    Rows with a null ``lang`` are excluded from training but still scored. Duplicates and rows with a null id are kept.
    """
    return filter_by_language(docs, train_language_model(docs))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Rows require an id and are deduplicated by id, keeping the maximum text. Text with no words is never a duplicate.
    """
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove spans that occur in an earlier document, update ``n_chars``, and drop documents that lose all their words.

    Rows require an id and are deduplicated by id, keeping the maximum text. Null and empty text is left unchanged.
    """
    cleaned = remove_repeated_spans(
        docs.select("doc_id", "text", struct("*").alias("row"))
    )
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_columns["n_chars"] = when(col("n_removed") > 0, length).otherwise(
            col("row")["n_chars"]
        )
    filtered_docs = cleaned.filter("n_removed = 0 OR n_removed < n_words")
    return filtered_docs.select(
        *[
            updated_columns.get(name, col("row")[name]).alias(name)
            for name in docs.columns
        ]
    )


def as_packed_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pack document tokens into training sequences, returning one row per document chunk.

    Rows require an id and are deduplicated by id, keeping the maximum text. Null or empty text yields one end token.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("language_id", in_known_languages),
    ("jaccard_join", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("best_fit_packing", as_packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``, materializing each result to shared storage."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir))
    return docs
