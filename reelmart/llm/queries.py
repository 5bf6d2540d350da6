"""Entry points that run each corpus operator, with its production settings, on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    regexp_extract_all,
    sha2,
)

from reelmart.llm.bm25 import build_index
from reelmart.llm.corpus import read_table
from reelmart.llm.jaccard_join import jaccard_join
from reelmart.llm.language import identify_languages, train_language_model
from reelmart.llm.licenses import scan_licenses, train_license_classifier
from reelmart.llm.packing import pack_documents
from reelmart.llm.segmentations import sample_segmentations
from reelmart.llm.substring_dedup import remove_repeated_spans
from reelmart.llm.token_store import write_token_store
from reelmart.llm.toxicity import score_toxicity, train_toxicity_model
from reelmart.llm.words import WORD_PATTERN
from reelmart.storage.scratch import create_scratch_dir


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as grammar-compressed token ids, and read back each one's offset, length and checksum."""
    store = write_token_store(
        read_table(spark, data_dir, "documents"), f"{create_scratch_dir(spark)}/tokens"
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 13 or more words that occur in an earlier document, and return a hash of the remaining words."""
    cleaned = remove_repeated_spans(read_table(spark, data_dir, "documents"))
    remaining_words = array_join(
        regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0), " "
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(remaining_words, 256).alias("kept_sha256"),
    )


def best_matching_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten BM25 matches per query, using the full text of every hundredth document as a query."""
    docs = read_table(spark, data_dir, "documents")
    return build_index(docs).search(
        docs.filter("doc_id % 100 = 0").selectExpr("doc_id AS query_id", "text")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a quarter out of training so that accuracy can be measured."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(4) == 2
    )
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def sampled_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample three distinct SentencePiece segmentations per document, and check that each round-trips."""
    return sample_segmentations(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.8, and count their matches."""
    return jaccard_join(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding a fifth of the labels out so that accuracy can be measured."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    scored = score_toxicity(
        docs,
        train_toxicity_model(
            docs, read_table(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence families detected in each document, with the matching paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licenses(docs, train_license_classifier(docs)).select(
        "doc_id", "licenses", "findings"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document's tokens into training sequences of 512 to 8,192 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
