"""On-disk token id store with random access, compressed with one Re-Pair grammar per shard.

A store is a directory of two Parquet tables that together hold a single token stream, in ascending ``doc_id`` order.

``shards`` has one row per shard: its partition (``part``), its ``offset`` and ``n_tokens`` within that partition,
its ``doc_ids`` and ``doc_lengths``, and its grammar. ``rules`` holds all left symbols, all right symbols and all
expansion lengths, and ``sequence`` holds the compressed ids. Both are packed 32-bit integers (see ``arrays.pack``).
``parts`` holds each partition's ``start`` in the stream. It is written last, so it also acts as a completion marker.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, spark_partition_id

from reelmart.llm.arrays import lengths_to_offsets, pack, unpack
from reelmart.llm.corpus import (
    CHUNK_BYTES,
    iter_chunks,
    build_corpus,
    broadcast_with_code,
    workspace,
)
from reelmart.llm.grammar import Grammar, compress
from reelmart.llm.token_ids import DEFAULT_TOKENIZER, Encoder
from reelmart.session import get_conf_bytes

_SHARD_SCHEMA = (
    "part long, offset long, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "alphabet long, rules binary, sequence binary"
)
_PART_SCHEMA = "part long, start long, n_tokens long"


class TokenStore:
    """Reads a store written by :func:`write_token_store`. Ids are little-endian unsigned 32-bit integers."""

    def __init__(self, spark: SparkSession, path: str):
        self.shards = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
        # One row per write task.
        self._parts = spark.read.schema(_PART_SCHEMA).parquet(f"{path}/parts")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, stream ``start``, ``n_tokens`` and ``ids``, including the end token."""
        return self._placed(self.shards).mapInArrow(
            _decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as one row of ``start`` and ``ids`` per overlapping shard.

        Files from other partitions are pruned using Parquet statistics, and only ids within the span are decoded.
        """
        overlaps_span = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        min_part, max_part = (
            self._parts.filter(overlaps_span).agg(F.min("part"), F.max("part")).first()
        )

        def decode_span(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in _iter_rows(batches):
                slice_start = max(start, shard["start"])
                ids = _load_grammar(shard).extract(
                    slice_start - shard["start"], stop - shard["start"]
                )
                yield pa.record_batch({"start": [slice_start], "ids": [ids.tobytes()]})

        shards_df = self._placed(
            self.shards.filter(col("part").between(min_part, max_part))
        ).filter(overlaps_span)
        return shards_df.mapInArrow(decode_span, "start long, ids binary")

    def _placed(self, shards_df: DataFrame) -> DataFrame:
        joined_df = shards_df.join(broadcast(self._parts.drop("n_tokens")), "part")
        return joined_df.withColumn("start", col("start") + col("offset"))


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer: str = DEFAULT_TOKENIZER,
    end_id: int = 0,
    shard_bytes: int = CHUNK_BYTES,
    min_count: int = 4,
) -> TokenStore:
    """Tokenize each text, append ``end_id``, and write the ids to a new directory at ``path``.

    Each shard holds about ``shard_bytes`` of text. Documents are never split, so a long one can exceed that size.
    Pairs that occur at least ``min_count`` times in a shard become grammar rules. A null or empty text is stored as
    just ``end_id``. Rows with a null id are dropped, duplicate ids keep only their maximum text, and empty input
    produces an empty store.
    """
    spark = docs.sparkSession
    encoder_bc = broadcast_with_code(spark, Encoder(tokenizer))

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for chunk in iter_chunks(batches, shard_bytes):
            ids, offsets = encoder_bc.value.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            grammar = compress(ids, min_count)
            shard = {
                "part": chunk["part"][0].as_py(),
                "offset": offset,
                "n_tokens": len(ids),
                "doc_ids": chunk["doc_id"].to_numpy(),
                "doc_lengths": np.diff(offsets) + 1,
                "alphabet": grammar.alphabet,
                "rules": pack(np.stack((grammar.left, grammar.right, grammar.lengths))),
                "sequence": pack(grammar.sequence),
            }
            yield pa.RecordBatch.from_pylist([shard])
            offset += len(ids)

    with workspace(spark):
        corpus = build_corpus(docs)
        num_partitions = corpus.tasks(
            get_conf_bytes(spark, "spark.sql.files.maxPartitionBytes")
        )
        sorted_df = (
            corpus.texts()
            .repartitionByRange(num_partitions, "doc_id")
            .sortWithinPartitions("doc_id")
        )
        shards_df = sorted_df.withColumn("part", spark_partition_id()).mapInArrow(
            encode_shards, _SHARD_SCHEMA
        )
        shards_df.write.parquet(f"{path}/shards", compression="none")
    written_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{path}/shards")
    part_sizes = sorted(written_df.groupBy("part").sum("n_tokens").collect())
    part_starts = accumulate((size for _, size in part_sizes), initial=0)
    part_rows = [
        (part, start, size) for (part, size), start in zip(part_sizes, part_starts)
    ]
    spark.createDataFrame(part_rows, _PART_SCHEMA).coalesce(1).write.parquet(
        f"{path}/parts"
    )
    return TokenStore(spark, path)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _load_grammar(shard: dict) -> Grammar:
    rules = unpack(shard["rules"], np.uint32).reshape(3, -1)
    return Grammar(shard["alphabet"], *rules, unpack(shard["sequence"], np.uint32))


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard in _iter_rows(batches):
        offsets = lengths_to_offsets(shard["doc_lengths"])
        ids = [
            doc_tokens.tobytes()
            for doc_tokens in np.split(_load_grammar(shard).extract(), offsets[1:-1])
        ]
        starts = shard["start"] + offsets[:-1]
        yield pa.record_batch(
            {
                "doc_id": shard["doc_ids"],
                "start": starts,
                "n_tokens": np.diff(offsets),
                "ids": ids,
            }
        )
