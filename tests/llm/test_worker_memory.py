"""Tests for Python worker memory. Workers are reused, so no step may retain its peak allocation."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from staycast.llm import corpus, packing
from staycast.llm.tokenization import ENCODE_BLOCK_BYTES, Vocabulary, get_tokenizer_path


def test_memory_is_released_before_and_after_each_batch(monkeypatch):
    events = []
    monkeypatch.setattr(corpus, "release_memory", lambda: events.append(None))
    batches = [pa.record_batch({"text": texts}) for texts in (["a", "b"], ["c"])]
    for block in corpus.iter_partition_blocks(batches, max_rows=1):
        events.extend(block["text"].to_pylist())
    assert events == [None, "a", "b", None, "c", None]


def test_packing_limits_worker_batches_to_one_text_block(spark, monkeypatch):
    original_map_blocks = packing.map_blocks

    def map_blocks_with_size_as_key(df, kernel, schema, **limits):
        def record_batch_size(block):
            sizes = np.full(len(block), block.get_total_buffer_size())
            return kernel(block).set_column(1, "curve_key", pa.array(sizes))

        return original_map_blocks(
            df, record_batch_size if "text" in df.columns else kernel, schema, **limits
        )

    monkeypatch.setattr(packing, "map_blocks", map_blocks_with_size_as_key)
    text = F.repeat(F.lit(" information"), 1000).alias("text")
    docs = spark.range(800, numPartitions=1).select(F.col("id").alias("doc_id"), text)
    vocabulary = Vocabulary.load(
        spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=1
    )
    segments_df = packing.pack_documents(docs, vocabulary)
    max_batch_bytes, total_tokens = segments_df.agg(
        F.max("curve_key"), F.sum("length")
    ).first()
    assert max_batch_bytes <= ENCODE_BLOCK_BYTES
    assert total_tokens == 800 * 1001
