"""Tests for worker memory usage during text encoding."""

import os
from pathlib import Path

import pyarrow as pa

from tillroll.llm import tokens
from tillroll.llm.jobs import TOKENIZER_FILE

# Defined at module level because buffers can outlive a test but must not outlive their memory pool.
POOL = pa.proxy_memory_pool(pa.default_memory_pool())


def test_encoding_short_text_uses_little_memory_with_large_word_cache():
    worker_state = {
        "definition": Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE).read_text()
    }
    # Synthetic words to populate the cache.
    words = [f"w{i}" for i in range(50_000)]
    short_batch = pa.array(["w7 w49999 unseen w3"])
    ((expected, _),) = tokens._encode_batches(dict(worker_state), [short_batch])
    list(tokens._encode_batches(worker_state, [pa.array([" ".join(words)])]))
    original_pool = pa.default_memory_pool()
    pa.set_memory_pool(POOL)
    try:
        ((ids, _),) = tokens._encode_batches(worker_state, [short_batch])
    finally:
        pa.set_memory_pool(original_pool)
    assert ids.tolist() == expected.tolist()
    assert POOL.max_memory() < 10 * len(words)
