"""Memory that hashing words takes."""

import tracemalloc

import pyarrow as pa

from sightline.llm.quality import statistics
from sightline.llm.words import text_slices


def test_large_batches_take_little_memory():
    texts = pa.array([f"{i} some words of a text, " * 40 for i in range(8000)])
    tracemalloc.start()
    try:
        rows = sum(len(statistics(data, offsets)) for _, data, offsets in text_slices(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 8000
    assert peak < 80e6
