"""Token lookup in a task's local embedding rows."""

import tracemalloc

import pyarrow as pa

from clickloom.networks.examples import LocalEmbeddings


def test_lookup_does_not_retain_tokens_as_python_objects():
    num_tokens = 100_000
    embeddings = LocalEmbeddings(
        pa.table(
            {
                "table_name": ["a", "b"] * (num_tokens // 2),
                "token": list(map(str, range(num_tokens))),
            }
        )
    )
    tracemalloc.start()
    try:
        indices = embeddings.find("b", pa.array(["7", None, "8", "99999", "7", ""]))
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert list(indices) == [7, -1, -1, 99_999, 7, -1]
    assert retained_bytes < 20 * num_tokens
    assert not len(embeddings.find("b", pa.array([], pa.string())))
