"""Test SimHash clusters against a brute-force comparison of all fingerprint pairs."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from clickloom import runtime
from clickloom.llm import components, simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    random_text,
    table,
    split_words,
)


def fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def make_near_duplicate(seed):
    words = random_text(0, 400).split()
    words[random.Random(seed).randrange(400)] = f"edit{seed}"
    return " ".join(words)


ROWS = [
    (i, make_near_duplicate(i) if i % 3 else random_text(i, 30)) for i in range(1, 150)
]
ROWS += [
    *((200 + i, random_text(1, 50).upper()) for i in range(40)),
    (300, random_text(1, 50)),
    (301, random_text(2, 20_000)),
]
ROWS += [(None, random_text(1, 50)), (302, "two words"), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def expected():
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in ROWS]
    nodes = {value for _, value in fingerprints}
    component_by_node = connected_components(
        nodes,
        (
            pair
            for pair in combinations(nodes, 2)
            if (pair[0] ^ pair[1]).bit_count() <= 2
        ),
    )
    assert max(map(len, component_by_node.values())) > 20
    return [
        (
            doc_id,
            doc_hash,
            min(
                (
                    other_id
                    for other_id, value in fingerprints
                    if value in component_by_node[doc_hash] and other_id
                ),
                default=None,
            ),
        )
        for doc_id, doc_hash in fingerprints
    ]


@pytest.mark.parametrize("radius", range(7))
def test_bit_sliced_comparison_finds_exactly_the_pairs_within_hamming_radius(radius):
    rng = random.Random(radius)
    bits = [0, 1, 2, 17, 30, 31, 32, 45, 61, 62, 63]
    fingerprints = [
        0xA5A5A5A5A5A5A5A5 ^ sum(1 << bit for bit in rng.sample(bits, rng.randrange(9)))
        for _ in range(330)
    ]
    bucket_ends = np.repeat([1, 64, 66, 256, 330], [1, 63, 2, 190, 74])
    expected_pairs = [
        (i, j)
        for i in range(330)
        for j in range(i + 1, bucket_ends[i])
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]
    assert (
        expected_pairs
        and sorted(
            zip(
                *simhash.find_close_pairs(
                    np.array(fingerprints, np.uint64), bucket_ends, radius
                )
            )
        )
        == expected_pairs
    )


def test_clusters_are_exact_when_oversized_buckets_are_split(configured, expected):
    session = configured({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    actual = simhash.find_near_duplicates(
        table(session, ROWS), bucket_rows=12
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)


def test_deduplication_keeps_one_complete_row_per_cluster(spark, expected):
    docs = table(spark, ROWS)
    deduplicated = simhash.drop_near_duplicates(docs).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        row[0] for row in set(expected) if row[0] == row[2]
    )
    assert set(deduplicated) <= set(docs.collect())


def test_connected_components_of_long_path_and_star_graph(spark):
    path = random.Random(0).sample(range(-20, 20), 40)
    edges = [
        *pairwise(path),
        *((500, leaf) for leaf in range(400, 600)),
        (7000, 7001),
        (7001, 7000),
    ]
    component_by_node = connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = components.find_connected_components(
        runtime.create_small_dataframe(spark, edges, "a long, b long")
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (node, min(members))
        for node, members in component_by_node.items()
        if node != min(members)
    )


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(table(spark, [])).isEmpty()
