"""Test that mixtures stay within one block of their target shares at every slot and account for every word."""

import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

import corpus_pipeline
from clickloom.llm import mixing, queries
from tests.llm.corpus import EDGE_CASE_ROWS, table, split_words

ROWS = [
    (i, "w " * (i * 7 % 23), ["hot", "hot", "hot", "a", "b", None][i % 6])
    for i in range(240)
]
ROWS += [(500, "w " * 3000, "hot"), (501, "", "wordless"), *EDGE_CASE_ROWS]


def assert_fair(schedule, shares):
    block_counts = Counter()
    for n_slots, source in enumerate(schedule, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - share * n_slots) < 1
            for name, share in shares.items()
        )


def source_by_slot(segments):
    scheduled = [segment for segment in segments if segment.slot is not None]
    assert all(
        segment.release <= segment.slot < segment.deadline for segment in scheduled
    )
    assignments = sorted(
        {
            (segment.slot, segment.source, segment.epoch, segment.block)
            for segment in scheduled
        },
        key=lambda item: item[0],
    )
    assert [slot for slot, *_ in assignments] == list(range(len(assignments)))
    return [source for _, source, *_ in assignments]


@pytest.mark.parametrize("seed", range(20))
def test_schedule_stays_within_one_block_of_target_shares(seed):
    rng = random.Random(seed)
    weights = [rng.choice([1, 1, 2, 7, 60, 200]) for _ in range(rng.randint(1, 12))]
    schedule = [source for source, _ in mixing.earliest_deadline_first(weights)]
    assert_fair(
        schedule * 2,
        {
            source: Fraction(weight, sum(weights))
            for source, weight in enumerate(weights)
        },
    )


def test_converts_weights_to_integers_and_breaks_ties_by_name():
    weights = mixing.to_integer_weights({"b": 0.3, "c": 0, "a": 0.3, None: 0.4})
    assert list(weights.items()) == [(None, 4), ("a", 3), ("b", 3)]
    assert mixing.to_integer_weights({"a": 1 / 3, "b": 2 / 3}) == {"a": 1, "b": 2}
    assert mixing.to_integer_weights({"a": 1, "b": 1e-12}) == {"a": 10**12, "b": 1}
    assert [source for source, _ in mixing.earliest_deadline_first([1, 1, 1])] == [
        0,
        1,
        2,
    ]
    with pytest.raises(ValueError):
        mixing.to_integer_weights({"a": -1})


def test_default_mixture_downsamples_only_largest_source_and_preserves_rows(
    spark, strained
):
    segments = mixing.interleave(table(spark, ROWS), block_words=16).collect()
    schedule = source_by_slot(segments)
    assert_fair(
        schedule,
        {
            source: Fraction(blocks, len(schedule))
            for source, blocks in Counter(schedule).items()
        },
    )
    assert {
        segment.source
        for segment in segments
        if segment.slot is None and segment.n_words
    } == {"hot"}
    assert {segment.epoch for segment in segments} == {0} and {
        segment.size for segment in segments
    } == {"other"}

    assert Counter(
        segment.doc_id for segment in segments if segment.first_word == 0
    ) == Counter(row[0] for row in ROWS)
    positions_by_source = defaultdict(list)
    for segment in segments:
        positions_by_source[segment.source] += range(
            16 * segment.block + segment.offset,
            16 * segment.block + segment.offset + segment.n_words,
        )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_source.values()
    )
    total_words = sum(len(split_words(row[1])) for row in ROWS)
    assert sum(map(len, positions_by_source.values())) == total_words
    assert sum(
        segment.n_words for segment in segments if segment.slot is not None
    ) == pytest.approx(0.8 * total_words, rel=0.02)

    assert Counter(
        mixing.interleave(table(strained, ROWS, 7), block_words=16).collect()
    ) == Counter(segments)


def test_explicit_weights_upsample_small_sources_and_exclude_unlisted_sources(spark):
    weights = {"a": 0.5, "hot": 0.2, None: 0.1, "absent": 0.2}
    segments = mixing.interleave(
        table(spark, ROWS), weights, volume=1.5, block_words=16
    ).collect()
    schedule = source_by_slot(segments)
    assert_fair(
        schedule,
        {"a": Fraction(5, 8), "hot": Fraction(2, 8), None: Fraction(1, 8), "b": 0},
    )
    assert 16 * len(schedule) == pytest.approx(
        1.5 * sum(len(split_words(row[1])) for row in ROWS), rel=0.02
    )
    doc_counts = Counter(
        segment.doc_id
        for segment in segments
        if segment.source == "a" and segment.first_word == 0 and segment.n_words
    )
    assert (
        min(doc_counts.values()) > 5
        and max(doc_counts.values()) - min(doc_counts.values()) <= 1
    )


def test_multi_range_mixture_matches_single_range_without_upsampling(spark, configured):
    segments = mixing.interleave(
        table(configured({mixing.RANGE_SLOTS.key: 16}), ROWS), block_words=16
    ).collect()
    assert Counter(segments) == Counter(
        mixing.interleave(table(spark, ROWS), block_words=16).collect()
    )
    assignments = {
        (segment.slot, segment.source, segment.block)
        for segment in segments
        if segment.slot is not None
    }
    assert {segment.epoch for segment in segments} == {0} and len(
        {slot for slot, *_ in assignments}
    ) == len(assignments) > 10 * 16
    assert all(
        segment.release <= segment.slot < segment.deadline
        for segment in segments
        if segment.slot is not None
    )


@pytest.mark.parametrize("length", [1, 2, 7, 50])
def test_concatenated_ranges_match_full_schedule(length):
    rng = random.Random(length)
    for _ in range(100):
        weights = [
            rng.choice([1, 1, 2, 3, 7, 31, 60, 200]) for _ in range(rng.randint(1, 12))
        ]
        schedule, pending = [], []
        for slots in (range(start, start + length) for start in range(0, 700, length)):
            schedule += mixing.earliest_deadline_first(weights, slots, pending)
            pending = mixing._get_pending_sources(
                weights, slots.stop, pending, *mixing._compute_carryover(weights, slots)
            )
        assert schedule == list(mixing.earliest_deadline_first(weights, range(700)))


def test_large_mixture_stays_within_one_block_and_fully_includes_small_sources(spark):
    sizes = {"hot": 450_000, "a": 40_001, "b": 1_234, "c": 5, "d": 2}
    rows = [
        (offset, "w " * min(size - offset, 5000), name)
        for name, size in sizes.items()
        for offset in range(0, size, 5000)
    ]
    segments = mixing.interleave(table(spark, rows), block_words=1, keep=["source"])
    scheduled = (
        segments.filter("slot IS NOT NULL")
        .select("slot", "source")
        .toArrow()
        .sort_by("slot")
        .to_pydict()
    )
    target_counts = sizes | {"hot": 351_752}
    assert Counter(scheduled["source"]) == target_counts
    total_slots = sum(target_counts.values())
    block_counts = Counter()
    assert scheduled["slot"] == list(range(total_slots))
    for n_slots, source in enumerate(scheduled["source"], 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] * total_slots - target * n_slots) < total_slots
            for name, target in target_counts.items()
        )


@pytest.mark.parametrize("sources", ["a", "abc"])
def test_balanced_corpus_is_not_downsampled(spark, tmp_path, sources):
    docs = table(
        spark, [(i, "w " * 1024, sources[i % len(sources)]) for i in range(30)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        segment.slot
        for segment in queries.source_mixture(spark, str(tmp_path)).collect()
    } == set(range(30))
    assert sorted(
        row.doc_id for row in corpus_pipeline.mix_sources(spark, docs, "").collect()
    ) == list(range(30))


@pytest.mark.parametrize(
    "weights, blocks", [({"a": 3, "b": 1}, (30, 10)), ({"a": 2, "b": 1}, (20, 10))]
)
def test_default_volume_is_derived_from_weights(spark, weights, blocks):
    segments = mixing.interleave(
        table(spark, [(1, "w " * 30, "a"), (2, "w " * 10, "b")]), weights, block_words=1
    )
    assert Counter(source_by_slot(segments.collect())) == dict(zip("ab", blocks))


def test_schedules_nothing_when_all_weighted_sources_are_missing(spark):
    segments = mixing.interleave(
        table(spark, [(1, "w w", "a")]), {"absent": 1}, volume=1
    )
    assert segments.select("n_words", "weight", "slot").collect() == [(2, 0, None)]


def test_handles_empty_input_and_null_text(spark):
    assert mixing.interleave(table(spark, [])).isEmpty()
    assert mixing.interleave(table(spark, [(1, None)])).select(
        "n_words", "slot"
    ).collect() == [(0, None)]
