"""Tests for fitting encoders on earlier rows, saving them, and applying them to new rows."""

import pyarrow.parquet as pq
import pytest

from clickloom.sources import outputs, tables
from clickloom.sources.encoders import FittedEncoders
from tests.support import odd_tables
from tests.support.results import JOBS

# The encoders are fitted on the first four rows, where i1 ranges from 0 to 8 and i2 is constant.
AD_ROWS = [
    (1, 2.0, 5.0, "b"),
    (2, None, 5.0, None),
    (3, 8.0, 5.0, "B"),
    (4, 4.0, 5.0, "b"),
    (5, 12.0, 2.0, "new"),
]


@pytest.fixture(scope="module")
def data_dir(tiny_dir, tmp_path_factory):
    rows = [
        dict(zip(("impression_id", "i1", "i2", "c1"), row)) for row in reversed(AD_ROWS)
    ]
    return odd_tables.copy_with_overrides(
        tiny_dir, tmp_path_factory.mktemp("ads"), ad_log=rows
    )


def select_encoded_features(encoded_df):
    return encoded_df.orderBy("impression_id").selectExpr(
        "sparse_ids[0]", "unseen_count", "slice(dense_values, 1, 2)"
    )


def test_saved_encoders_encode_new_rows_without_refitting(
    spark, strained, data_dir, tmp_path
):
    encoded_df = JOBS["saved_encoders_apply"](spark, data_dir, str(tmp_path))
    expected = [
        (2, 0, [0.25, 0]),
        (0, 0, [0, 0]),
        (1, 0, [1, 0]),
        (2, 0, [0.5, 0]),
        (-1, 1, [1.5, -3]),
    ]
    assert select_encoded_features(encoded_df).collect() == expected
    assert encoded_df.filter("is_later").select("impression_id").collect() == [(5,)]

    encoders_dir = str(tmp_path / "encoders")
    assert (
        select_encoded_features(
            JOBS["encode_new_ads"](strained, data_dir, encoders_dir=encoders_dir)
        ).collect()
        == expected
    )
    assert len(outputs.list_versions(spark, encoders_dir)) == 1


def test_rejects_encoders_with_missing_features_or_entries(spark, data_dir, tmp_path):
    FittedEncoders.fit(tables.AD_LOG.read(spark, data_dir), ["c1"], ["i1"]).save(
        str(tmp_path)
    )
    with pytest.raises(ValueError, match="lack the features"):
        JOBS["encode_new_ads"](spark, data_dir, encoders_dir=str(tmp_path))

    part_file = max(
        tmp_path.rglob("*.parquet"), key=lambda path: pq.read_metadata(path).num_rows
    )
    part_file.unlink()
    with pytest.raises(ValueError, match="incomplete"):
        FittedEncoders.load(spark, str(tmp_path))
