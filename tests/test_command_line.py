"""Tests for running jobs by name from the command line."""

import pytest

from clickloom.__main__ import main
from clickloom.sources import outputs
from tests.support.results import JOBS


def test_job_writes_to_output_directory(spark, tiny_dir, tmp_path):
    main(["ad_features_hashed", tiny_dir, str(tmp_path), "buckets=3"])
    assert (
        outputs.read_table(spark, str(tmp_path / "encoded"))
        .selectExpr("max(array_max(buckets))")
        .first()[0]
        == 2
    )


def test_job_without_outputs_writes_result_table(spark, tiny_dir, tmp_path):
    main(["vocabulary_sizes", tiny_dir, str(tmp_path)])
    assert outputs.read_table(spark, str(tmp_path / "result")).count() == 26


@pytest.mark.parametrize(
    "arguments",
    [
        "no_such_job a b",
        "rating_train a b depth=3",
        "rating_train a b settings.epochs=0",
        "score_with_model a b",
    ],
)
def test_invalid_arguments_exit_with_usage_message(arguments, capsys):
    with pytest.raises(SystemExit):
        main(arguments.split())
    assert "usage" in capsys.readouterr().err


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())
