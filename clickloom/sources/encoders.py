"""Fitted token dictionaries and scaling ranges, persisted so that new data is encoded consistently."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clickloom import runtime
from clickloom.functions import sql
from clickloom.operators import encoding, fields, scaling
from clickloom.sources import outputs

UNSEEN = -1


@dataclass(frozen=True)
class FittedEncoders:
    """Token ids and vocabulary sizes for categorical columns, and scaling ranges for dense columns."""

    dictionary: encoding.TokenDictionary
    sizes: dict[str, int]
    ranges: scaling.Ranges

    @classmethod
    def fit(
        cls, rows: DataFrame, categories: Sequence[str], dense_columns: Sequence[str]
    ) -> FittedEncoders:
        """Index the values of ``categories`` in sorted order, and compute the min and max of ``dense_columns``."""
        (dictionary, sizes), ranges = runtime.run_concurrently(
            rows.sparkSession,
            lambda: encoding.fit_sorted(fields.stack(rows, categories), rows),
            lambda: scaling.fit_ranges(rows, dense_columns),
        )
        return cls(
            dictionary, {name: sizes.get(name, 0) for name in categories}, ranges
        )

    def save(self, folder: str) -> None:
        """Save a new version in ``folder``; readers load the previous version until it is committed."""
        pending_version = outputs.PendingVersion(
            self.dictionary.entries.sparkSession, folder
        )
        pending_version.add(self.dictionary.entries)
        pending_version.commit(
            report={"vocabulary_sizes": self.sizes, "ranges": self.ranges}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FittedEncoders:
        """The latest complete version in a folder, refused unless its dictionaries have the recorded sizes."""
        version = outputs.latest(spark, folder)
        entries_df = version.table(spark)
        metadata = version.manifest(spark)["report"]
        expected_sizes = metadata["vocabulary_sizes"]
        actual_sizes = dict(entries_df.groupBy("feature").count().collect())
        if mismatched_features := [
            name
            for name, size in expected_sizes.items()
            if actual_sizes.get(name, 0) != size
        ]:
            raise ValueError(
                f"{version.path} has incomplete dictionaries of {mismatched_features}"
            )
        return cls(
            encoding.TokenDictionary(entries_df),
            expected_sizes,
            {name: tuple(bounds) for name, bounds in metadata["ranges"].items()},
        )

    def encode(
        self,
        rows: DataFrame,
        keep: Sequence[str],
        categories: Sequence[str],
        dense_columns: Sequence[str],
    ) -> DataFrame:
        """Return the ``keep`` columns (key first), ``sparse_ids`` (``UNSEEN`` for unknown values) and ``dense_values``."""
        if missing_features := [
            *sorted(set(categories) - self.sizes.keys()),
            *sorted(set(dense_columns) - self.ranges.keys()),
        ]:
            raise ValueError(f"the encoders lack the features {missing_features}")
        input_df = runtime.spread(rows, keep[0]).select(
            *keep, *categories, *dense_columns
        )
        dense_values_expr = sql.array(
            scaling.scaled({name: self.ranges[name] for name in dense_columns})
        )
        encoded_df = self.dictionary.encode(
            input_df, keep[0], categories, default=UNSEEN
        )
        return encoded_df.selectExpr(
            *map(sql.name, keep), "sparse_ids", f"{dense_values_expr} AS dense_values"
        )
