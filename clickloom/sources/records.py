"""Training records: named features, each a list of 64-bit integers or of floats."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from clickloom.functions import sql, vectors


@dataclass(frozen=True)
class RecordSchema:
    """The required features of a record; each must appear exactly once, with exactly one value.

    IDs must be in ``0..id_limit-1``, dense values must be finite, and the label must be 0 or 1.
    """

    ids: tuple[str, ...]
    dense: tuple[str, ...]
    label: str = "label"
    id_limit: int = 2**63 - 1

    def to_columns(self, df: DataFrame, *keep: str) -> DataFrame:
        """Expand ``sparse_ids``, ``dense_values`` and ``label`` into one typed column per feature."""
        return df.selectExpr(
            *map(sql.name, keep),
            *(
                f"bigint(sparse_ids[{index}]) AS {sql.name(name)}"
                for index, name in enumerate(self.ids)
            ),
            *(
                f"float(dense_values[{index}]) AS {sql.name(name)}"
                for index, name in enumerate(self.dense)
            ),
            f"float(label) AS {sql.name(self.label)}",
        )

    def from_columns(self, df: DataFrame, *keep: str) -> DataFrame:
        """Pack the feature columns back into arrays; the inverse of ``to_columns``."""
        return df.selectExpr(
            *map(sql.name, keep),
            f"array({sql.names(self.ids)}) AS sparse_ids",
            f"array({sql.names(self.dense)}) AS dense_values",
            f"{sql.name(self.label)} AS label",
        )

    def parse(self, df: DataFrame) -> DataFrame:
        """Parse the ``features`` array, adding ``status``, ``sparse_ids``, ``dense_values`` and ``label``.

        ``status`` is the first of ``bad_names``, ``bad_shape`` and ``bad_value`` that applies, otherwise
        ``ok``. Parsed values are null for invalid records. Features not in the schema are ignored.
        """
        float_names = (*self.dense, self.label)
        names = (*self.ids, *float_names)

        def build_values_expr(feature_names: tuple[str, ...], value_field: str) -> str:
            index_expr = "int(array_position(_names, name)) - 1"
            return f"transform({sql.array(map(sql.text, feature_names))}, name -> get(features, {index_expr}).{value_field})"

        # If the count of known names matches the schema and there are no duplicates, each occurs exactly once.
        known_names_expr = f"filter(_names, name -> {sql.is_in('name', names)})"
        has_single_value = "list -> array_size(list) <=> 1 AND get(list, 0) IS NOT NULL"
        status_expr = f"""CASE
            WHEN NOT array_size(_known) <=> {len(names)} OR size(array_distinct(_known)) < {len(names)} THEN 'bad_names'
            WHEN NOT (forall(_ids, {has_single_value}) AND forall(_floats, {has_single_value})) THEN 'bad_shape'
            WHEN array_min(flatten(_ids)) < 0 OR array_max(flatten(_ids)) >= {self.id_limit}L
                OR NOT {vectors.is_valid_vector('flatten(_floats)', len(float_names))}
                OR _floats[{len(self.dense)}][0] NOT IN (0, 1) THEN 'bad_value'
            ELSE 'ok' END"""
        # Use a generator so the names are computed once per record instead of once per feature.
        validated_df = (
            df.selectExpr(
                "*",
                "explode(array(transform(features, feature -> feature.name))) AS _names",
            )
            .selectExpr(
                "*",
                f"{build_values_expr(self.ids, 'int64_list')} AS _ids",
                f"{build_values_expr(float_names, 'float_list')} AS _floats",
            )
            .selectExpr("*", f"{known_names_expr} AS _known")
            .selectExpr("*", f"{status_expr} AS status")
        )
        return validated_df.selectExpr(
            "* EXCEPT (_names, _known, _ids, _floats)",
            "if(status = 'ok', flatten(_ids), NULL) AS sparse_ids",
            f"if(status = 'ok', slice(flatten(_floats), 1, {len(self.dense)}), NULL) AS dense_values",
            f"if(status = 'ok', _floats[{len(self.dense)}][0], NULL) AS label",
        )
