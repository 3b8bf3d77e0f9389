"""Small input tables with edge-case rows. All rows added here, including corrupted text, are synthetic test data."""

import random
import shutil
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickloom.sources import tables

TABLE_NAMES = [
    table.name for table in vars(tables).values() if isinstance(table, tables.Table)
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "-1",
    "0",
    "a",
    "A",
    "é",
    "é",
    "\U0001f600",
    "～",
    "it's",
    "a\\b",
    "10",
    "9",
    "x\n",
]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, -0.0, -7.5, 1.0, 10.0, 1000.0]
START = datetime(2024, 3, 5, tzinfo=timezone.utc)
SKEWED_USER_ID = 999_999


def read(data_dir, name) -> list[dict]:
    """Read a Parquet table as a list of row dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def write(output_dir, tables_by_name: dict[str, pa.Table]) -> str:
    """Write tables to a directory as Parquet and return its path."""
    Path(output_dir).mkdir(exist_ok=True)
    for name, table in tables_by_name.items():
        pq.write_table(table, Path(output_dir) / f"{name}.parquet")
    return str(output_dir)


def table_from_rows(data_dir, name, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the named table's schema."""
    return pa.Table.from_pylist(
        rows, pq.read_schema(Path(data_dir) / f"{name}.parquet")
    )


def copy_with_overrides(data_dir, output_dir, **rows: list[dict]) -> str:
    """Copy all tables to ``output_dir``, replacing the rows of the named ones, and return its path."""
    write(
        output_dir,
        {
            name: table_from_rows(data_dir, name, new_rows)
            for name, new_rows in rows.items()
        },
    )
    for name in set(TABLE_NAMES) - rows.keys():
        shutil.copyfile(
            Path(data_dir) / f"{name}.parquet", Path(output_dir) / f"{name}.parquet"
        )
    return str(output_dir)


def empty_tables(data_dir) -> dict[str, pa.Table]:
    """Return all tables with their rows removed, leaving the layer weight tables intact."""
    tables_by_name = {
        name: pq.read_table(Path(data_dir) / f"{name}.parquet") for name in TABLE_NAMES
    }
    return {
        name: table if "layer" in name else table.slice(0, 0)
        for name, table in tables_by_name.items()
    }


def with_edge_case_rows(data_dir) -> dict[str, pa.Table]:
    """Return the tables in ``data_dir`` with edge-case rows added and shuffled in."""
    rng, tables_by_name = random.Random(5), {}
    for name in TABLE_NAMES:
        tables_by_name[name] = pq.read_table(Path(data_dir) / f"{name}.parquet")
        if name in _ROW_GENERATORS:
            rows = tables_by_name[name].to_pylist()
            rows += list(_ROW_GENERATORS[name](rows, rng))
            rng.shuffle(rows)
            tables_by_name[name] = table_from_rows(data_dir, name, rows)
    return tables_by_name


def _make_ad_rows(rows, chance):
    yield {"impression_id": -(2**63), "label": 1}
    yield {**rows[0], "impression_id": 2**63 - 1}
    for i in range(40):
        categories = {
            column: chance.choice(EDGE_CASE_STRINGS)
            for column in chance.sample(tables.AD_CATEGORIES, 12)
        }
        dense_values = {
            column: chance.choice(EDGE_CASE_NUMBERS) for column in tables.AD_DENSE
        }
        label = chance.choice([0, 1, 1, None, 2, -1])
        yield {
            **rows[i],
            **categories,
            **dense_values,
            "impression_id": 10**6 + i,
            "label": label,
        }


def _make_record_rows(rows, chance):
    ids = [{"name": name, "int64_list": [7]} for name in tables.AD_CATEGORIES]
    floats = [
        {"name": name, "float_list": [1.0]} for name in (*tables.AD_DENSE, "label")
    ]
    variants = [
        None,
        [],
        [None],
        [*ids, *floats, None, {"name": None}, {"name": "C1"}],
        [*ids, *floats, ids[0]],
    ]
    variants += [
        [{"name": "c1", "int64_list": value}, *ids[1:], *floats]
        for value in (None, [], [None], [1000], [-1])
    ]
    variants += [
        [*ids, *floats[:-1], {"name": "label", "float_list": value}]
        for value in ([0.5], [nan], [1.0, 1.0])
    ]
    variants.append([ids[1], *ids[1:], *floats])
    for i, features in enumerate(variants):
        yield {
            "record_id": 10**6 + i,
            "file_set": chance.choice(["train", "test"]),
            "features": features,
        }
    for i, file_set in enumerate(["", "Train", "a/b"]):
        yield {"record_id": -1 - i, "file_set": file_set, "features": [*floats, *ids]}


def _make_mobile_rows(rows, chance):
    codes = [
        None,
        "",
        "2403",
        "240305",
        "2403051",
        "240305123",
        "24030512\n",
        "２4030512",
        "00000100",
        "24030507",
    ]
    for i, code in enumerate(codes * 3):
        strings = {
            column: chance.choice(EDGE_CASE_STRINGS)
            for column in ("site_id", "app_id", "device_id", "device_model")
        }
        row = {
            **rows[i],
            **strings,
            "id": f"9999999999999999{i:04d}",
            "hour_code": code,
        }
        row.update(
            click=chance.choice([0, 1, 1, None, 3]),
            c20=chance.choice([None, -1, 9, 10]),
        )
        yield from [row] * chance.choice([1, 1, 3])
    yield {"id": ""}


def _make_rating_rows(rows, chance):
    genre_lists = [None, "", "|", "0", "0|0", "a|a|A", " a|b||c|d|e|f|g|0", "é|é"]
    for i, genres in enumerate(genre_lists * 2):
        strings = {
            "gender": chance.choice(EDGE_CASE_STRINGS),
            "zip": chance.choice(EDGE_CASE_STRINGS),
            "genres": genres,
        }
        numbers = {
            "age": chance.choice([None, -1, 18, 100]),
            "user_id": chance.choice([None, -5, 2**62 + i]),
        }
        yield {**rows[i], **strings, **numbers, "rating_id": -i - 1}
    yield {"rating_id": 10**6}


def _make_vocabulary_rows(rows, chance):
    lines = [
        None,
        "",
        ",",
        "5,",
        "6,",
        "005,",
        "7,-1",
        "8,a",
        "8,A",
        "9,a,b",
        "1" * 19 + ",z",
        " 1,x",
        "٣,x",
        "4,x\n",
    ]
    for offset, feature in enumerate(["age", "genres", "site_id", "unused"]):
        for i, line in enumerate(lines):
            yield {
                "line_no": 10**6 + 100 * offset + i,
                "feature": feature,
                "line": line,
            }


def _make_census_rows(rows, chance):
    fields = next(
        parts
        for row in rows
        if len(parts := (row["line"] or "").split(",")) == 43 and parts[1].isdigit()
    )
    lines = [None, "", "," * 42, "," * 43]
    for field_index in (1, 3, 4):
        for text in (
            "",
            "-0",
            "0.0",
            "-1",
            "007",
            "2.50",
            "1e3",
            " 4",
            "4.",
            ".4",
            "٣",
            "5\n",
        ):
            lines.append(
                ",".join([*fields[:field_index], text, *fields[field_index + 1 :]])
            )
    yield from ({"line_no": 10**6 + i, "line": line} for i, line in enumerate(lines))


def _make_behavior_rows(rows, chance):
    """Generate a skewed user with over a third of all events.

    Covers tied timestamps, gaps around the 30-minute session timeout, a long session and a long run without clicks.
    """
    event_time = START
    for i in range(600):
        gap_seconds = (
            [0, 1, 60] if 200 < i < 420 else [0, 0, 5, 900, 1799, 1800, 1801, 7200]
        )
        event_time += timedelta(seconds=chance.choice(gap_seconds))
        row = {
            **chance.choice(rows),
            "event_id": 10**6 + i * 7919 % 1000,
            "user_id": SKEWED_USER_ID,
        }
        row.update(
            event_time=event_time,
            click=0 if 440 < i < 560 else chance.choice([1, 1, 1, 0, None, 2]),
        )
        if i % 9 == 0:
            row[chance.choice(["item_id", "cate_id", "gender"])] = chance.choice(
                [None, 0, -1]
            )
        if i % 50 == 0:
            row[chance.choice(["user_id", "event_time"])] = None
        yield from [
            {**row, "pay_score": chance.choice([0.25, 0.5, None, nan, inf])}
        ] * chance.choice([1, 1, 1, 2])


def _make_catalog_rows(rows, chance):
    vector = [0.5 - 0.125 * i for i in range(8)]
    yield {
        "item_id": 0,
        "cate_id": 3,
        "item_vec": vector,
        "pic_vec": [1.0, 2.0, nan, 4.0, 5.0],
    }
    yield {
        "item_id": -1,
        "cate_id": None,
        "item_vec": vector[::-1],
        "pic_vec": [1.0, None, 3.0, 4.0, 5.0],
    }


def _make_sample_rows(rows, chance):
    item_ids = [None, 0, -1, 10**9, *(row["item_id"] for row in rows[:12])]

    def random_list(choices):
        return chance.choice(
            [
                None,
                *(
                    [chance.choice(choices) for _ in range(n)]
                    for n in (0, 1, 3, 20, 20, 45)
                ),
            ]
        )

    for i in range(60):
        yield {
            **rows[i],
            "sample_id": 10**6 + i,
            "item_id": chance.choice(item_ids),
            "cate_id": chance.choice([None, 0, 2, 41]),
            "pay_score": chance.choice([0.5, None, nan, -inf]),
            "hist_item_id": random_list(item_ids),
            "hist_cate_id": random_list([None, 0, 1, 2, 3, 4, 5, 41]),
            "hist_weight": random_list([None, nan, inf, -900.0, 900.0, 0.5, 1.0]),
            "neg_hist_item_id": random_list(item_ids),
            "seq_length": chance.choice([None, -3, 0, 1, 2, 7, 20, 2**31 - 1]),
        }
    yield {"sample_id": -1, "label": 0}
    yield {
        **rows[0],
        "sample_id": 2**40,
        "hist_item_id": item_ids * 20,
        "seq_length": 300,
    }


def _make_prediction_rows(rows, chance):
    preds = [
        None,
        nan,
        inf,
        -0.0,
        0.0,
        1.0,
        1.5,
        -0.1,
        0.5,
        0.5,
        1 / 199,
        57 / 199,
        198 / 199,
    ]
    for i in range(200):
        row = {
            "prediction_id": 10**6 + i,
            "model_name": chance.choice([None, "", "m", "M"]),
            "task": chance.choice(["ctr", "ctr", "ctcvr", "rating", "CTR", None]),
            "label": chance.choice([0.0, 0.0, 1.0, 1.0, -1.0, nan, None]),
            "pred": chance.choice(preds),
            "sample_weight": chance.choice(EDGE_CASE_NUMBERS),
            "served_at": chance.choice(
                [
                    None,
                    *(START + timedelta(minutes=m) for m in (0, 29, 31, 60, -(10**8))),
                ]
            ),
            "logged_at": START,
        }
        yield from [row] * chance.choice([1, 1, 4])


def _make_embedding_rows(rows, chance):
    existing_keys = {(row["table_name"], row["token"]) for row in rows}
    dims = {
        "ad/c1": 4,
        "ad/c2": 4,
        "mobile/site_id": 16,
        "mixture/app_id": 8,
        "pair/app_id/site_id": 4,
    }
    for table, dim in {**dims, "shop/cate_id": 4, "shop/gender": 4}.items():
        for token in ("", " ", "-1", "0", "A", "é", "it's"):
            if (table, token) not in existing_keys:
                embedding = [chance.uniform(-1, 1) for _ in range(dim)]
                yield {
                    "table_name": table,
                    "token": token,
                    "linear_weight": chance.random(),
                    "embedding": embedding,
                }


_ROW_GENERATORS = {
    "ad_log": _make_ad_rows,
    "example_records": _make_record_rows,
    "mobile_log": _make_mobile_rows,
    "movie_ratings": _make_rating_rows,
    "vocabulary_lines": _make_vocabulary_rows,
    "census_lines": _make_census_rows,
    "behavior_log": _make_behavior_rows,
    "item_catalog": _make_catalog_rows,
    "history_samples": _make_sample_rows,
    "served_predictions": _make_prediction_rows,
    "embedding_weights": _make_embedding_rows,
}
