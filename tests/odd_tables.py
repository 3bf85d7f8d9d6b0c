"""A small synthetic test dataset covering the data quality issues that the jobs must handle.

The log is skewed: one user accounts for a third of it. The data also includes nulls, duplicates,
conflicting rows, negative and 64-bit ids, pre-1970 timestamps, and zero, identical and large-norm
vectors.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

RANK = 6
HOT_USER = 7
USERS = [HOT_USER, -3, 2**62, *range(8, 30), 152, 164, *range(30, 70), *range(100, 150)]
BOOKS = [-5, 2**61, *range(2, 90)]
UNLOGGED_BOOK = 998
TEXTS = [
    None,
    None,
    None,
    "",
    " ",
    "Fine",
    "fine",
    "café",
    "café",
    "\uffee",
    "\U0001f4da",
]
HOUR = 3_600_000_000
FEED_START = 482_136 * HOUR

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def write_edge_case_tables(output_dir: Path, empty: bool = False) -> str:
    rng = np.random.default_rng(5)
    log = _with_duplicates(rng, _rows(rng, 12_000, -48 * HOUR))
    tables = {
        "interactions": log,
        "val_ratings": _make_held_out(rng),
        "test_ratings": _make_held_out(rng),
        "interaction_feed": _make_feed(rng, log),
        "user_map": _make_user_map(),
        **_make_model_side(rng, "user", [*USERS[:55], 999]),
        **_make_model_side(rng, "book", [*BOOKS[:70], UNLOGGED_BOOK]),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def _rows(rng: np.random.Generator, n: int, start_micros: int) -> pa.Table:
    def with_nulls(values: np.ndarray, dtype: pa.DataType) -> pa.Array:
        return pa.array(values, dtype, mask=rng.random(n) < 0.03)

    users = np.array(USERS)[(rng.random(n) ** 1.5 * len(USERS)).astype(int)]
    books = np.array(BOOKS)[(rng.random(n) ** 1.5 * len(BOOKS)).astype(int)]
    return pa.table(
        {
            "user_id": with_nulls(
                np.where(rng.random(n) < 1 / 3, HOT_USER, users), pa.int64()
            ),
            "book_id": with_nulls(books, pa.int64()),
            "is_read": with_nulls(rng.choice([1] * 12 + [0, 0, -1, 2], n), pa.int32()),
            "rating": with_nulls(
                rng.choice([-1, 0, 0, 1, 2, 3, 3, 4, 4, 5, 5, 9], n), pa.int32()
            ),
            "updated_at": with_nulls(
                start_micros + rng.integers(0, 24, n) * 12 * HOUR, TIMESTAMP_TYPE
            ),
            "review_text": pa.array(
                rng.choice(np.array(TEXTS, dtype=object), n), pa.string()
            ),
        }
    )


def _with_duplicates(rng: np.random.Generator, table: pa.Table) -> pa.Table:
    n = len(table)
    return table.take(rng.permutation(np.r_[np.arange(n), rng.integers(0, n, n // 10)]))


def _make_held_out(rng: np.random.Generator) -> pa.Table:
    table = _with_duplicates(rng, _rows(rng, 500, 0))
    for column in ("user_id", "is_read"):
        table = table.filter(table[column].is_valid())
    return table


def _make_feed(rng: np.random.Generator, log: pa.Table) -> pa.Table:
    table = pa.concat_tables([_rows(rng, 1_200, FEED_START), log.slice(0, 150)])
    logged_at = pa.array(
        FEED_START + rng.integers(0, 30, len(table)) * 12 * HOUR, TIMESTAMP_TYPE
    )
    table = table.add_column(0, "event_id", pa.array(rng.permutation(len(table)) - 5))
    events = _with_duplicates(rng, table.append_column("logged_at", logged_at))
    # After the second event, the hot user has rated every book in the model.
    last_book_event = (
        9_000,
        HOT_USER,
        UNLOGGED_BOOK,
        1,
        4,
        FEED_START,
        None,
        FEED_START,
    )
    second_event = pa.Table.from_pylist(
        [dict(zip(events.column_names, last_book_event))], events.schema
    )
    return pa.concat_tables([events[:1], second_event, events[1:]])


def _make_user_map() -> pa.Table:
    edge_cases = ["ann", "Ann", "ann ", None, "ann", "", "café", "café", "x" * 5_000]
    handles = [*edge_cases, *(f"reader{user}" for user in USERS[len(edge_cases) : -3])]
    return pa.table({"user_id": USERS[:-3], "user_handle": handles})


def _make_model_side(
    rng: np.random.Generator, side: str, ids: list[int]
) -> dict[str, pa.Table]:
    vectors = rng.normal(0.4, 0.7, (len(ids), RANK)).astype(np.float32)
    vectors[[3, 20]] = 0
    vectors[[5, 6, 30]] = vectors[4]
    vectors[9] *= 4
    indices = rng.permutation(len(ids))
    indices_with_orphan = np.where(np.arange(len(ids)) == 12, len(ids) + 7, indices)
    features = pa.array(list(vectors), pa.list_(pa.float32()))
    return {
        f"{side}_index": pa.table({"idx": indices, f"{side}_id": ids}),
        f"{side}_factors": pa.table({"id": indices_with_orphan, "features": features}),
    }
