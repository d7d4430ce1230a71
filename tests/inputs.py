"""Builders for small input tables. All entities, values and malformed strings in the tests are synthetic."""

import datetime
import itertools
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from macroloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
NOON = datetime.datetime(2025, 6, 30, 12)

_seq_counter = itertools.count(1)


def day(text: str | None) -> datetime.date | None:
    """Parse `YYYY-MM-DD` as a date, or `YYYY-MM` as the first day of that month."""
    return text and datetime.date.fromisoformat(f"{text}-01"[:10])


def month(offset: int, start: str = "2023-01") -> datetime.date:
    """Return the first day of the month `offset` months after `start`."""
    year, month_index = divmod(day(start).year * 12 + day(start).month - 1 + offset, 12)
    return datetime.date(year, month_index + 1, 1)


def observation(
    series, date, value, entity="a", run_id=1, seq=None, source="paged", landed_at=NOON
) -> dict:
    """Build an `observations` row. By default, `seq` auto-increments so rows arrive in creation order."""
    seq = next(_seq_counter) if seq is None else seq
    keys = {
        "entity": entity,
        "series": series,
        "source": source,
        "run_id": run_id,
        "seq": seq,
    }
    return {**keys, "obs_date": day(date), "value": value, "landed_at": landed_at}


def history_row(series, period, value, entity="a", grain="month") -> dict:
    """Build a `series_history` row."""
    return {
        "entity": entity,
        "grain": grain,
        "series": series,
        "period": day(str(period)),
        "value": value,
    }


def monthly_history_rows(series, values, entity="a", start="2023-01") -> list[dict]:
    """Build `series_history` rows for consecutive months."""
    return [
        history_row(series, month(offset, start), value, entity)
        for offset, value in enumerate(values)
    ]


def payload(
    source, feed, body, entity="a", run_id=1, page_offset=0, status=200, fetched_at=NOON
) -> dict:
    """Build a `payloads` row, serializing `body` to JSON unless it is a string or None."""
    body = body if body is None or isinstance(body, str) else json.dumps(body)
    keys = {
        "entity": entity,
        "source": source,
        "feed": feed,
        "run_id": run_id,
        "page_offset": page_offset,
    }
    return {**keys, "fetched_at": fetched_at, "status": status, "body": body}


def paged_response(feed, records, **fields) -> dict:
    """Build a paginated response from (date, value) pairs."""
    detail = [{"fecha": date, "valor": value} for date, value in records]
    return payload("paged", feed, {"results": [{"detalle": detail}]}, **fields)


def workbook(
    content,
    folder,
    file_id=1,
    entity="a",
    file_name="SeriesReport-1.xlsx",
    modified_at=NOON,
) -> dict:
    """Build a `workbooks` row."""
    keys = {
        "file_id": file_id,
        "entity": entity,
        "folder": folder,
        "file_name": file_name,
    }
    return {**keys, "modified_at": modified_at, "content": content}


def document(doc_id, body, entity="a", saved_at=None) -> dict:
    """Build a `snapshot_docs` row. By default, `saved_at` increases with `doc_id`."""
    saved_at = saved_at or NOON + datetime.timedelta(days=doc_id)
    body = body if isinstance(body, str) else json.dumps(body)
    return {"doc_id": doc_id, "entity": entity, "saved_at": saved_at, "body": body}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append the given rows to each named table as one Parquet file, and return the folder path."""
    for name, records in tables.items():
        fields = (field.split() for field in SCHEMAS[name].split(","))
        schema = pa.schema(
            (col_name, ARROW_TYPES[data_type]) for col_name, data_type in fields
        )
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_dir / f"part-{next(_seq_counter)}.parquet",
        )
    return str(folder)


def read_table_rows(data_dir: Path, name: str) -> list[dict]:
    """Read a table from `data_dir` as a list of dicts."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def column(df: DataFrame, name: str, order_by: str = "period") -> list:
    """Collect one column's values, sorted by the `order_by` column."""
    return [value for _, value in rows(df, order_by, name)]
