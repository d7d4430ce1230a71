"""Run every query on empty tables and on small synthetic tables with ties, duplicates, nulls and malformed data."""

import datetime
import itertools
import json
import math
import random

import pytest

from macroloom.catalog import STANDARD_CATALOG
from macroloom.sources.tables import SCHEMAS
from tests.compare import assert_matches_sql
from tests.inputs import (
    NOON,
    document,
    write_tables,
    month,
    observation,
    payload,
    history_row,
    read_table_rows,
    workbook,
)
from tests.queries import QUERIES, SQL_STATEMENTS, prefetch_query_results

ENTITIES = ["a", "A", "a ", "", "ñ'\"{}"]
RUNS = [-(2**62), -1, 0, 7, 2**62, 2**62 + 1]
QUOTED = ["dolar_mep", "dolar_blue", "riesgo_pais"]
SERIES = (
    QUOTED
    + (
        "ipc_mensual ipc_interanual rem_interanual us_cpi reservas tc_mayorista tc_minorista badlar_tea "
        "banda_inferior banda_superior Reservas"
    ).split()
)
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -100.0,
    -150.0,
    1.0,
    1.0,
    2.0,
    2.5,
    3.0,
    4.0,
    5.0,
    40.0,
]
DATE_TEXTS = [
    None,
    "",
    "s/d",
    "2024-02-30",
    "2024-01",
    " 2024-01-31T10:00\n",
    "1999-12-31",
    "2-1-2024",
    "1-7-2025",
]
VALUE_TEXTS = [None, "", "1d", "NaN", "1,5", "1.500", "\xa07 ", "-2e1"]


def generate_edge_case_observations(rng: random.Random) -> list[dict]:
    dates = [
        None,
        "1999-12-31",
        "2030-01-01",
        *(f"2024-{m:02d}-{d:02d}" for m in (1, 2, 5) for d in (1, 2, 28)),
    ]
    arrival_times = [
        datetime.datetime(2024, 1, 31, 23, 59),
        datetime.datetime(2024, 3, 10, 2, 30),
        NOON,
    ]
    field_choices = (SERIES, dates, EDGE_CASE_NUMBERS, ENTITIES[:-1], RUNS)
    sources = ["paged", "primary", "fallback", "envelope"]
    unique_rows = [
        observation(
            *map(rng.choice, field_choices),
            seq,
            rng.choice(sources),
            rng.choice(arrival_times),
        )
        for seq in range(-700, 700)
    ]
    return unique_rows + unique_rows[:100] + unique_rows[:1] * 700


def generate_edge_case_history(rng: random.Random) -> list[dict]:
    monthly_rows = [
        history_row(
            series,
            month(offset),
            rng.choice(EDGE_CASE_NUMBERS[4:] if entity == "A" else EDGE_CASE_NUMBERS),
            entity,
        )
        for entity, series, offset in itertools.product(
            ENTITIES[1:], SERIES, range(-9, 15)
        )
        if entity == "A"
        or (
            rng.random() < 0.5
            and offset != len(entity)
            and len(series) != 6 + len(entity)
        )
    ]
    return monthly_rows + [
        {**row, "grain": "day"} for row in rng.sample(monthly_rows, 100)
    ]


def generate_edge_case_payloads(rng: random.Random) -> list[dict]:
    def make_records(date_field, value_field):
        dates = (
            DATE_TEXTS
            if rng.random() < 0.4
            else [None, "2024-01-31", "2024-01-02", "2031-01-01"]
        )
        pairs = [
            (rng.choice(dates), rng.choice([*VALUE_TEXTS, 1, 2.5, True]))
            for _ in range(rng.randrange(5))
        ]
        return [
            {date_field: date} | ({} if value == "" else {value_field: value})
            for date, value in pairs
        ]

    def make_response(source, feed, body, **keys):
        body = rng.choice(
            [body] * 12 + [json.dumps(body)[:-1], None, "<html>", "null", {}]
        )
        return payload(
            source, feed, body, status=rng.choice([200] * 8 + [None, 500]), **keys
        )

    responses = []
    for entity, run_id in itertools.product(ENTITIES, RUNS):
        keys = {"entity": entity, "run_id": run_id}
        responses.append(
            make_response(
                "envelope",
                "tasa_fed",
                {"refRates": make_records("effectiveDate", "percentRate")},
                **keys,
            )
        )
        for feed in QUOTED:
            value_header = "Valor" if feed == "riesgo_pais" else "Venta"
            matrix = [
                [value_header, "Fecha"],
                *(
                    [rng.choice(VALUE_TEXTS), rng.choice(DATE_TEXTS[5:])]
                    for _ in range(6)
                ),
                [],
            ]
            candidates = [
                make_response(
                    "primary", feed, make_records("fecha", value_header.lower()), **keys
                ),
                make_response("fallback", feed, matrix, **keys),
            ]
            responses += rng.sample(candidates, rng.choice([1, 2, 2]))
        feed = rng.choice(["35", "5", "999"])
        for offset in rng.sample([0, 3000, 6000, 10], 3):
            page_records = make_records("fecha", "valor") + [{}] * rng.choice(
                [0, 2998, 3000]
            )
            responses.append(
                make_response(
                    "paged",
                    feed,
                    {"results": [{"detalle": page_records}]},
                    page_offset=offset,
                    **keys,
                )
            )
    return responses + rng.sample(responses, 50)


def generate_edge_case_documents(rng: random.Random) -> list[dict]:
    def make_section():
        dates = [
            rng.choice([*DATE_TEXTS, *(f"{month(offset)}" for offset in range(9))])
            for _ in range(15)
        ]
        measures = rng.sample(
            ["m2", "m2_corriente", "rem_interanual", "riesgo_pais", "ipc_index"], 3
        )
        measure_values = {
            name: rng.choices(rng.choice([EDGE_CASE_NUMBERS, VALUE_TEXTS]), k=15)
            for name in measures
        }
        return rng.choice(
            [{"fecha": dates, **measure_values}] * 6
            + [{"fecha": dates[1:], **measure_values}, measure_values, {}, None]
        )

    bodies = [
        rng.choice(
            [{"mensual": make_section(), "diario": make_section()}] * 6
            + ["", "{", "[]"]
        )
        for _ in range(30)
    ]
    timestamps = [
        NOON,
        datetime.datetime(2024, 3, 10, 2, 30),
        datetime.datetime(2024, 3, 10, 3, 10),
    ]
    return [
        document(doc_id, body, rng.choice(ENTITIES), rng.choice(timestamps))
        for doc_id, body in enumerate(bodies)
    ]


def generate_edge_case_cells(rng: random.Random) -> list[dict]:
    headers = [
        "Year",
        "Year",
        "Jan",
        "Feb",
        "jan",
        " FECHA\n",
        "Superior menos inferior",
        "superior",
        "Causa",
        "ITCRM",
    ]
    cells = [
        {
            "sheet_id": sheet_id,
            "entity": "a",
            "layout": layout,
            "row_no": row_no,
            "col_no": col_no,
            "is_date": False,
        }
        | {
            "cell_text": rng.choice(
                headers if row_no <= 12 else ["2024", "2024.0", "2024.5", "999", "s/d"]
            )
        }
        for sheet_id, layout in enumerate(["cpi", "bands", "real_fx"] * 8)
        for row_no, col_no in itertools.product([2, 7, 12, 13, 20], range(1, 7))
        if rng.random() < 0.8
    ]
    return cells + rng.sample(cells, 100)


def generate_edge_case_tables(rng: random.Random) -> dict[str, list[dict]]:
    observations = generate_edge_case_observations(rng)
    requests = itertools.product(ENTITIES, RUNS, QUOTED, ["primary", "fallback"])
    attempts = [
        dict(
            zip(["entity", "run_id", "series", "source"], request),
            outcome=rng.choice(["ok", "error", "http_error"]),
        )
        for request in requests
        if rng.random() < 0.8
    ]
    text_cases = itertools.product(["iso", "local"], DATE_TEXTS, VALUE_TEXTS)
    raw_records = [
        row | dict(zip(["notation", "date_text", "value_text"], fields))
        for row, fields in zip(observations, text_cases)
    ]
    file_names = ["SeriesReport.xlsx", "seriesreport.XLSX", " SeriesReport.xlsx"]
    folders = ["downloads", "project", "bands"]
    return {
        "observations": observations,
        "series_history": generate_edge_case_history(rng),
        "payloads": generate_edge_case_payloads(rng),
        "snapshot_docs": generate_edge_case_documents(rng),
        "sheet_cells": generate_edge_case_cells(rng),
        "fetch_attempts": attempts * 2,
        "raw_records": raw_records * 2,
        "workbooks": [
            workbook(
                None, rng.choice(folders), n, *map(rng.choice, (ENTITIES, file_names))
            )
            for n in range(30)
        ],
        "snapshot_archive": generate_edge_case_documents(rng),
    }


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory, sample_dir):
    catalog_rows = [
        {**vars(series), "series": series.name} for series in STANDARD_CATALOG.series
    ]
    config_tables = {
        "series_catalog": catalog_rows,
        "header_rules": read_table_rows(sample_dir, "header_rules"),
    }
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        **generate_edge_case_tables(random.Random(7)),
        **config_tables,
    )


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    yield from prefetch_query_results(request, spark, odd_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    data_tables = dict.fromkeys(SCHEMAS.keys() - {"series_catalog", "header_rules"}, [])
    yield from prefetch_query_results(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"), **data_tables)
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(odd_results, odd_dir, name):
    assert_matches_sql(odd_results[name].result(), SQL_STATEMENTS[name], odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(empty_results, name):
    assert empty_results[name].result().num_rows == 0
