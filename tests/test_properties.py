"""Property-based tests. Each example contains several entities, which must not affect each other."""

import itertools
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from macroloom.catalog import STANDARD_CATALOG
from macroloom.operators import windows
from macroloom.operators.history import upsert_history
from macroloom.operators.series import fill_series
from macroloom.sources import snapshots
from macroloom.sources.responses import explode_records, parse_responses
from macroloom.sources.tables import SCHEMAS, create_empty_table
from tests.inputs import month, observation, payload, rows

few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


def panel_strategy(value_strategy):
    """Return a strategy that maps several entities to lists of up to eight nullable values."""
    values = st.lists(st.none() | value_strategy, min_size=1, max_size=8)
    return st.dictionaries(st.text(max_size=3), values, min_size=4, max_size=12)


def create_panel_df(spark, values_by_entity: dict[str, list]):
    panel_rows = [
        (entity, month(offset), x)
        for entity, values in values_by_entity.items()
        for offset, x in enumerate(values)
    ]
    return spark.createDataFrame(panel_rows, "entity string, period date, value double")


@few_examples
@given(panel_strategy(st.floats(-90, 500)))
def test_price_index_compounds_rates_and_ends_at_one(spark, rates):
    index_rows = rows(
        create_panel_df(spark, rates).withColumn(
            "value", windows.chain_index_to_last("value")
        )
    )
    for entity, entity_rows in itertools.groupby(index_rows, key=lambda row: row[0]):
        levels = list(
            itertools.accumulate(
                rates[entity][1:],
                lambda acc, rate: acc * (1 + (rate or 0) / 100),
                initial=1,
            )
        )
        values = [row[2] for row in entity_rows]
        assert (
            values == approx([level / levels[-1] for level in levels])
            and values[-1] == 1
        )


@few_examples
@given(panel_strategy(st.floats(-9, 9)))
def test_fill_series_is_idempotent(spark, values_by_series):
    filled_df = fill_series(
        create_panel_df(spark, values_by_series).selectExpr(
            "'a' AS entity", "entity AS series", "period", "value"
        )
    )
    assert filled_df.count() == len(values_by_series) * max(
        map(len, values_by_series.values())
    )
    assert rows(fill_series(filled_df).drop("filled_from")) == rows(
        filled_df.drop("filled_from")
    )


@few_examples
@given(panel_strategy(st.floats(allow_nan=False, allow_infinity=False)))
def test_panel_round_trips_through_snapshot_document(spark, values_by_entity):
    panel_df = create_panel_df(spark, values_by_entity)
    parsed_df = snapshots.read_snapshot(
        snapshots.parse_sections(
            snapshots.render_documents(panel_df, panel_df.limit(0))
        )
    )
    assert rows(parsed_df, "entity", "period", "value") == rows(panel_df)


@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["m2", "riesgo_pais"]),
            st.sampled_from([None, "2024-01-02", "2024-01-31"]),
            st.none() | st.floats(-9, 9),
            st.sampled_from("ab"),
            st.integers(1, 3),
        ),
        min_size=20,
    )
)
def test_upserting_overlapping_batches_matches_single_batch(spark, records):
    observation_rows = [observation(*record) for record in records]

    def upsert_batches(*batches):
        history_df = create_empty_table(spark, "series_history")
        for batch in batches:
            history_df = upsert_history(
                history_df,
                spark.createDataFrame(batch, SCHEMAS["observations"]),
                STANDARD_CATALOG,
            )
        return rows(history_df)

    assert upsert_batches(
        observation_rows[8:], observation_rows[:12], observation_rows[::3]
    ) == upsert_batches(observation_rows)


@few_examples
@given(
    st.lists(
        (
            st.floats(allow_nan=False, allow_infinity=False) | st.integers() | st.text()
        ).map(json.dumps)
    )
)
def test_malformed_element_does_not_affect_other_records(spark, json_values):
    json_values = [*json_values, "840.0", "1.50", "1e3", "true", "null", "[1]"]
    elements_by_source = {
        "primary": [
            f'{{"fecha": "2024-01-02", "venta": {text}}}' for text in json_values
        ],
        "fallback": [
            '["Fecha", "Venta"]',
            *(f'["2-1-2024", {text}]' for text in json_values),
        ],
    }
    malformed_cases = [
        ["null"],
        ["3"],
        [json.dumps('["2-1-2024", 7]')],
        ['{"a": 1, "a": 2}', "[[]]"],
    ]
    responses = [
        payload(
            source,
            "dolar_mep",
            f"[{','.join(elements + malformed_elements)}]",
            run_id=run_id,
        )
        for source, elements in elements_by_source.items()
        for run_id, malformed_elements in enumerate([[], *malformed_cases])
    ]
    records_df = explode_records(
        parse_responses(spark.createDataFrame(responses, SCHEMAS["payloads"]))
    )
    actual = rows(
        records_df.filter("obs_date IS NOT NULL"),
        "run_id",
        "source",
        "record_no",
        "value",
    )
    baseline = [row[1:] for row in actual[: 2 * len(json_values)]]
    assert [row[1:] for row in actual] == baseline * 5 and (
        "fallback",
        len(json_values) - 5,
        8400.0,
    ) in baseline
