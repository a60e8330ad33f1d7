import math
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ebbline.functions import clock
from ebbline.functions.distributions import student_t_two_sided_p_value
from ebbline.functions.events import (
    EVENT_SORT_KEY,
    extract_state,
    parse_account_id,
    seeded_uniform,
)
from ebbline.functions.formulas import (
    clip,
    derive_columns,
    number,
    quote_identifier,
    sigmoid,
)
from tests import made_up


def evaluate(spark, expr, data_type, values):
    df = made_up.make_df(spark, [{"x": value} for value in values], {"x": data_type})
    return df.selectExpr(expr).toArrow()[0].to_pylist()


def test_clip_preserves_nulls(spark):
    assert evaluate(spark, clip("x", 0, 1), "double", [None, -2, 0.5, 9]) == [
        None,
        0,
        0.5,
        1,
    ]


def test_numeric_literals_round_trip_through_sql(spark):
    values = [0.1, -1 / 3, 5e-324, 1.7e308, None]
    assert list(spark.range(1).selectExpr(*map(number, values)).first()) == values


def test_sigmoid_saturates_without_overflow(spark):
    assert evaluate(spark, sigmoid("x"), "double", [-1e9, 0, 1e9]) == [0, 0.5, 1]


def test_expressions_support_special_characters_in_column_names(spark):
    df = spark.range(1).toDF("a`b c")
    assert (
        derive_columns(df, {"out": f"{quote_identifier('a`b c')} + 1"}).first().out == 1
    )


def test_state_is_extracted_after_last_comma(spark):
    cases = {
        "Aville, AA": "AA",
        "Bton, BB-CC": "BB",
        "a, b,\t\N{NO-BREAK SPACE}cd ": "cd",
        "Fell, F \n": "F",
        "Dale,": "",
        "Remote": "Unknown",
        None: "Unknown",
    }
    assert evaluate(spark, extract_state("x"), "string", cases) == list(cases.values())


def test_parse_account_id_accepts_only_ascii_digits(spark):
    valid = {" 12 ": 12, "0" * 40 + "7": 7, str(2**63 - 1): 2**63 - 1}
    invalid = [
        None,
        "",
        "+1",
        "-1",
        "1.0",
        "1\n",
        "\t1",
        "\N{FULLWIDTH DIGIT SEVEN}",
        str(2**63),
    ]
    parsed = evaluate(spark, parse_account_id("x"), "string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_elapsed_time_ignores_dst_transition(spark):
    hours = clock.elapsed(
        clock.timestamp_literal(datetime(2024, 3, 10, 1, 30)), "x", clock.HOUR
    )
    times = [datetime(2024, 3, 10, hour, 30) for hour in (2, 3)]
    assert evaluate(spark, hours, "timestamp_ntz", times) == [1, 2]


def test_whole_days_round_down_when_negative(spark):
    days = clock.whole_elapsed(clock.timestamp_literal(made_up.START), "x", clock.DAY)
    assert evaluate(spark, days, "timestamp_ntz", [made_up.START - made_up.TICK]) == [
        -1
    ]


def test_event_sort_key_orders_extreme_timestamps_and_ids(spark):
    times = [datetime.min, made_up.START, made_up.START + made_up.TICK, datetime.max]
    rows = [
        {"ts": ts, "event_id": i} for ts in times for i in (-(2**63), -1, 0, 2**63 - 1)
    ]
    events = made_up.make_df(spark, rows, {"ts": "timestamp_ntz", "event_id": "bigint"})
    sort_keys = [row[0] for row in events.selectExpr(EVENT_SORT_KEY).collect()]
    assert sort_keys == sorted(set(sort_keys))


def test_seeded_samples_are_uniform_and_independent(spark):
    exprs = [
        seeded_uniform(1, "a", "id"),
        seeded_uniform(2, "a", "id"),
        seeded_uniform(1, "b", "id"),
    ]
    samples = np.array(spark.range(20_000).selectExpr(*exprs).collect())
    assert 0 <= samples.min() and samples.max() < 1
    assert np.quantile(samples, [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.01
    )
    assert np.corrcoef(samples.T) == pytest.approx(np.eye(3), abs=0.03)


@given(st.floats(-1e3, 1e3))
def test_student_t_p_value_matches_closed_forms(t):
    assert student_t_two_sided_p_value(t, 1) == pytest.approx(
        1 - 2 / math.pi * math.atan(abs(t)), rel=1e-8
    )
    assert student_t_two_sided_p_value(t, 2) == pytest.approx(
        1 - abs(t) / math.sqrt(2 + t * t), rel=1e-8
    )


@pytest.mark.parametrize("t", [0.01, 1.0, 1.7, 1.96, 6.0])
def test_student_t_p_value_converges_to_normal(t):
    assert student_t_two_sided_p_value(t, 10**9) == pytest.approx(
        math.erfc(t / math.sqrt(2)), rel=1e-4
    )


def test_student_t_p_value_matches_integrated_density_in_far_tail():
    t, dof = 16.2, 1498
    grid = np.linspace(t, t + 6, 400_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2))
    density = scale / math.sqrt(dof * math.pi) * (1 + grid**2 / dof) ** -((dof + 1) / 2)
    assert student_t_two_sided_p_value(t, dof) / (
        2 * np.trapezoid(density, grid)
    ) == pytest.approx(1)
    assert student_t_two_sided_p_value(60, 100_000) == 0
