import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from zoneinfo import ZoneInfo

import pytest

from roaslake.functions import dates, loads, text
from roaslake.functions.money import round_money, ratio
from roaslake.functions.sql import literal
from roaslake.session import session_options
from roaslake.settings import Period, Settings
from tests.support import make_df

BERLIN = "Europe/Berlin"


def evaluate(spark, expression, values, data_type):
    df = make_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(expression).collect()]


def test_round_money_rounds_half_up_in_two_steps(spark):
    expected = {
        1.005: "1.01",
        -1.005: "-1.01",
        2.675: "2.68",
        0.0049999999996: "0.01",
        -0.004: "0",
    }
    assert evaluate(spark, round_money("x"), expected, "double") == list(
        map(Decimal, expected.values())
    )


def test_round_money_returns_null_for_invalid_amounts(spark):
    numbers = [None, float("nan"), float("inf"), 1e16, -1e300]
    assert evaluate(spark, round_money("x"), numbers, "double") == [None] * 5
    assert evaluate(spark, round_money("x"), ["12,50", "", "12.505"], "string") == [
        None,
        None,
        Decimal("12.51"),
    ]


def test_ratio_equals_exact_decimal_division(spark):
    rng = random.Random(0)
    pairs = [
        (14999999, 10000000),
        (1, 2000000000),
        (-1, 2000000000),
        (10**17, 1),
        (0, 3),
    ]
    pairs += [(10**8, 2 * 10**17 + 1), (3 * 10**8, 2 * 10**17 - 1)]
    pairs += [
        (rng.randint(-(10**12), 10**12), rng.randint(1, 10**9)) for _ in range(500)
    ]
    values = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in pairs]
    with localcontext(prec=60):
        expected = [(a / b).quantize(Decimal("1e-9"), ROUND_HALF_UP) for a, b in values]
    data_type = "struct<a: decimal(18,2), b: decimal(18,2)>"
    assert evaluate(spark, ratio("x.a", "x.b"), values, data_type) == expected


def test_ratio_returns_null_for_zero_divisor(spark):
    assert evaluate(spark, ratio("80", "x"), [0, None, 3], "long") == [
        None,
        None,
        Decimal("26.666666667"),
    ]


def test_ratio_handles_max_long_without_overflow(spark):
    max_long = 2**63 - 1
    assert evaluate(spark, ratio("x", "0.01"), [max_long], "long") == [max_long * 100]
    assert evaluate(spark, ratio("x DIV 3", "x"), [max_long], "long") == [
        Decimal("0.333333333")
    ]


@pytest.mark.parametrize(
    "session_zone", ["UTC", BERLIN, "America/Los_Angeles", "Asia/Kathmandu"]
)
def test_date_functions_handle_dst_in_any_session_time_zone(spark, session_zone):
    start_dates = ["2025-03-08", "2025-03-29", "2025-10-25", "2025-11-01", "1969-12-30"]
    timestamps = [
        datetime.fromisoformat(start)
        + timedelta(minutes=30 * step, microseconds=offset)
        for start in start_dates
        for step in range(100)
        for offset in (-1, 0)
    ]
    days = [
        ts.replace(tzinfo=UTC).astimezone(ZoneInfo(BERLIN)).date() for ts in timestamps
    ]
    midnights = [
        datetime.combine(day, time(), ZoneInfo(BERLIN)).timestamp() for day in days
    ]
    round_trip_expr = dates.unix_to_timestamp_ntz(dates.unix_time("x"))
    with session_options(spark, {"spark.sql.session.timeZone": session_zone}):
        assert (
            evaluate(spark, dates.local_date("x", BERLIN), timestamps, "timestamp_ntz")
            == days
        )
        assert (
            evaluate(spark, dates.day_start_unix_time("x", BERLIN), days, "date")
            == midnights
        )
        assert evaluate(spark, round_trip_expr, timestamps, "timestamp_ntz") == [
            ts.replace(microsecond=0) for ts in timestamps
        ]


def test_load_time_rounds_half_up(spark):
    load_ids = ["100", "100.5", "1735797600.499999999", "101.5"]
    assert evaluate(spark, loads.load_time("x"), load_ids, "string") == [
        100,
        101,
        1735797600,
        102,
    ]


def test_blank_to_null_trims_only_surrounding_whitespace(spark):
    expected = {
        "": None,
        " \t\r\n": None,
        "\u00a0a b\u3000": "a b",
        "\u200b": "\u200b",
        None: None,
    }
    assert evaluate(spark, text.blank_to_null("x"), expected, "string") == list(
        expected.values()
    )


def test_format_german_euros(spark):
    expected = {
        Decimal("2.675"): "2,67 €",
        Decimal("0.125"): "0,12 €",
        Decimal("1234567.891"): "1.234.567,89 €",
        Decimal("-1234.5"): "-1.234,50 €",
        Decimal("-2000000000000270.26"): "-2.000.000.000.000.270,25 €",
        Decimal("900000000000000.125"): "900.000.000.000.000,12 €",
        None: "–",
    }
    formatted = evaluate(
        spark, text.format_german_euros("x"), expected, "decimal(38,9)"
    )
    assert formatted == list(expected.values())


def test_format_german_number_handles_non_finite_values(spark):
    assert all(
        evaluate(
            spark,
            text.format_german_number("x"),
            [float("inf"), float("nan")],
            "double",
        )
    )


def test_sql_literals_round_trip(spark):
    values = [
        None,
        True,
        -7,
        0.1,
        Decimal("1.50"),
        "it's \\ ${spark.master}\n",
        date(2025, 1, 1),
    ]
    values.append(datetime(2025, 3, 9, 2, 30))
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_last_closed_day_uses_local_time_zone():
    assert Settings(clock=datetime(2025, 1, 4, 22, 59)).last_closed_day == date(
        2025, 1, 3
    )
    assert Settings(clock=datetime(2025, 1, 4, 23, 30)).last_closed_day == date(
        2025, 1, 4
    )


def test_period_is_empty_when_end_precedes_start():
    assert Period(date(2025, 1, 5), date(2025, 1, 1)).days == 0
    assert Period(date(2025, 1, 5), date(2025, 1, 5)).days == 1
