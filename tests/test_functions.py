import csv
import math
import random
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import Decimal

import pytest

from kerbline.functions import numbers, text
from kerbline.functions.time import (
    HOUR,
    MINUTE,
    Interval,
    floor_time,
    from_micros,
    moment,
    time_text,
    to_micros,
)
from kerbline.sources.literals import literal_rows
from tests.support import at


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function on values of a given data type."""

    def evaluate(function, data_type, values):
        return [
            row[0]
            for row in literal_rows(spark, zip(values), f"v {data_type}")
            .select(function("v"))
            .collect()
        ]

    return evaluate


def test_to_money_rounds_half_up_and_returns_null_when_out_of_range(apply):
    amounts = [
        2.675,
        -2.675,
        0.004,
        99999999.99,
        99999999.995,
        math.nan,
        math.inf,
        None,
    ]
    expected = [
        Decimal("2.68"),
        Decimal("-2.68"),
        Decimal("0.00"),
        Decimal("99999999.99"),
        None,
        None,
        None,
        None,
    ]
    assert apply(numbers.to_money, "double", amounts) == expected


def test_is_finite_rejects_nan_and_infinity(apply):
    values = [0.0, -1e308, math.nan, math.inf, -math.inf, None]
    assert apply(numbers.is_finite, "double", values) == [
        True,
        True,
        False,
        False,
        False,
        None,
    ]


def test_parse_number_accepts_only_decimal_strings(apply):
    assert apply(numbers.parse_number, "string", [" 1.5 ", "-.5", "+3.", "1e3"]) == [
        1.5,
        -0.5,
        3.0,
        1000.0,
    ]
    assert set(
        apply(
            numbers.parse_number,
            "string",
            ["NaN", "inf", "1d", "0x1p3", "1,5", "", ".", "1\n"],
        )
    ) == {None}


def test_parse_count_accepts_only_one_to_nine_ascii_digits(apply):
    assert apply(numbers.parse_count, "string", ["0", "007", "999999999"]) == [
        0,
        7,
        999999999,
    ]
    assert set(
        apply(
            numbers.parse_count,
            "string",
            ["", " 1", "-1", "1.0", "1234567890", "٣", "1\n"],
        )
    ) == {None}


def test_csv_fields_matches_stdlib_csv_reader(apply):
    rng = random.Random(1)
    fields = [
        "",
        "plain",
        '""',
        '"a,b"',
        '"say ""hi"""',
        "\\N",
        "back\\",
        '"\\"',
        " é ",
        '","',
    ]
    lines = [",".join(rng.choices(fields, k=rng.randint(2, 6))) for _ in range(300)]
    lines.append('"' + 'long""' * 20_000 + '",end')
    assert apply(text.csv_fields, "string", lines) == list(csv.reader(lines))


def test_csv_fields_returns_null_for_malformed_quoting(apply):
    assert (
        apply(text.csv_fields, "string", ['"open,b', 'a"b,c', '"a"b,c', None])
        == [None] * 4
    )


def test_key_value_lines_split_on_first_colon(apply):
    lines = ["k:a:b", ":v", "k:", "none", None]
    assert apply(text.line_key, "string", lines) == ["k", "", "k", None, None]
    assert apply(text.line_value, "string", lines) == ["a:b", "v", "", None, None]


def test_time_helpers_ignore_session_timezone_dst(apply):
    in_dst_gap = at("2024-03-10 02:30:59.999999")
    before_epoch = at("1969-12-31 23:59:59.5")
    timestamps = [in_dst_gap, before_epoch, at("1500-02-28 12:00")]
    assert (
        apply(lambda v: from_micros(to_micros(v)), "timestamp_ntz", timestamps)
        == timestamps
    )
    assert apply(lambda v: floor_time(v, HOUR), "timestamp_ntz", [in_dst_gap]) == [
        at("2024-03-10 02:00")
    ]
    assert apply(lambda v: floor_time(v, MINUTE), "timestamp_ntz", [before_epoch]) == [
        at("1969-12-31 23:59")
    ]
    assert apply(time_text, "timestamp_ntz", [in_dst_gap]) == ["2024-03-10 02:30:59"]


def test_timezone_aware_datetimes_are_converted_to_utc(spark):
    timestamps = datetime(
        2024, 1, 15, 9, tzinfo=timezone(timedelta(hours=1))
    ), datetime(2024, 1, 15, 8, tzinfo=UTC)
    assert tuple(spark.range(1).select(*map(moment, timestamps)).first()) == (
        at("08:00"),
        at("08:00"),
    )


def test_intervals_include_start_and_exclude_end(apply):
    day = Interval.days(date(2024, 1, 15))
    timestamps = [
        at("2024-01-14 23:59:59.999999"),
        at("00:00"),
        at("23:59:59.999999"),
        at("2024-01-16 00:00"),
    ]
    assert apply(day.contains, "timestamp_ntz", timestamps) == [
        False,
        True,
        True,
        False,
    ]
    for interval in (day, Interval.hour(at("08:00"))):
        assert apply(
            interval.touches_date, "date", [ts.date() for ts in timestamps]
        ) == [False, True, True, False]
    assert Interval.month(2023, 12).end == at("2024-01-01 00:00")
    assert len(Interval.month(2024, 1).hours()) == 744


@pytest.mark.parametrize("end", ["08:00", "07:00"])
def test_interval_requires_end_after_start(end):
    with pytest.raises(ValueError, match="must end after"):
        Interval(at("08:00"), at(end))


def test_interval_hours_rejects_partial_hours():
    with pytest.raises(ValueError, match="whole hours"):
        Interval(at("08:00"), at("08:30")).hours()
