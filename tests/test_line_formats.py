"""Compare the Spark parsers with Python reference parsers. All corrupted lines are synthetic."""

import random
from datetime import datetime

import pytest

from roaslake.sources.line_formats import parse_insight_lines, parse_order_lines
from roaslake.sources.raw import ADS, SHOP
from tests.plain_parsers import parse_insight_line, parse_order_line
from tests.support import make_df

ORDER = (
    '{"order_id":1,"customer_id":"-2","created_at":"2025-01-01T00:30:00+01:00",'
    '"total_price":1.5,"discount_code":"a\\"b","note":{"tags":[1,"x"]},"_dlt_load_id":"17.5"}'
)
INSIGHT_LINE = '2025-01-01,310700000000000001,"Sale, ""big""",1.005,"12",,17.5'

NUMBERS = [
    "0",
    "-0",
    "007",
    "1.0",
    "1e3",
    "1E400",
    "-1e400",
    "+1",
    "1.",
    ".5",
    "1,5",
    " 1",
    "NaN",
]
NUMBERS += ["Infinity", "1d", "٣", "", str(2**63 - 1), str(2**63), str(-(2**63))]
TIMES = ["2025-02-29T00:00:00Z", "2024-02-29T23:59:59-05:30", "2025-01-01T24:00:00Z"]
TIMES += ["2025-01-01T00:00:60Z", "2025-01-01T00:00:00", "2025-01-01T00:00:00.5Z"]
TIMES += [
    "2025-01-01T00:00:00+19:00",
    "2025-01-01T00:00:00+01:60",
    "0000-01-01T00:00:00Z",
]
TIMES += ["2025-03-09T02:30:00Z", "1500-01-01T00:00:00Z", "2025-01-01T00:00:00+24:00"]


def parse_lines(spark, parse, source, lines):
    parsed_df = parse(make_df(spark, [(line,) for line in lines], "line_text string"))
    return {
        row.line_text: (
            row.reason,
            row.column_name,
            None if row.reason else tuple(row[name] for name in source.columns),
        )
        for row in parsed_df.collect()
    }


def generate_corrupted_lines(line, snippets, count):
    """Return every prefix of the line, followed by `count` random mutations of it."""
    rng = random.Random(0)
    lines = [line[:end] for end in range(len(line) + 1)]
    for _ in range(count):
        mutated = line
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(mutated) + 1)
            mutated = (
                mutated[:pos]
                + rng.choice(snippets)
                + mutated[pos + rng.randint(0, 2) :]
            )
        lines.append(mutated)
    return lines


def test_valid_lines_parse_to_typed_unrounded_rows(spark):
    assert parse_lines(spark, parse_order_lines, SHOP, [ORDER]) == {
        ORDER: (None, None, (1, -2, datetime(2024, 12, 31, 23, 30), 1.5, 'a"b', "17.5"))
    }
    (result,) = parse_lines(spark, parse_insight_lines, ADS, [INSIGHT_LINE]).values()
    assert result[2][1:] == (310700000000000001, 1.005, 12, None, "17.5")


def test_order_parser_matches_strict_json_parser(spark):
    values = [
        *NUMBERS,
        *(f'"{text}"' for text in (*NUMBERS, *TIMES, "1\\n", "\\u0031", "~1")),
    ]
    values += ["null", "true", "[]", '{"a":1,"a":2}', "'1'", '"\\"Infinity\\""']
    lines = [
        f'{ORDER[:-1]},"{name}":{value}}}' for name in SHOP.columns for value in values
    ]
    suffixes = [
        " ",
        " x",
        ",",
        ORDER,
        f",{ORDER}",
        ',{"end":true}',
        '],"x":[',
        "]}",
        "//",
        "\f",
    ]
    lines += [ORDER + suffix for suffix in suffixes]
    lines += [" \t", "\u00a0", "null", "{}", '""', f"[{ORDER}]", ORDER.upper()]
    lines += [ORDER.replace("order_id", "\\u006frder_id")]
    lines += generate_corrupted_lines(
        ORDER, [*'"\\{}[],: \t01.e-', "", "null", '\\"', '":', '",'], count=4000
    )

    assert parse_lines(spark, parse_order_lines, SHOP, lines) == {
        line: parse_order_line(line) for line in lines
    }


def test_insight_parser_matches_strict_csv_parser(spark):
    fields = ["2025-01-01", "1", "name", "1", "1", "1", "1"]
    values = [*NUMBERS, "2025-02-29", "2025-1-1", "01.01.2025", 'a"b', '"', "1\r"]
    lines = [
        ",".join([*fields[:index], field_text, *fields[index + 1 :]])
        for index in range(len(fields))
        for value in values
        for field_text in (value, f'"{value}"')
    ]
    lines += [
        " \t",
        ",,,,,,",
        ",,,,,,1",
        *generate_corrupted_lines(INSIGHT_LINE, [*'", 0.-e', "", '""'], count=4000),
    ]

    assert parse_lines(spark, parse_insight_lines, ADS, lines) == {
        line: parse_insight_line(line) for line in lines
    }


@pytest.mark.parametrize(
    ("parse", "source", "line"),
    [
        (parse_order_lines, SHOP, ORDER.replace('a\\"b', 'a\\"' * 200_000)),
        (parse_insight_lines, ADS, INSIGHT_LINE.replace("Sale", 'a,""' * 200_000)),
    ],
    ids=["json", "csv"],
)
def test_very_long_values_are_parsed_or_rejected_quickly(spark, parse, source, line):
    truncated_line = line[: len(line) // 2]
    results = parse_lines(spark, parse, source, [line, truncated_line])
    assert (results[line][0], results[truncated_line][0]) == (None, "malformed")
