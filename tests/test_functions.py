import csv
import datetime
import itertools
import json
import math
from bisect import bisect_right

import pytest

from leadsieve.functions import csv_fields, numeric, parsing, text
from leadsieve.functions.expressions import with_columns, literal, project
from leadsieve.operators.features import AGE_BUCKETS
from leadsieve.sources.tables import create_local_table
from tests.spoiled_data import EDGE_CASE_STRINGS
from tests.support import collect_sorted_rows

LEAP_DAY = datetime.date(2024, 2, 29)


def evaluate(spark, sql, values, data_type="string"):
    df = create_local_table(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.selectExpr(sql).collect()]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            parsing.to_flag,
            {
                "TRUE": True,
                "no": False,
                "1": True,
                "y": None,
                " true": None,
                None: None,
            },
        ),
        (
            parsing.to_date,
            {"2024-02-29": LEAP_DAY}
            | dict.fromkeys(["2023-02-29", "0000-01-01", None])
            | dict.fromkeys(
                ["2024-2-29", "2024-02-29\n", "2024-02-29T00:00:00", "2024"]
            ),
        ),
        (
            parsing.to_clock,
            {"2024-03-10T02:30:00": datetime.datetime(2024, 3, 10, 2, 30)}
            | dict.fromkeys(["2024-03-10T24:00:00", "2024-02-30T10:00:00"])
            | dict.fromkeys(["2024-03-10T02:30:00Z", "2024-03-10 02:30:00"]),
        ),
        (
            parsing.to_number,
            {"-3": -3, "4.": 4, "\xa0.5\t": 0.5, "+2e1": 20}
            | dict.fromkeys(
                ["30d", "1,200", "1e400", "NaN", "Infinity", "0x10", "٣", ".", ""]
            ),
        ),
        (
            parsing.null_if_missing,
            {"N/A": None, "": None, " N/A": " N/A", "none": "none"},
        ),
        (
            text.trimmed,
            {"\t\xa0 a  b\n\x85": "a  b", " ": "", "\x1fa": "\x1fa", None: None},
        ),
        (text.label_or_unknown, {" Web": "Web", "\t": "Unknown", None: "Unknown"}),
        (
            text.company_key,
            {
                "  Acme,\xa0 Inc. ": "acme inc",
                "Acme .": "acme ",
                "Café": "caf",
                None: "",
            },
        ),
        (
            text.spelling_key,
            {"Trade-Show ": "tradeshow", "Zürich 2": "zürich2", "--": ""},
        ),
        (text.phone_key, {"+999 (1) 23-456": "999123456", "12 34 56": None}),
        (text.email_key, {" A@B.example": "a@b.example", "no email": None}),
    ],
    ids=lambda case: getattr(case, "__name__", ""),
)
def test_string_parsing_and_normalization_are_strict(spark, function, cases):
    assert evaluate(spark, function("x"), cases) == list(cases.values())


@pytest.mark.parametrize(
    ("sql", "cases"),
    [
        (numeric.at_least_zero("x"), {-3.0: 0, 2.0: 2, None: None}),
        (numeric.safe_divide("1", "x"), {4.0: 0.25, 0.0: 0, None: 0}),
        (numeric.sigmoid("x"), {0.0: 0.5, 1e6: 1, -1e6: 0}),
        (
            numeric.bin_label("x", AGE_BUCKETS),
            {
                -1.0: None,
                0.0: "0_30",
                30.0: "0_30",
                31.0: "31_90",
                2000.0: "730_plus",
                2001.0: None,
                None: None,
            },
        ),
        (text.fixed_decimals("x", 1), {54.25: "54.3", 54.35: "54.4", 100.0: "100.0"}),
        (
            text.short_decimals("x", 4),
            {3.0: "3", 100.0: "100", 0.25: "0.25", 0.0: "0", None: None}
            | {-1e-9: "0", -2.00005: "-2.0001", 1e21: "1" + "0" * 21},
        ),
    ],
    ids=[
        "at_least_zero",
        "ratio",
        "sigmoid",
        "bin_label",
        "fixed_decimals",
        "short_decimals",
    ],
)
def test_numeric_expressions(spark, sql, cases):
    assert evaluate(spark, sql, cases, "double") == list(cases.values())


def test_literals_and_column_names_are_escaped(spark):
    constants = [
        *EDGE_CASE_STRINGS,
        "${spark.app.name}",
        0.1,
        -1e-300,
        math.inf,
        7,
        True,
        LEAP_DAY,
        None,
    ]
    column_names = [
        f"a `{index}`.${{spark.app.name}}" for index in range(len(constants))
    ]
    row = project(
        spark.range(1), **dict(zip(column_names, map(literal, constants)))
    ).first()
    assert list(row) == constants


def test_binary_search_matches_bisect_across_array_lengths(spark):
    arrays_by_column = {
        f"found_in_{length}": [item // 2 * 2 for item in range(length)]
        for length in range(10)
    }
    df = spark.range(-1, 11)
    for name, items in arrays_by_column.items():
        df = with_columns(
            df,
            **numeric.binary_search_columns(
                name, list(map(json.dumps, items)), "bigint", "id"
            ),
        )
    expected = [
        (value, *(bisect_right(items, value) for items in arrays_by_column.values()))
        for value in range(-1, 11)
    ]
    assert collect_sorted_rows(df, "id", *arrays_by_column) == expected


def test_csv_field_parsing_matches_csv_module_on_all_short_lines(spark):
    lines = [
        "".join(chars)
        for length in range(1, 8)
        for chars in itertools.product('a,"', repeat=length)
    ]
    lines += ['"' + 'x""\n' * 30_000 + '",end', "," * 5_000 + '"a"']
    fields_expr = f"struct({csv_fields.fields('x')}, {csv_fields.field_count('x')})"
    parsed = evaluate(
        spark, f"IF({csv_fields.has_unclosed_quote('x')}, NULL, {fields_expr})", lines
    )
    for line, actual in zip(lines, parsed, strict=True):
        records = list(csv.reader([line + "\n", "next\n"]))
        assert actual == (
            (records[0], len(records[0])) if len(records) == 2 else None
        ), line
