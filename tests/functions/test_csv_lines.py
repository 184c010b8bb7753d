"""CSV parsing tests. All lines are synthetic, and the malformed ones are intentional."""

import math

from pyspark.sql import functions as F

from closebook.functions import csv_lines


def apply(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return {
        text: result for text, result in df.select("text", column_fn(df.text)).collect()
    }


def test_splits_file_into_lines_and_skips_header(spark):
    expected = {
        "": [],
        "header": [],
        "header\r\n": [],
        "header\na\r\nb": ["a", "b"],
        "header\na\n\n": ["a", ""],
        "\na\rb\n": ["a\rb"],
    }
    assert apply(spark, csv_lines.split_data_lines, expected) == expected


def test_malformed_lines_report_error_reason(spark):
    expected = {
        "2024-01-02,1,2.,.5,1e3, -inf ,A": None,
        '"not a date",,"",NaN,"+1",inf,"A,""B"': None,
        "": "not seven fields",
        "2024-01-02;1;1;1;1;1;A": "not seven fields",
        '2024-01-02,1,1,1,1,1,"A': "not seven fields",
        "2024-01-02,1,1,1,1,1,A,8": "not seven fields",
        "2024-01-02 00:00,1,1,1,1,1,A": "date is too long",
        "2024-01-02,1,1,1,7.25d,1,A": "close is not a number",
        '2024-01-02,1,1,1,1,"1,000",A': "volume is not a number",
        "2024-01-02, ,1,1,1,1,A": "open is not a number",
        "2024-01-02,1,1,1,1,1," + "A" * 21: "ticker is too long",
    }
    assert apply(spark, csv_lines.line_error, expected) == expected


def test_fields_are_unquoted_but_not_trimmed(spark):
    expected = {
        " 2024-01-02,1e2,,-inf, 2.5 ,7,a ": (
            " 2024-01-02",
            100.0,
            None,
            -math.inf,
            2.5,
            7.0,
            "a ",
        ),
        '"","1",1,1,1,1,"A,""B"': (None, 1.0, 1.0, 1.0, 1.0, 1.0, 'A,"B'),
    }

    def parse_line(line):
        return F.struct(*csv_lines.bar_columns(csv_lines.split_fields(line)))

    assert apply(spark, parse_line, expected) == expected
