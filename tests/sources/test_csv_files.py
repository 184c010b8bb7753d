import math
import os

import pytest

from closebook.schemas import CSV_BATCHES, RAW_BARS
from closebook.sources.csv_files import csv_reader, csv_writer, read_batch_files
from tests.support.comparison import assert_same_rows
from tests.support.rows import CSV_HEADER, make_bar, day, make_df, values


def test_csv_round_trip_preserves_edge_case_values(spark, tmp_path):
    tickers = [
        None,
        "",
        " padded ",
        'a "quote", a comma',
        "two\nlines",
        "back\\slash",
        "#1",
        "✓",
    ]
    closes = [None, math.inf, -math.inf, 0.1 + 0.2, 1e-320, 1e22, -5.0, math.nan]
    bars = make_df(
        spark, [make_bar(ticker, None, close) for ticker, close in zip(tickers, closes)]
    )
    csv_writer(bars).save(str(tmp_path / "files"))
    assert_same_rows(
        csv_reader(spark, RAW_BARS).load(str(tmp_path / "files")), bars.toArrow()
    )


def test_read_fails_on_malformed_value(spark, tmp_path):
    # Synthetic row with a non-numeric price.
    (tmp_path / "bars.csv").write_text(f"{CSV_HEADER}\n2024-01-02,abc,1,1,1,1,A\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        csv_reader(spark, RAW_BARS).load(str(tmp_path)).collect()


def test_reads_batch_files_into_input_table(spark, tmp_path):
    names = ["Z.A__20240101_20240131.csv", "A__20230216_20240630.csv"]
    for mtime, name in enumerate(names, 1):
        (tmp_path / name).write_text(f"header\r\nline {mtime}\r\n", newline="")
        os.utime(tmp_path / name, (mtime, mtime))
    files = read_batch_files(spark, str(tmp_path))
    assert files.schema.simpleString() == CSV_BATCHES.simpleString()
    assert values(files, "file_id", "symbol", "start_date", "end_date", "content") == [
        (1, "Z.A", day("2024-01-01"), day("2024-01-31"), "header\r\nline 1\r\n"),
        (2, "A", day("2023-02-16"), day("2024-06-30"), "header\r\nline 2\r\n"),
    ]
