"""Tests for CSV loads. All files are synthetic, and some are intentionally malformed."""

from pathlib import Path

from closebook.plans.csv_loads import load_csv_batches, restore_from_archive
from tests.support.rows import Inputs, make_csv_file, day, values


def make_csv_line(date, close):
    return f"{date},1,1,1,{close},100,A"


def test_file_is_fully_loaded_or_quarantined_with_reason(run, inputs, warehouse):
    inputs.land(
        csv_batches=[
            make_csv_file(1, "one.csv", make_csv_line("2024-01-02", 1)),
            make_csv_file(
                2,
                "one.csv",
                make_csv_line("2024-01-02", 2),
                make_csv_line("2024-01-03", "abc"),
            ),
            make_csv_file(3, "two.csv", content=""),
        ]
    )
    assert values(run(load_csv_batches), "batch_name", "close") == [("one", 1)]
    rejected = values(
        warehouse.quarantine("rejected_files").read(), "file_id", "reason"
    )
    assert rejected == [(2, "close is not a number"), (3, "no content")]


def test_reloading_batch_preserves_other_batches(spark, run, inputs, warehouse):
    inputs.land(
        csv_batches=[
            make_csv_file(n, f"{n}.csv", make_csv_line("2024-01-02", n))
            for n in (1, 2, 3)
        ]
    )
    run(load_csv_batches)
    new_inputs = Inputs(Path(inputs.dir, "later"))
    new_inputs.land(
        csv_batches=[
            make_csv_file(4, "1.csv", make_csv_line("2024-01-02", 4)),
            make_csv_file(5, "2.csv"),
        ]
    )
    batches = load_csv_batches(spark, new_inputs.dir, root=warehouse.root)
    assert values(batches, "batch_name", "close") == [("1", 4), ("3", 3)]
    assert values(warehouse.batches.find("3"), "close") == [3]


def test_restore_replays_valid_files_in_order_and_quarantines_invalid_files(
    run, inputs, warehouse
):
    first_lines = (
        make_csv_line("2024-01-02", 1),
        make_csv_line("2024-01-20", 2),
        make_csv_line("2024-01-32", 3),
    )
    inputs.land(
        csv_batches=[
            make_csv_file(1, "first.csv", *first_lines),
            make_csv_file(2, "header only.csv", start_date=day("2024-01-20")),
            make_csv_file(3, "cut off.csv", "2024-01-02,1,1"),
        ]
    )
    assert values(run(restore_from_archive), "close") == [1, 3]
    assert values(warehouse.quarantine("rejected_files").read(), "file_id") == [3]
