"""Tests for CSV import and export, and the relational database source."""

import csv
import io
import os
from pathlib import Path

import pytest

from tests import markets
from tests.support import (
    assert_same_rows,
    configured,
    create_return_panel,
    collect_sorted_rows,
)
from tickerloom.plans import returns
from tickerloom.sources import wide_csv
from tickerloom.sources.folders import VersionedFolder
from tickerloom.sources.text_files import discover_new_files, read_lines


def read_part_files(folder: Path | str) -> str:
    return b"".join(
        file.read_bytes() for file in sorted(Path(folder).rglob("part-*"))
    ).decode()


@pytest.mark.parametrize(
    ("cells_per_file", "n_files"), [(1000, 1), (16, 2), (8, 3), (3, 9), (1, 24)]
)
def test_wide_export_parts_form_one_csv_for_any_part_size(
    spark, target, cells_per_file, n_files
):
    series = {
        "b": [0.1, None],
        "B": [1 / 3, -1.0],
        "B ": [1e-17, 2e22],
        'q",\r\n': [0.0, 0.5],
        "": [None, None],
    }
    series |= {"\U0001f4c8": [1.0, 2.0], "Ａ,": [3.0, 4.0]}
    panel_df = create_return_panel(spark, **series)
    wide_csv.write(panel_df, target, cells_per_file)

    text = read_part_files(target)
    header, *rows = csv.reader(io.StringIO(text, newline=""))
    assert len(list(Path(target).rglob("part-*"))) == n_files
    assert (
        b"".join(
            Path(target, part_file).read_bytes()
            for part_file in wide_csv.list_part_files(spark, target)
        ).decode()
        == text
    )
    assert text.startswith('"","","B","B ","b",') and '\n"2012-01-31",NA,' in text
    assert header == ["", *sorted(series)]
    assert [row[0] for row in rows] == ["2012-01-31", "2012-02-29"]
    assert [
        [None if cell == "NA" else float(cell) for cell in row[1:]] for row in rows
    ] == [[series[symbol][month] for symbol in sorted(series)] for month in range(2)]
    cells_df = wide_csv.read(spark, target)
    assert_same_rows(cells_df.select(panel_df.columns), panel_df, tolerance=0)
    assert collect_sorted_rows(cells_df.select("symbol", "column_no").distinct()) == [
        (s, i) for i, s in enumerate(sorted(series), 2)
    ]


def test_new_export_replaces_previous_export(
    spark, awkward_market, empty_market, target
):
    returns.monthly_returns_export(spark, awkward_market, target)
    assert returns.monthly_returns_export(spark, empty_market, target).isEmpty()
    exports = VersionedFolder(spark, target, "monthly_returns_csv")
    assert read_part_files(exports.path(*exports.manifest["export"])) == '""\n'


def test_manifest_lists_export_part_files_in_order(spark, awkward_market, target):
    returns.monthly_returns_export(spark, awkward_market, target, cells_per_file=500)
    part_files = VersionedFolder(spark, target, "monthly_returns_csv").manifest[
        "pieces"
    ]
    rows = csv.reader(
        io.StringIO(
            "".join(
                Path(target, part_file).read_text(encoding="utf-8")
                for part_file in part_files
            )
        )
    )
    assert len(part_files) > 1
    assert [row[0] for row in rows] == ["", *map(str, markets.MONTH_ENDS[1:])]


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    contents = {
        "late.csv": ["x", "", "é"],
        "early.csv": [f"line {i}" for i in range(3000)],
    }
    for age, (name, lines) in enumerate(contents.items()):
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8")
        os.utime(tmp_path / name, (1000 - age, 1000 - age))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2048"}):
        lines = read_lines(discover_new_files(spark, str(tmp_path))).select(
            "file_id", "line_no", "line_text"
        )
    files = {1: "early.csv", 2: "late.csv"}
    assert collect_sorted_rows(lines) == [
        (file_id, i, text)
        for file_id, name in files.items()
        for i, text in enumerate(contents[name], 1)
    ]
