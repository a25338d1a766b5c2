"""CSV deliveries land as staging tables with every value unchanged."""

from __future__ import annotations

import csv

from tillstar.schemas import FEED_NAMES, feed_columns
from tillstar.sources.csv_deliveries import CsvLanding
from tillstar.sources.feeds import read_feed


def _write(path, header, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])


def test_files_land_by_column_name(spark, tmp_path):
    # Made-up deliveries: columns in another order, odd text, missing, unrelated and damaged files.
    names = feed_columns("stores")
    odd = {"store_id": "7", "store_name": ' "Sol", 1\\2 ', "city": "Línea\nde\r\nabajo", "province": "N/A", "region": "",
           "store_type": "Barrio", "surface_m2": "12,5", "opening_date": " 2020-01-01"}
    landing = tmp_path / "landing"
    _write(landing / "lote-1" / "stores.csv", names, [[odd[c] for c in names]])
    turned = [*reversed(names), "extra"]
    _write(landing / "lote-2" / "stores.csv", turned, [[(odd | {"store_id": "8", "extra": "x"})[c] for c in turned]] * 2)
    _write(landing / "lote-2" / "notes.csv", ["a"], [["b"]])
    _write(landing / "lote-3" / "stores.csv", names, [[odd[c] for c in names], ["9", "cut off"]])
    _write(landing / "lote-3" / "categories.csv", ["category_id", "category_name", "category_description"], [["1", "Pan", ""]])
    _write(landing / "lote-4" / "stores.csv", names[1:], [["x"] * 7])
    (landing / "lote-4" / "categories.csv").mkdir()
    _write(landing / "other" / "stores.csv", names, [["1"] * 8])

    report = CsvLanding(spark, str(landing), str(tmp_path / "staging")).stage().collect()
    found = {(r["batch_id"], r["feed"]): (r["status"], r["rows"]) for r in report}
    assert len(report) == 4 * len(FEED_NAMES)
    assert {k: v for k, v in found.items() if v != ("skipped", 0)} == {
        (1, "stores"): ("loaded", 1), (2, "stores"): ("loaded", 2), (3, "stores"): ("failed", 0),
        (3, "categories"): ("loaded", 1), (4, "stores"): ("failed", 0), (4, "categories"): ("failed", 0)}

    rows = [r.asDict() for r in read_feed(spark, str(tmp_path / "staging"), "stores").collect()]
    expected = odd | {"region": None}
    assert sorted((r["batch_id"], r["store_id"]) for r in rows) == [(1, 7), (2, 8), (2, 8)]
    for row in rows:
        assert {c: row[c] for c in names[1:]} == {c: expected[c] for c in names[1:]}


def test_a_feed_may_come_in_several_files(spark, tmp_path):
    # Made-up deliveries; in the second one file lacks a column.
    names, folder = feed_columns("categories"), tmp_path / "landing" / "lote-12"
    _write(folder / "categories.csv" / "part-1.csv", names, [["1", "Pan", ""]])
    _write(folder / "categories.csv" / "part-2.csv", names[::-1], [["x", "Té\n7/8", "2"]])
    _write(folder / "categories.csv" / "_SUCCESS", [], [])
    _write(tmp_path / "landing" / "lote-13" / "categories.csv" / "1.csv", names, [["3", "Sal", ""]])
    _write(tmp_path / "landing" / "lote-13" / "categories.csv" / "2.csv", names[1:], [["Sal", ""]])
    report = CsvLanding(spark, str(tmp_path / "landing"), str(tmp_path / "staging")).stage().where("status <> 'skipped'")
    assert {tuple(r) for r in report.collect()} == {(12, "categories", "loaded", 2), (13, "categories", "failed", 0)}
    found = read_feed(spark, str(tmp_path / "staging"), "categories").select("batch_id", "category_id", "category_name")
    assert {tuple(r) for r in found.collect()} == {(12, 1, "Pan"), (12, 2, "Té\n7/8")}
