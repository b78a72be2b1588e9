"""The whole chain from the command line on a small folder of files, made up for the test."""

from __future__ import annotations

import csv
import json
import random

import pyarrow as pa
import pytest

from homesale.__main__ import main
from homesale.sources.csv_files import ROWS_AT_ONCE, _read_records, in_small_parts, read_monthly_folder
from homesale.sources.extracts import LISTING_COLUMNS, SOLD_COLUMNS

REMARK = ' He said "yes", a\\b,\nthen left; é '


def _sale(key: str, day: str, **other) -> dict:
    values = {"ListingKey": key, "PropertyType": "Residential", "CountyOrParish": "Bay", "CloseDate": day,
              "PurchaseContractDate": "2024-01-02", "ListingContractDate": "2024-01-01", "ClosePrice": "500000",
              "OriginalListPrice": "400000", "LivingArea": "1000", "DaysOnMarket": "5", "BedroomsTotal": "3",
              "BathroomsTotalInteger": "2", "Latitude": "34.5", "Longitude": "-118.5", "PublicRemarks": REMARK}
    return {**dict.fromkeys(SOLD_COLUMNS, ""), **values, **other}


@pytest.fixture
def files(tmp_path):
    folder = tmp_path / "months"
    folder.mkdir()

    def write(name, header, rows):
        with open(folder / name, "w", newline="", encoding="utf-8") as out:
            writer = csv.DictWriter(out, header, extrasaction="ignore", lineterminator="\n")
            writer.writeheader()
            writer.writerows(rows)

    early = [c for c in SOLD_COLUMNS if c != "LotSizeAcres"]
    write("Sold202401.csv", early, [_sale("A", "2024-01-20"), _sale("L", "2024-01-20", PropertyType="Land")])
    write("Sold202401_filled.csv", [*early, "FillMethod", "FillTimestamp"], [_sale("never", "2024-01-20")])
    write("Sold202402_filled.csv", [*reversed(SOLD_COLUMNS), "FillMethod", "FillTimestamp"],
          [{**_sale("B", "2024-02-20", LotSizeAcres="0.5"), "FillMethod": "x", "FillTimestamp": "y"}])
    write("Sold202403.csv", SOLD_COLUMNS, [])
    write("Listing202401.csv", LISTING_COLUMNS, [{"ListingKey": "A", "PropertyType": "Residential",
                                                  "ListingContractDate": "2024-01-01"}])
    (folder / "notes.csv").write_text("not,a month\n")
    (tmp_path / "rates.csv").write_text("day,percent\n2024-01-04,6.5\n2024-02-01,7.0\n2024-02-08,.\n")
    square = [[[-119, 34], [-118, 34], [-118, 35], [-119, 35], [-119, 34]]]
    (tmp_path / "districts.geojson").write_text(json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "properties": {"DistrictName": "Shore", "DistrictType": "Unified"},
         "geometry": {"type": "Polygon", "coordinates": square}}]}))
    return tmp_path


def test_text_survives_and_files_are_listed(spark, files):
    tables = read_monthly_folder(spark, str(files / "months"))
    assert tables.files.count() == 5
    lines = {r.ListingKey: r for r in tables.sold_lines.collect()}
    assert set(lines) == {"A", "L", "never", "B"} and len({r.line_id for r in lines.values()}) == 4
    assert {r.PublicRemarks for r in lines.values()} == {REMARK} and lines["B"].LotSizeAcres == "0.5"


def test_one_file_is_read_by_many_tasks(spark, tmp_path):
    rng = random.Random(1)
    texts = ["".join(rng.choice(['a', 'é', '"', ',', '\n', '\n\n', '\r', ' ']) for _ in range(rng.choice([3, 9, 400]))) + "."
             for _ in range(300)]
    with open(tmp_path / "Sold202401.csv", "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, lineterminator="\r\n")
        writer.writerows([("ListingKey", "PublicRemarks"), *enumerate(texts)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        lines = read_monthly_folder(spark, str(tmp_path)).sold_lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((int(r.ListingKey), r.PublicRemarks) for r in lines) == list(enumerate(texts))
    assert len({r.line_id >> 33 for r in lines}) > 1


def test_chain_from_files(spark, files, capsys):
    main(["chain", str(files / "months"), str(files / "out"), "--rates", str(files / "rates.csv"),
          "--districts", str(files / "districts.geojson")])
    written = json.loads(capsys.readouterr().out)
    rows = {r.ListingKey: r for r in spark.read.parquet(written["outliers"]["filtered"]).collect()}
    assert {k: (r.rate_30yr_fixed, r.DistrictName) for k, r in rows.items()} == {"A": (6.5, "Shore"), "B": (7.0, "Shore")}


def test_folder_without_sold_files(spark, tmp_path):
    (tmp_path / "Listing202401.csv").write_text("ListingKey\n1\n")
    with pytest.raises(FileNotFoundError):
        read_monthly_folder(spark, str(tmp_path))


def test_wide_rows_become_python_values_in_small_parts():
    batches = [pa.RecordBatch.from_pydict({"n": list(range(a, b))}) for a, b in ((0, 10_000), (10_000, 10_001))]
    parts = list(in_small_parts(batches))
    assert max(p.num_rows for p in parts) <= ROWS_AT_ONCE
    assert [n for p in parts for n in p.column(0).to_pylist()] == list(range(10_001))


def test_work_files_of_whole_records_are_strongly_compressed(spark, files):
    records = _read_records(spark, [str(files / "months" / "Sold202401.csv")])
    assert records.count() == 2
    assert records.inputFiles() and all(f.endswith(".zstd.parquet") for f in records.inputFiles())
