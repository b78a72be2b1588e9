"""Published tables stay readable while they are replaced; jobs leave no work files behind."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.errors import PySparkException

from homesale.__main__ import main
from homesale.session import checkpoint_root
from homesale.sources.sinks import read_table, write_table


def test_broken_write_leaves_the_earlier_edition(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(spark.range(5), path)
    failing = spark.range(0, 1000, 1, 4).selectExpr("IF(id = 999, raise_error('broken on purpose'), id) AS id")
    with pytest.raises(PySparkException):
        write_table(failing, path)
    assert read_table(spark, path).count() == 5

    def refuse(written):
        assert written.count() == 7
        raise ValueError("refused")

    with pytest.raises(ValueError):
        write_table(spark.range(7), path, check=refuse)
    assert read_table(spark, path).count() == 5
    reader = read_table(spark, path)
    write_table(spark.range(7), path)
    assert (reader.count(), read_table(spark, path).count()) == (5, 7)


def test_texts_that_come_again_are_stored_once(spark, tmp_path):
    # 40 blocks of 1,000 rows, each with 100 texts of its own. The texts are made up for the test.
    rows = spark.range(0, 40_000, 1, 1).selectExpr("id", "100 * (id div 1000) + id % 100 AS text")
    parts = ", ".join(f"sha2(concat(text, '-{i}'), 512)" for i in range(8))
    written = write_table(rows.selectExpr("id", f"concat({parts}) AS text"), str(tmp_path / "table"))
    size = sum(os.path.getsize(os.path.join(written, f)) for f in os.listdir(written))
    assert size < 0.75 * 4_000 * 8 * 128
    assert read_table(spark, written).selectExpr("count(text)", "count(DISTINCT text)").first() == (40_000, 4_000)


def test_every_stage_table_is_written_once(spark, data_root, tmp_path, capsys):
    before = {os.path.join(*x) for d, _, fs in os.walk(checkpoint_root(spark).removeprefix("file:")) for x in ((d, f) for f in fs)}
    main(["chain", os.path.join(data_root, "sf0.001"), str(tmp_path)])
    written = json.loads(capsys.readouterr().out)
    after = {os.path.join(*x) for d, _, fs in os.walk(checkpoint_root(spark).removeprefix("file:")) for x in ((d, f) for f in fs)}
    assert after <= before
    for path in (written["features"]["enriched"], written["outliers"]["flagged"]):
        folder = os.path.dirname(path.removeprefix("file:"))
        assert [d for d in os.listdir(folder) if d.startswith("part-")] == [os.path.basename(path)]
        assert read_table(spark, folder).count() == spark.read.parquet(path).count() > 0
