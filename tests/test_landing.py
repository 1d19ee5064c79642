"""Tests for the land command on synthetic deliveries in formats that Spark reads natively."""

import json

import pyarrow as pa
import pytest
from pyarrow import orc, parquet

from visitmart import cli

WRITERS = {
    "parquet": parquet.write_table,
    "orc": orc.write_table,
    "json": lambda table, path: path.write_text(
        "\n".join(map(json.dumps, table.to_pylist()))
    ),
}


@pytest.mark.parametrize("file_format", WRITERS)
def test_each_delivery_lands_once_with_all_columns(spark, tmp_path, file_format):
    raw_dir = tmp_path / "raw"
    landing_dir = tmp_path / "landing"
    write = WRITERS[file_format]
    (raw_dir / "late").mkdir(parents=True)
    write(
        pa.table({"cicid": [1], "fltno": ["007"]}), raw_dir / f"april 1.{file_format}"
    )
    write(
        pa.table({"cicid": [2, 3], "source_file": [None, "june.sas7bdat"]}),
        raw_dir / "late" / f"may.{file_format}",
    )
    options = cli.build_parser().parse_args(
        ["land", str(raw_dir), str(landing_dir), "--file-format", file_format]
    )
    assert [cli.run(spark, options), cli.run(spark, options)] == [0, 1]
    landed = {
        path.parent.name: json.loads(path.read_text())
        for path in landing_dir.glob("*/*/part-*.json")
    }
    assert landed == {
        "april 1": {"cicid": 1, "fltno": "007"},
        "may": {"cicid": 2},
        "june": {"cicid": 3},
    }
