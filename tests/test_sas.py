"""Test the SAS reader on synthetic files: each row is read exactly once regardless of split boundaries."""

import json

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.sas_writer import encode
from tests.support import rows
from visitmart import commands
from visitmart.sources.sas import read_sas

ROWS = [
    (number, None if number % 5 == 0 else f"é{number}", number * 0.5)
    for number in range(1500)
]
TABLE = pa.table(
    [*map(list, zip(*ROWS)), [" " * 30] * len(ROWS)],
    names=["CICID", "gender", "I94bir", "ignored"],
)


@pytest.mark.parametrize("compress", [False, True])
@pytest.mark.parametrize("split_bytes", [700, 1024, 4096, 10_000, 1 << 20])
def test_reads_each_row_once_for_any_split_size(spark, tmp_path, compress, split_bytes):
    folder = tmp_path / "year 2016" / "100%"
    folder.mkdir(parents=True)
    (folder / "april.sas7bdat").write_bytes(
        encode(TABLE, page_bytes=4096, compress=compress)
    )
    (folder / "readme.txt").write_text("not data")
    decoded = read_sas(spark, str(tmp_path), split_bytes=split_bytes).toArrow()
    assert rows(decoded, "cicid", "gender", "i94bir") == ROWS
    assert set(rows(decoded, "source_file", "airline")) == {("april.sas7bdat", None)}


def test_landing_preserves_undeclared_columns(spark, tmp_path):
    (tmp_path / "april.sas7bdat").write_bytes(
        encode(pa.table({"cicid": [1], "FLTNO": ["007"], "biryear": [1980]}))
    )
    (tmp_path / "may.sas7bdat").write_bytes(
        encode(pa.table({"cicid": [2], "fltno": [8]}))
    )
    commands.land(spark, str(tmp_path), str(tmp_path / "landing"))
    landed = {
        path.parent.name: json.loads(path.read_text())
        for path in tmp_path.rglob("part-*.json")
    }
    assert landed == {
        "april": {"cicid": 1, "biryear": 1980.0, "fltno": "007"},
        "may": {"cicid": 2, "fltno": "8"},
    }


def test_file_without_rows_returns_empty_dataframe(spark, tmp_path):
    (tmp_path / "april.sas7bdat").write_bytes(encode(TABLE.slice(0, 0)))
    assert read_sas(spark, str(tmp_path)).count() == 0


def test_file_truncated_at_page_boundary_raises(spark, tmp_path):
    (tmp_path / "april.sas7bdat").write_bytes(encode(TABLE, page_bytes=4096)[:-4096])
    with pytest.raises(PythonException, match="cut off"):
        read_sas(spark, str(tmp_path)).count()
