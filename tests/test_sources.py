"""Test readers, writers and versioned tables. All corrupt lines and files here are synthetic."""

import json
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException, PythonException

from tests.support import (
    assert_tables_equal,
    make_line_rows,
    record,
    make_records_df,
    rows,
    table,
    values,
)
from visitmart.sources import files, json_lines, landing, queries, versions
from visitmart.sources.delimited import CITY_CSV, PORT_CSV, TEMPERATURE_CSV
from visitmart.sources.inputs import read_source
from visitmart.sources.sas import read_sas
from visitmart.sources.schemas import LONG, TEXT, schema_of
from visitmart.sources.tables import Table
from visitmart.sources.versions import LogTable, SnapshotTable

EXPECTED_JSON_STATUSES = {
    '{"i94yr":2016,"gender":"F"}': "ok",
    ' { "gender" : null , "other" : [1, {"i94yr": "x"}] } ': "ok",
    '{"I94YR":"case matters"}': "ok",
    "  ": "blank",
    '{"i94yr":"2016"}': "bad_type",
    '{"i94yr":""}': "bad_type",
    '{"i94addr":12}': "bad_type",
    '{"gender":false}': "bad_type",
    '{"i94yr":2016': "malformed",
    '{"i94yr":"cut off': "malformed",
    '{"i94yr":NaN}': "malformed",
    "{}{}": "malformed",
    "{},{}": "malformed",
    "[{}]": "malformed",
    '{}],"more":[{}': "malformed",
    '{}],"more":null}}': "malformed",
    "null": "malformed",
    "\t": "malformed",
}


def make_json_lines_df(spark, lines):
    return table(
        spark, "arrival_json_lines", make_line_rows(list(lines), folder="april")
    )


def test_valid_json_line_requires_exactly_one_well_typed_object(spark):
    lines = make_json_lines_df(spark, EXPECTED_JSON_STATUSES)
    assert (
        dict(rows(json_lines.classify_lines(lines), "line_text", "status"))
        == EXPECTED_JSON_STATUSES
    )
    assert values(json_lines.fact_records(lines), "i94yr") == [None, None, 2016.0]


def test_non_fact_fields_are_cast_leniently(spark):
    lines = [
        '{"cicid":6.0,"admnum":5.5E10,"airline":"X"}',
        '{"cicid":4611686018427387905,"admnum":"none"}',
    ]
    records = json_lines.arrival_records(make_json_lines_df(spark, lines))
    assert rows(records, "cicid", "admnum", "airline", "source_file") == [
        (6, 55_000_000_000, "X", "april"),
        (2**62 + 1, None, None, "april"),
    ]


@pytest.mark.parametrize(
    ("name", "csv"),
    [
        ("city_demographics", CITY_CSV),
        ("state_temperatures", TEMPERATURE_CSV),
        ("entry_ports", PORT_CSV),
    ],
)
def test_csv_round_trip_is_exact(spark, awkward_tables, root, name, csv):
    original = read_source(spark, awkward_tables, name)
    csv.write(original.repartition(2), root)
    assert_tables_equal(csv.read(spark, root, multi_line=True), original)


def test_csv_columns_are_selected_by_header_name(spark, tmp_path):
    path = tmp_path / "ports.csv"
    path.write_text("Opened,State Code,City,Port Code\r\n1950,12,Town,PA1\r\n")
    assert rows(PORT_CSV.read(spark, str(path))) == [("PA1", "Town", "12")]
    with pytest.raises(ValueError, match="lacks the columns"):
        TEMPERATURE_CSV.read(spark, str(path))


def test_mismatched_csv_headers_in_one_folder_raise(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Port Code,City,State Code\nPA1,Town,AA\n")
    (tmp_path / "b.csv").write_text("Port Code,State Code,City\nPB1,BB,Village\n")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        PORT_CSV.read(spark, str(tmp_path)).select("city").collect()


@pytest.mark.parametrize("last_line", ["PC1,Hamlet,CC", 'PC1,"Hamlet",CC'])
def test_truncated_record_raises_in_multiline_mode(spark, tmp_path, last_line):
    (tmp_path / "a.csv").write_text(
        f'Port Code,City,State Code\nPA1,Town,AA\nPB1,"Vil\n{last_line}\n'
    )
    with pytest.raises(Py4JJavaError):
        PORT_CSV.read(spark, str(tmp_path), multi_line=True).select(
            "port_code"
        ).collect()


def test_unclosed_quote_in_last_field_does_not_consume_later_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'Port Code,City,State Code\nPA1,Town,"A\nPB1,Village,BB\nPC1,Hamlet,CC\n'
    )
    with pytest.raises(PySparkException, match="never closes"):
        PORT_CSV.read(spark, str(tmp_path), multi_line=True).select(
            "port_code"
        ).collect()
    (tmp_path / "a.csv").write_text(
        'Port Code,State Code,City\nPA1,AA,"Town\nEast, West"\n'
    )
    assert rows(PORT_CSV.read(spark, str(tmp_path), multi_line=True)) == [
        ("PA1", "Town\nEast, West", "AA")
    ]


def test_landing_groups_files_by_stem_and_omits_null_fields(spark, root):
    records = make_records_df(
        spark,
        *(
            record(source_file=name, stay=None)
            for name in ("a.sas7bdat", "a.v2.sas7bdat", "b")
        ),
    )
    assert landing.land_records(records, root) == ["a", "b"]
    lines = [
        json.loads(line)
        for path in Path(root, "a").glob("*.json")
        for line in path.read_text().splitlines()
    ]
    assert len(lines) == 2 and not {"depdate", "source_file"} & lines[0].keys()


def test_landing_rejects_existing_folder_without_partial_writes(spark, root):
    landing.land_records(make_records_df(spark, record(source_file="b", cicid=1)), root)
    with pytest.raises(FileExistsError, match="already landed"):
        landing.land_records(
            make_records_df(
                spark, record(source_file="a"), record(source_file="b", cicid=2)
            ),
            root,
        )
    assert rows(landing.read_landed_records(spark, root), "folder", "cicid") == [
        ("b", 1)
    ]


def test_landing_fails_on_missing_input(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.land_arrivals_json(spark, str(tmp_path / "nowhere"))


def test_read_sas_raises_on_missing_or_corrupt_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_sas(spark, str(tmp_path))
    (tmp_path / "april.sas7bdat").write_bytes(b"not a SAS file" * 100)
    with pytest.raises(PythonException, match="cannot decode .*april.sas7bdat"):
        read_sas(spark, str(tmp_path)).collect()


def test_replace_overwrites_all_partitions_and_preserves_partition_types(spark, root):
    partitioned_table = Table(spark, root, schema_of(code=TEXT, n=LONG), ("code",))
    partitioned_table.replace(
        spark.createDataFrame([("old", 0)], partitioned_table.schema)
    )
    partitioned_table.replace(
        spark.createDataFrame([("012", 1), ("34", 2)], partitioned_table.schema)
    )
    assert rows(partitioned_table.read()) == [("012", 1), ("34", 2)]


def test_replace_rejects_non_table_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        Table(spark, str(tmp_path), schema_of(id=LONG)).replace(spark.range(1))
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


def test_uncommitted_version_is_not_visible_to_readers(spark, root):
    snapshots = SnapshotTable(spark, root, schema_of(id=LONG))
    assert snapshots.read().isEmpty()
    snapshots.write(spark.range(1))
    spark.range(50).write.parquet(snapshots.folder(snapshots.next_number()))
    assert values(snapshots.read(), "id") == [0]

    snapshots.write(snapshots.read().union(spark.range(1, 2)))
    assert values(snapshots.read(), "id") == [0, 1]
    assert snapshots.committed() == [1, 3] and snapshots.superseded() == [
        snapshots.folder(1)
    ]


def test_partially_committed_version_is_not_current(spark, root, monkeypatch):
    snapshots = SnapshotTable(spark, root, schema_of(id=LONG))
    snapshots.write(spark.range(1))
    monkeypatch.setattr(files, "write_marker", lambda *_: None)
    snapshots.write(spark.range(2))
    assert values(snapshots.read(), "id") == [0]


def test_long_log_is_read_from_compacted_folders_without_listing_history(
    spark, root, monkeypatch
):
    monkeypatch.setattr(versions, "RUNS_PER_FOLD", 3)
    log = LogTable(spark, root, schema_of(id=LONG))
    log.write(spark.range(1))
    monkeypatch.setattr(LogTable, "committed", None)
    for version in [*range(1, 13), 12]:
        assert values(log.write(spark.range(version, version + 1), version), "id") == [
            version
        ]

    assert values(log.read(), "id") == list(range(13)) and values(
        log.entries(before=8), "id"
    ) == list(range(8))
    folders = {
        str(Path(name.removeprefix("file://")).parent)
        for name in log.read().inputFiles()
    }
    assert len(folders) == 3 and folders == set(
        map(str, Path(root).glob("versions=*"))
    ) - set(log.superseded())
