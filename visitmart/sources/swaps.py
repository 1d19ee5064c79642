"""Replace or drop selected partitions of a table, leaving the others unchanged.

New rows are staged in a hidden folder. A manifest is written before any folder is moved, so an interrupted
swap can be resumed. Old folders are kept under ``_swaps`` for a retention job; nothing is deleted.
"""

import json
import uuid
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame

from visitmart.sources import files
from visitmart.sources.tables import Table


def swap_partitions(table: Table, folders: Iterable[str], rows: DataFrame) -> None:
    """Replace ``folders`` with ``rows``, which may derive from the table. Rows outside them must be in new partitions."""
    swap_folder = f"_swaps/{uuid.uuid4().hex}"
    staging_table = replace(table, path=f"{table.path}/{swap_folder}/new")
    staging_table.save(rows, "errorifexists")
    manifest = {
        "swap": swap_folder,
        "old": sorted(folders),
        "new": sorted(staging_table.partitions().values()),
    }
    files.write_marker_file(
        table.spark, _pending_swap_path(table), json.dumps(manifest)
    )
    recover_pending_swap(table)


def recover_pending_swap(table: Table) -> None:
    """Complete the table's pending swap, if any. Call this before reading rows to rewrite."""
    spark = table.spark
    manifest_json = files.read_marker_file(table.spark, _pending_swap_path(table))
    if not manifest_json:
        return
    manifest = json.loads(manifest_json)
    swap_path = f"{table.path}/{manifest['swap']}"
    for folder in manifest["old"]:
        if not files.exists(spark, f"{swap_path}/old/{folder}"):
            files.move(spark, f"{table.path}/{folder}", f"{swap_path}/old/{folder}")
    for folder in manifest["new"]:
        if files.exists(spark, f"{swap_path}/new/{folder}"):
            files.move(spark, f"{swap_path}/new/{folder}", f"{table.path}/{folder}")
    files.write_marker_file(spark, _pending_swap_path(table), "")


def _pending_swap_path(table: Table) -> str:
    return f"{table.path}/_swaps/pending"
