"""Decode one byte range of a SAS7BDAT file inside a task.

A file consists of a header followed by fixed-size pages, and rows never span pages. Each page belongs to the
range it starts in. pandas does the decoding; ``PageRangeReader`` only restricts it to the pages of that range.

This module and everything it imports from the package are pickled by value for the executors.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pandas as pd
import pyarrow as pa
from pandas.io.sas import sas_constants
from pandas.io.sas.sas7bdat import SAS7BDATReader

from visitmart.sources.task_files import resolve_arrow_path

BATCH_BYTES = 16 << 20


class PageRangeReader(SAS7BDATReader):
    """Reads the column metadata at the start of a file, then only the pages in one byte range."""

    def __init__(self, handle: BinaryIO, start: int, end: int):
        super().__init__(
            handle, convert_dates=False, encoding="infer", compression=None
        )
        self._end = end
        current_page_offset = handle.tell() - self._page_length
        if start > current_page_offset:
            handle.seek(start + (self.header_length - start) % self._page_length)
            self._read_next_page()
        else:
            self._exhausted = current_page_offset >= end

    def frames(self) -> Iterator[pd.DataFrame]:
        """Yield the rows in the range as pandas DataFrames of bounded size."""
        while not self._exhausted:
            pdf = self.read(max(1, BATCH_BYTES // self.row_length))
            if pdf.empty:
                return
            yield pdf

    def _get_properties(self) -> None:
        super()._get_properties()
        if self.encoding == "infer":
            self.encoding = self.default_encoding
        is_padded = (
            self._read_bytes(sas_constants.align_2_offset, 1)
            == sas_constants.align_1_checker_value
        )
        num_pages = self._read_uint(
            sas_constants.page_count_offset + (4 if is_padded else 0), self._int_length
        )
        self.declared_size = self.header_length + num_pages * self._page_length

    def _read_next_page(self) -> bool:
        self._exhausted = (
            self._path_or_buf.tell() >= self._end or super()._read_next_page()
        )
        return self._exhausted

    def _chunk_to_dataframe(self) -> pd.DataFrame:
        num_rows = self._current_row_in_chunk_index
        self._string_chunk, self._byte_chunk = (
            self._string_chunk[:, :num_rows],
            self._byte_chunk[:, : 8 * num_rows],
        )
        return super()._chunk_to_dataframe()


def decode_range(
    uri: str, start: int, end: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Decode a byte range into record batches with the given schema. ``source_file`` is set to the file name."""
    with _open_range(uri, start, end) as reader:
        for pdf in reader.frames():
            normalized_pdf = pdf.rename(columns=str.lower).assign(
                source_file=uri.rpartition("/")[2]
            )
            yield pa.record_batch(
                [_to_arrow_array(normalized_pdf, field) for field in schema],
                schema=schema,
            )


def describe_columns(uri: str) -> pa.RecordBatch:
    """Return the lowercase ``name`` and an ``is_text`` flag for each column in a file."""
    with _open_range(uri, 0, 0) as reader:
        names = [name.lower() for name in reader.column_names]
        return pa.record_batch(
            {"name": names, "is_text": reader.column_types() == b"s"}
        )


@contextmanager
def _open_range(uri: str, start: int, end: int) -> Iterator[PageRangeReader]:
    filesystem, path = resolve_arrow_path(uri)
    with filesystem.open_input_file(path) as handle:
        file_size = handle.size()
        try:
            reader = PageRangeReader(handle, start, end)
            if file_size < reader.declared_size:
                raise ValueError(
                    f"it is cut off after {file_size} of {reader.declared_size} bytes"
                )
            yield reader
        except (ValueError, OSError) as error:
            raise ValueError(f"cannot decode {uri}: {error}") from error


def _to_arrow_array(pdf: pd.DataFrame, field: pa.Field) -> pa.Array:
    if field.name not in pdf:
        return pa.nulls(len(pdf), field.type)
    return pa.array(pdf[field.name], from_pandas=True).cast(field.type)
