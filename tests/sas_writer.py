"""A minimal SAS7BDAT writer, based on the public description of the format (Shotwell, 2013).

Generates synthetic files for testing the reader. The files are 64-bit, little-endian and UTF-8,
and populate only the fields that readers use.
"""

import struct
from itertools import groupby

import numpy as np
import pyarrow as pa
from pandas.io.sas import sas_constants

HEADER_BYTES = 1024
PAGE_HEADER_BYTES = 40
POINTER_BYTES = 24
META_PAGE = 0x0000
DATA_PAGE = 0x0100
MIX_PAGE = 0x0200
UTF8 = 20


def encode(table: pa.Table, page_bytes: int = 65536, compress: bool = False) -> bytes:
    """Serialise a table of string and numeric columns to SAS7BDAT bytes, with optional RLE compression."""
    rows = _to_fixed_width_rows(table)
    row_bytes = rows.dtype.itemsize
    page_bytes = max(page_bytes, 4096, 2 * row_bytes + 1024)

    def build_metadata(rows_on_first_page):
        return [
            (blob, 0, 0)
            for blob in _build_metadata_subheaders(rows, rows_on_first_page, compress)
        ]

    if compress:
        compressed_rows = [(_run_length_encode(row.tobytes()), 4, 1) for row in rows]
        pages = [
            _build_page(page_bytes, META_PAGE, group)
            for group in _paginate_subheaders(
                build_metadata(0) + compressed_rows, page_bytes
            )
        ]
    else:
        used_bytes = PAGE_HEADER_BYTES + sum(
            POINTER_BYTES + len(blob) for blob, _, _ in build_metadata(0)
        )
        first_page_rows = (page_bytes - used_bytes) // row_bytes
        rows_per_page = min((page_bytes - PAGE_HEADER_BYTES) // row_bytes, 0x7FFF)
        pages = [
            _build_page(
                page_bytes,
                MIX_PAGE if first_page_rows else META_PAGE,
                build_metadata(first_page_rows),
                rows[:first_page_rows],
            )
        ]
        pages += [
            _build_page(page_bytes, DATA_PAGE, [], rows[i : i + rows_per_page])
            for i in range(first_page_rows, len(rows), rows_per_page)
        ]
    return _build_header(page_bytes, len(pages)) + b"".join(pages)


def _to_fixed_width_rows(table: pa.Table) -> np.ndarray:
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_string(column.type):
            text = column.fill_null("").cast(pa.binary()).to_numpy().astype("S")
            columns[name] = (
                np.char.ljust(text, text.dtype.itemsize) if len(text) else text
            )
        else:
            columns[name] = (
                column.cast(pa.float64(), safe=False).to_numpy().astype("<f8")
            )
    return np.asarray(np.rec.fromarrays(list(columns.values()), names=list(columns)))


def _build_header(page_bytes: int, page_count: int) -> bytes:
    header = bytearray(HEADER_BYTES)
    header[:32] = sas_constants.magic
    header[32] = header[35] = ord("3")
    header[37], header[70] = 1, UTF8
    struct.pack_into("<IIQ", header, 200, HEADER_BYTES, page_bytes, page_count)
    return bytes(header)


def _build_metadata_subheaders(
    rows: np.ndarray, rows_on_first_page: int, compress: bool
) -> list[bytes]:
    """Build the subheaders for row size, column count, text, names, attributes and formats."""
    names = rows.dtype.names
    row_size = bytearray(b"\xf7" * 4 + bytes(804))
    struct.pack_into("<QQ", row_size, 40, rows.dtype.itemsize, len(rows))
    struct.pack_into("<Q", row_size, 72, len(names))
    struct.pack_into("<Q", row_size, 120, rows_on_first_page)

    text = bytearray(
        bytes(12)
        + (sas_constants.rle_compression if compress else bytes(8))
        + bytes(24)
    )
    name_pointers = attributes = b""
    for name in names:
        column_type, offset = rows.dtype.fields[name]
        name_pointers += struct.pack("<HHH2x", 0, len(text), len(name))
        attributes += struct.pack(
            "<QI2xBx", offset, column_type.itemsize, 2 if column_type.kind == "S" else 1
        )
        text += name.encode("ascii")
    struct.pack_into("<H", text, 0, len(text))
    return [
        bytes(row_size),
        b"\xf6" * 4 + struct.pack("<4xQ8x", len(names)),
        b"\xfd" + b"\xff" * 7 + bytes(text),
        b"\xff" * 8 + bytes(8) + name_pointers + bytes(12),
        b"\xfc" + b"\xff" * 7 + bytes(8) + attributes + bytes(12),
        *(b"\xfe\xfb" + b"\xff" * 6 + bytes(56) for _ in names),
    ]


def _build_page(
    page_bytes: int, page_type: int, subheaders: list, rows: np.ndarray = np.empty(0)
) -> bytes:
    """Build a page with pointers and then rows at the start, and subheaders written backwards from the end."""
    page = bytearray(page_bytes)
    struct.pack_into(
        "<HHH", page, 32, page_type, len(subheaders) + len(rows), len(subheaders)
    )
    write_offset = PAGE_HEADER_BYTES
    subheader_offset = page_bytes
    for blob, compression, subheader_type in subheaders:
        subheader_offset -= len(blob)
        page[subheader_offset : subheader_offset + len(blob)] = blob
        struct.pack_into(
            "<QQBB",
            page,
            write_offset,
            subheader_offset,
            len(blob),
            compression,
            subheader_type,
        )
        write_offset += POINTER_BYTES
    page[write_offset : write_offset + rows.nbytes] = rows.tobytes()
    return bytes(page)


def _paginate_subheaders(subheaders: list, page_bytes: int) -> list[list]:
    pages, free_bytes = [], 0
    for subheader in subheaders:
        required_bytes = POINTER_BYTES + len(subheader[0])
        if required_bytes > free_bytes:
            pages.append([])
            free_bytes = page_bytes - PAGE_HEADER_BYTES
        pages[-1].append(subheader)
        free_bytes -= required_bytes
    return pages


def _run_length_encode(row: bytes) -> bytes:
    """Run-length encode a row if that shortens it, using only 0xEn (n + 2 spaces) and 0x8n (n + 1 literal bytes)."""
    encoded = bytearray()
    for is_blank, run in groupby(row, lambda byte: byte == 0x20):
        run = bytes(run)
        for offset in range(0, len(run), 16):
            chunk = run[offset : offset + 16]
            if is_blank and len(chunk) > 1:
                encoded.append(0xE0 + len(chunk) - 2)
            else:
                encoded += bytes([0x80 + len(chunk) - 1]) + chunk
    return bytes(encoded) if len(encoded) < len(row) else row
