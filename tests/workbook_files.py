"""Helpers that build raw XLSX and XLS files for the decoder tests."""

import io
import struct
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape, quoteattr

from casemill.sources.xls import SIGNATURE

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def build_xlsx_file(
    sheets: Sequence[tuple[str, str]], shared_strings: str = ""
) -> bytes:
    """Build an XLSX workbook from (sheet name, row XML) pairs. Worksheet parts are numbered in reverse sheet order."""

    def build_relationships(*entries: tuple[str, str, str]) -> str:
        elements = (
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, rel_type, target in entries
        )
        return f"<Relationships>{''.join(elements)}</Relationships>"

    parts = {
        f"s{index}": f"worksheets/sheet{len(sheets) - index}.xml"
        for index in range(len(sheets))
    }
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="{rel_id}"/>'
        for rel_id, (name, _) in zip(parts, sheets)
    )
    output = io.BytesIO()
    with zipfile.ZipFile(output, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "_rels/.rels",
            build_relationships(("main", "officeDocument", "xl/workbook.xml")),
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{MAIN_NS}" xmlns:r="{RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        entries = [(rel_id, "worksheet", part) for rel_id, part in parts.items()]
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            build_relationships(*entries, ("text", "sharedStrings", "/xl/strings.xml")),
        )
        archive.writestr(
            "xl/strings.xml", f'<sst xmlns="{MAIN_NS}">{shared_strings}</sst>'
        )
        for part, (_, rows_xml) in zip(parts.values(), sheets):
            archive.writestr(
                f"xl/{part}",
                f'<worksheet xmlns="{MAIN_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
            )
    return output.getvalue()


def build_xlsx_rows(grid: Sequence[Sequence[str]]) -> str:
    """Build row XML with inline strings and no cell references."""
    cells = (
        "".join(f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' for text in row)
        for row in grid
    )
    return "".join(f"<row>{row}</row>" for row in cells)


def record(record_type: int, data: bytes = b"") -> bytes:
    return struct.pack("<HH", record_type, len(data)) + data


def build_xls_cell(record_type: int, row: int, column: int, data: bytes) -> bytes:
    return record(record_type, struct.pack("<HHH", row, column, 15) + data)


def build_xls_labels(grid: Sequence[Sequence[str]]) -> bytes:
    """Build BIFF LABEL cell records with inline text."""
    return b"".join(
        build_xls_cell(
            0x0204,
            row,
            column,
            struct.pack("<HB", len(text), 1) + text.encode("utf-16-le"),
        )
        for row, texts in enumerate(grid)
        for column, text in enumerate(texts)
    )


def build_xls_file(
    sheets: Sequence[tuple[str, bytes]], global_records: bytes = b""
) -> bytes:
    """Build an XLS workbook from (sheet name, cell records) pairs, as a compound file with 512-byte sectors."""

    def build_substream(substream_type: int, records: bytes) -> bytes:
        return (
            record(0x0809, struct.pack("<HH12x", 0x0600, substream_type))
            + records
            + record(0x000A)
        )

    def build_globals(first_sheet_offset: int) -> bytes:
        offsets = (
            first_sheet_offset + sum(map(len, sheet_streams[:index]))
            for index in range(len(sheets))
        )
        names = (name.encode("latin-1") for name, _ in sheets)
        sheet_records = (
            record(0x0085, struct.pack("<IHBB", offset, 0, len(name), 0) + name)
            for offset, name in zip(offsets, names)
        )
        return build_substream(0x0005, b"".join(sheet_records) + global_records)

    sheet_streams = [build_substream(0x0010, cells) for _, cells in sheets]
    return _build_compound_file(
        build_globals(len(build_globals(0))) + b"".join(sheet_streams)
    )


def _build_compound_file(stream: bytes) -> bytes:
    """Build a compound file with the FAT, directory and mini FAT in sectors 0-2 and data sectors in reverse order."""

    def pack_directory_entry(
        name: str, object_type: int, start_sector: int, length: int
    ) -> bytes:
        encoded = f"{name}\0".encode("utf-16-le")
        return struct.pack(
            "<64sHB49xiQ", encoded, len(encoded), object_type, start_sector, length
        )

    def pack_allocation_table(next_sectors: list[int]) -> bytes:
        return struct.pack(f"<{len(next_sectors)}i", *next_sectors).ljust(512, b"\xff")

    sectors = [
        stream[start : start + 512].ljust(512, b"\0")
        for start in range(0, len(stream), 512)
    ]
    first_sector = 2 + len(sectors)
    use_mini_stream = len(stream) < 4096
    root_entry = (
        pack_directory_entry("Root Entry", 5, first_sector, 512 * len(sectors))
        if use_mini_stream
        else pack_directory_entry("Root Entry", 5, -2, 0)
    )
    header = struct.pack(
        "<8s16x5H6x10i",
        SIGNATURE,
        62,
        3,
        0xFFFE,
        9,
        6,
        0,
        1,
        1,
        0,
        4096,
        2,
        1,
        -2,
        0,
        0,
    )
    return b"".join(
        [
            header.ljust(512, b"\xff"),
            pack_allocation_table([-3, -2, -2, -2, *range(3, first_sector)]),
            (
                root_entry
                + pack_directory_entry(
                    "Workbook", 2, 0 if use_mini_stream else first_sector, len(stream)
                )
            ).ljust(512, b"\0"),
            pack_allocation_table(
                [*range(1, -(-len(stream) // 64)), -2] if use_mini_stream else []
            ),
            *reversed(sectors),
        ]
    )
