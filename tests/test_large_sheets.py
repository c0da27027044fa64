"""Tests for decoding sheets too large to fit in memory. All workbooks, including corrupt ones, are synthetic."""

import errno
import tracemalloc
from unittest.mock import patch

import pyarrow as pa
import pytest

from casemill.sources import spool, workbooks
from casemill.vocabulary import CASH_AID
from tests.workbook_files import build_xlsx_file

PER_FILE_SCHEMA = pa.schema({"rejection": pa.string(), "sheet_name": pa.string()})


@pytest.fixture(autouse=True)
def little_memory():
    with patch.object(workbooks, "_CELLS_PER_BATCH", 700), patch.object(
        spool, "_BYTES_IN_MEMORY", 10_000
    ):
        yield


def make_workbook_batch(num_rows, trailing_xml=""):
    rows_xml = "".join(
        f'<row><c t="s"><v>{row}</v></c><c><v>{row}</v></c></row>'
        for row in range(num_rows)
    )
    shared_strings = "".join(f"<si><t>Comté {row}</t></si>" for row in range(num_rows))
    record = {
        "dataset": CASH_AID,
        "rejection": None,
        "content": build_xlsx_file(
            [("Recipients", rows_xml + trailing_xml)], shared_strings
        ),
    }
    return pa.RecordBatch.from_pylist([record])


def decode_workbook(batch):
    return pa.Table.from_batches(
        workbooks._decode_workbooks(PER_FILE_SCHEMA, "", [batch])
    ).to_pylist()


def measure_peak_bytes(batch):
    """Return the peak memory used during decoding, excluding the compressed file itself."""
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        peak_arrow_bytes = max(
            pa.total_allocated_bytes() - baseline_bytes
            for _ in workbooks._decode_workbooks(PER_FILE_SCHEMA, "", [batch])
        )
        return peak_arrow_bytes + tracemalloc.get_traced_memory()[1] - batch.nbytes
    finally:
        tracemalloc.stop()


def test_peak_memory_stays_bounded_as_sheet_grows():
    decode_workbook(make_workbook_batch(1))
    assert measure_peak_bytes(make_workbook_batch(30_000)) < 1.5 * measure_peak_bytes(
        make_workbook_batch(3000)
    )


def test_duplicate_cell_positions_keep_last_value_across_batches():
    cells = decode_workbook(
        make_workbook_batch(
            2500,
            '<row r="1"><c r="A1"><v>late</v></c><c r="B1"/><c r="ZZ1"><v>far</v></c></row>',
        )
    )
    unchanged_cells = [
        cell
        for row in range(1, 2500)
        for cell in ((row, 0, f"Comté {row}"), (row, 1, str(row)))
    ]
    actual = sorted(
        (cell["row_idx"], cell["col_idx"], cell["cell_text"]) for cell in cells
    )
    assert actual == [(0, 0, "late"), (0, 701, "far"), *unchanged_cells]


@pytest.mark.parametrize("ending", ["<row>", '<row><c t="s"><v>2500</v></c></row>'])
def test_corruption_at_end_of_large_sheet_rejects_entire_sheet(ending):
    cells = decode_workbook(make_workbook_batch(2500, ending))
    assert [(cell["rejection"], cell["row_idx"]) for cell in cells] == [
        (workbooks.UNREADABLE, None)
    ]


def test_full_disk_fails_task_instead_of_rejecting_workbook():
    with patch.object(
        spool.SpillBuffer, "add", side_effect=OSError(errno.ENOSPC, "full")
    ), pytest.raises(OSError):
        decode_workbook(make_workbook_batch(1))
