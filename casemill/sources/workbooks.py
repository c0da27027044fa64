"""Decode Excel workbooks inside Spark tasks.

Spark cannot read these formats, so this step runs in Python. It only extracts the cells of the data
sheet; all further processing uses DataFrames. Each input row is a workbook with a `dataset` and
binary `content`. Columns other than `content` are passed through.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casemill.schemas import INT, TEXT, build_schema
from casemill.session import ship_package
from casemill.sources import xls, xlsx
from casemill.sources.spool import SpillBuffer
from casemill.vocabulary import (
    CASH_AID,
    CASH_AID_SHEET_PREFIX,
    ELIGIBILITY,
    caseload_sheet_name,
)

UNREADABLE = "UNREADABLE"
NO_DATA_SHEET = "NO_DATA_SHEET"

_CELLS_PER_BATCH = 50_000
_TILE_ROWS, _TILE_COLUMNS = 1000, 50
_CELL_SCHEMA = build_schema(row_idx=INT, col_idx=INT, cell_text=TEXT)


def extract_sheet_cells(workbooks_df: DataFrame, program: str = "") -> DataFrame:
    """Return one row per non-empty cell of each data sheet, with sheet_name, row_idx, col_idx and cell_text.

    A workbook with no cells yields one row with null cell columns. The input must have a `rejection` column:
    workbooks already rejected are not opened, and those that cannot be read get their rejection reason there.
    """
    ship_package(workbooks_df.sparkSession)
    file_schema = StructType(
        [*workbooks_df.drop("content").schema, *build_schema(sheet_name=TEXT)]
    ).toNullable()
    return workbooks_df.mapInArrow(
        partial(_decode_workbooks, to_arrow_schema(file_schema), program),
        StructType([*file_schema, *_CELL_SCHEMA]),
    )


def _decode_workbooks(
    per_file: pa.Schema, program: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    null_cell_batch = pa.RecordBatch.from_pylist([{}], to_arrow_schema(_CELL_SCHEMA))
    for file in (
        batch.slice(index, 1).to_pylist()[0]
        for batch in batches
        for index in range(len(batch))
    ):
        with SpillBuffer() as spill_buffer:
            tiles = ()
            if not file["rejection"]:
                file["rejection"], file["sheet_name"], tiles = _read_data_sheet(
                    file.pop("content") or b"", file["dataset"], program, spill_buffer
                )
            cell_batches = (
                batch
                for tile in tiles
                for batch in tile.to_batches(_CELLS_PER_BATCH)
                if len(batch)
            )
            for batch in chain([next(cell_batches, null_cell_batch)], cell_batches):
                file_columns = [
                    pa.repeat(pa.scalar(file.get(field.name), field.type), len(batch))
                    for field in per_file
                ]
                yield pa.record_batch(
                    [*file_columns, *batch.columns],
                    [*per_file.names, *_CELL_SCHEMA.names],
                )


def _read_data_sheet(
    content: bytes, dataset: str, program: str, spill_buffer: SpillBuffer
) -> tuple[str | None, str | None, Iterable[pa.Table]]:
    """Return the rejection reason, if any, and the data sheet's name and non-empty cells."""
    try:
        workbook = (
            xls.XlsWorkbook(content)
            if content.startswith(xls.SIGNATURE)
            else xlsx.XlsxWorkbook(content)
        )
        sheet_index = _find_data_sheet_index(workbook.sheet_names, dataset, program)
        if sheet_index is None:
            return NO_DATA_SHEET, None, ()
        return (
            None,
            workbook.sheet_names[sheet_index],
            _deduplicate_cells(workbook.cells(sheet_index), spill_buffer),
        )
    except Exception as error:
        # Re-raise memory and disk errors, which do not indicate a corrupt workbook.
        if isinstance(error, MemoryError) or (
            isinstance(error, OSError) and error.errno
        ):
            raise
        # Corrupt data can raise in any decoding layer, and one bad file must not fail the job.
        return UNREADABLE, None, ()


def _deduplicate_cells(
    cells: Iterator[tuple[int, int, str]], spill_buffer: SpillBuffer
) -> Iterator[pa.Table]:
    """Deduplicate cells by position, keeping the last value and dropping empty cells.

    Corruption at the end of a sheet rejects the whole sheet, so all cells are read eagerly into the spill buffer.
    They are returned one tile (a block of rows and columns) at a time, regardless of their order in the file.
    """
    schema = to_arrow_schema(_CELL_SCHEMA)
    batch_indices_by_tile = defaultdict(list)
    while chunk := list(islice(cells, _CELLS_PER_BATCH)):
        cells_by_tile = defaultdict(list)
        for cell in chunk:
            cells_by_tile[cell[0] // _TILE_ROWS, cell[1] // _TILE_COLUMNS].append(cell)
        for tile, tile_cells in cells_by_tile.items():
            batch_indices_by_tile[tile].append(
                spill_buffer.add(
                    pa.record_batch(list(zip(*tile_cells)), schema=schema)
                    .serialize()
                    .to_pybytes()
                )
            )

    def deduplicate_tile(batch_indices: list[int]) -> pa.Table:
        latest = schema.empty_table()
        for index in batch_indices:
            combined = pa.Table.from_batches(
                [
                    *latest.to_batches(),
                    pa.ipc.read_record_batch(spill_buffer[index], schema),
                ]
            )
            grouped = combined.group_by(["row_idx", "col_idx"], use_threads=False)
            latest = grouped.aggregate([("cell_text", "last")]).rename_columns(
                schema.names
            )
        return latest.filter(pc.not_equal(latest["cell_text"], ""))

    return map(deduplicate_tile, batch_indices_by_tile.values())


def _find_data_sheet_index(
    sheet_names: list[str], dataset: str, program: str
) -> int | None:
    """Find the data sheet: the first prefix match for cash aid, the last name match or the only sheet for caseload."""
    if dataset == CASH_AID:
        return next(
            (
                index
                for index, name in enumerate(sheet_names)
                if name.strip().upper().startswith(CASH_AID_SHEET_PREFIX)
            ),
            None,
        )
    if dataset == ELIGIBILITY and len(sheet_names) > 1:
        expected_name = _normalize_sheet_name(caseload_sheet_name(program))
        return max(
            (
                index
                for index, name in enumerate(sheet_names)
                if _normalize_sheet_name(name) == expected_name
            ),
            default=None,
        )
    return 0 if sheet_names else None


def _normalize_sheet_name(name: str) -> str:
    return name.upper().replace(" ", "")
