"""Convert sparse Excel cells to the same line format that `sheets` parses from CSV text.

A sheet's layout is detected by aggregating its header and total cells, and only the cells that Bronze
keeps are pivoted into rows. No sheet is expanded into a dense grid or confined to a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    sequence,
    when,
    zeroifnull,
)

from casemill.functions.logic import first_matching_label
from casemill.functions.text import collapse_space
from casemill.operators.combine import union_all
from casemill.operators.joins import spread_join
from casemill.operators.sizes import get_shuffle_partitions
from casemill.plans.bronze.sheets import (
    FILE_COLUMNS,
    HEADER_ROW,
    STATE_TOTAL_LABEL,
    first_data_row,
    layout_rejection_conditions,
)
from casemill.sources.store import materialize
from casemill.vocabulary import (
    ELIGIBILITY,
    REPORT_CELL_COLUMNS,
    SHEET_COLUMNS,
    sheet_headers,
)

_BLANK_ROWS_PER_CHUNK = 100_000


def extract_workbook_lines(cells: DataFrame, program: str = "") -> DataFrame:
    """Return one row per line with `cells` in Bronze column order, plus one with a null `row_idx` per rejected workbook."""
    layouts = materialize(_detect_layouts(cells, program))
    valid_layouts = layouts.filter(isnull("rejection") & (col("start") < col("end")))
    data_cells = (
        spread_join(
            cells.select("file_id", "row_idx", "col_idx", "cell_text"),
            valid_layouts,
            ["file_id"],
        )
        .withColumn("slot", array_position("columns", col("col_idx")))
        .filter(
            (col("slot") > 0)
            & (col("row_idx") >= col("start"))
            & (col("row_idx") < col("end"))
        )
    )
    pivot_exprs = (
        F.max(when(col("slot") == index + 1, col("cell_text")))
        for index in range(len(SHEET_COLUMNS))
    )
    lines = (
        union_all(data_cells, _generate_row_indices(valid_layouts))
        .groupBy(*FILE_COLUMNS, "row_idx")
        .agg(array(*pivot_exprs).alias("cells"))
    )
    return union_all(
        lines, layouts.filter(isnotnull("rejection")).select(*FILE_COLUMNS, "rejection")
    )


def _detect_layouts(cells: DataFrame, program: str) -> DataFrame:
    """Return each workbook's `rejection` reason, the sheet `columns` to ingest, and the row range [`start`, `end`)."""
    row_idx = col("row_idx")
    col_idx = col("col_idx")
    text = col("cell_text")
    is_caseload = col("dataset") == ELIGIBILITY
    column_stats = cells.groupBy(*FILE_COLUMNS, "rejection", col_idx).agg(
        F.max(when(is_caseload & (row_idx == HEADER_ROW), collapse_space(text))).alias(
            "header"
        ),
        F.min(
            when(
                (row_idx > HEADER_ROW) & text.startswith(STATE_TOTAL_LABEL),
                row_idx.cast("long") + 1,
            )
        ).alias("through_total"),
        F.max(row_idx.cast("long") + 1).alias("size"),
    )
    positions = {
        name: when(col("header") == header, col_idx)
        for header, name in sheet_headers(program).items()
    }
    column_indices = array(*(F.min(positions[name]) for name in SHEET_COLUMNS))
    num_rows = zeroifnull(F.max("size"))
    county_idx = positions["county_name"]
    end_row = when(F.min(county_idx).isNull(), num_rows).otherwise(
        zeroifnull(min_by("through_total", county_idx))
    )
    return column_stats.groupBy(*FILE_COLUMNS).agg(
        coalesce(
            F.max("rejection"),
            first_matching_label(layout_rejection_conditions(num_rows, end_row)),
        ).alias("rejection"),
        when(is_caseload, column_indices)
        .otherwise(lit(list(range(len(REPORT_CELL_COLUMNS)))))
        .alias("columns"),
        first_data_row().alias("start"),
        end_row.alias("end"),
    )


def _generate_row_indices(layouts: DataFrame) -> DataFrame:
    """Generate every `row_idx` in [`start`, `end`) so that blank rows also produce a line."""
    chunk_start = col("first")
    last_row = col("end") - 1
    chunks = layouts.withColumn(
        "first", explode(sequence("start", last_row, lit(_BLANK_ROWS_PER_CHUNK)))
    )
    row_indices = sequence(
        chunk_start, least(chunk_start + _BLANK_ROWS_PER_CHUNK - 1, last_row)
    ).cast("array<int>")
    repartitioned = chunks.repartition(
        get_shuffle_partitions(layouts), "file_id", "first"
    )
    return repartitioned.select(*FILE_COLUMNS, explode(row_indices).alias("row_idx"))
