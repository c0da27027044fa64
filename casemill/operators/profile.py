"""Single-pass profiling of a table's string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
    when,
    xxhash64,
)

from casemill.functions.logic import unpivot_columns
from casemill.functions.text import is_blank

# A HyperLogLog sketch with 2**15 buckets has a standard error of about 0.6 percent.
_SKETCH_BITS = 15


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return one row per string column with exact counts, min, max, max length and an approximate distinct count."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.agg(
        unpivot_columns(
            "column_name",
            {name: _column_statistics(col(name)) for name in string_columns},
        )
    )


def _column_statistics(column: Column) -> dict[str, Column]:
    # Hash the values first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(when(column.isNotNull(), xxhash64(column)), _SKETCH_BITS)
    return {
        "row_count": count("*"),
        "null_count": count_if(column.isNull()),
        "blank_count": count_if(is_blank(column)),
        "min_value": F.min(column),
        "max_value": F.max(column),
        "max_length": F.max(length(column)),
        "distinct_estimate": hll_sketch_estimate(sketch),
    }
