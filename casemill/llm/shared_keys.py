"""Skew-resistant filtering for rows with duplicate keys, in a single shuffle.

A key that repeats within a batch is already known to be a duplicate. Only its first row needs to be
colocated with rows from other batches; the rest get their own salt (`lane`), which spreads them across tasks.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, greatest, lit

_ALONE, _FIRST_OF_SEVERAL = 0, -1


def lanes(keys: np.ndarray) -> np.ndarray:
    """Compute the salt column `lane` for one batch of keys."""
    codes, _ = pd.factorize(keys)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    first_row_salt = np.where(np.bincount(codes)[codes] > 1, _FIRST_OF_SEVERAL, _ALONE)
    return np.where(is_first, first_row_salt, np.arange(len(keys))).astype(np.int32)


def filter_duplicate_keys(df: DataFrame) -> DataFrame:
    """Keep the rows whose `key` occurs more than once. Requires the salt column `lane`, which is dropped."""
    group_size = count("*").over(
        Window.partitionBy("key", greatest("lane", lit(_ALONE)))
    )
    return (
        df.withColumn("met", group_size)
        .where((col("lane") != _ALONE) | (col("met") > 1))
        .drop("met", "lane")
    )
