"""Small synthetic corpora for tests."""

import hashlib
import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' intermediate and output columns, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "id",
    "digest",
    "key",
    "place",
    "size",
    "node",
    "lines",
    "matches",
    "verdict",
    "kept",
    "a.b",
)


def prose(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate random lowercase words in a sequence unique to `seed`."""
    rng = Random(seed)
    digit_to_letter = str.maketrans("0123456789", "aeiouéklmn")
    return " ".join(
        str(rng.randrange(vocabulary)).translate(digit_to_letter)
        for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (901, None, "a"),
    (902, "", None),
    (903, " \t\r\n\n", "a"),
    (904, "One", "b"),
    (905, "İ ǅ ß \U0001f600 x y\x00z \x1c\x85 ▁", "É"),
    (906, prose(906, 30_000), "a"),
    (907, "x" * 20_000 + " " + "ab " * 3000, "b"),
    (908, prose(908, 70), "b"),
    (908, prose(908, 70), "b"),
    (908, prose(909, 70), None),
    (None, prose(910, 70), "a"),
    (None, prose(911, 70), "a"),
    (None, None, None),
    (-5, prose(910, 70), "c"),
]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Build a DataFrame from (doc_id, text) or (doc_id, text, source) rows, adding all conflicting columns."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows], DOCUMENTS_SCHEMA
    )
    return (
        spark.createDataFrame(table)
        .repartition(partitions)
        .select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assert_rows_equal(actual_df: DataFrame, expected: list[tuple]) -> None:
    assert sorted(map(tuple, actual_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
