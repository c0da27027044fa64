"""Read and restore the landing folder, where agencies deliver files: `<landing>/<dataset>/<agency_id>/.../<name>`.

Subdirectories below the agency level, such as one per year, carry no meaning. A file name may be prefixed with
its file ID, as in `file-17--caseload-may-2025.csv`; the rest is then percent-encoded. A name too long for this
format is stored in a sidecar file, `file-17.name`, next to `file-17--`. Other files use a path hash as their ID.

Spark's readers list files on a single machine and skip those that are empty or start with `_` or `.`, and
Spark cannot write individually named files. Tasks therefore list, read and write through pyarrow, which
must have access to the file system.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    size,
    split,
    substr,
    when,
    xxhash64,
)

from casemill.functions.logic import any_of
from casemill.session import ship_package
from casemill.sources.filesystem import HadoopFolder

CSV = ".csv"
XLS = ".xls"
XLSX = ".xlsx"

# Rejection reason for a file outside any agency directory.
NO_AGENCY = "NO_AGENCY"

_NUMBERED_NAME_PATTERN = re.compile(r"file-(-?[0-9]+)--(.*)", re.DOTALL)
_LONG_NAME_PATTERN = re.compile(r"file-(-?[0-9]+)\.name")
_MAX_NAME_BYTES = 200

_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_file": pa.bool_(),
        "number": pa.string(),
        "file_name": pa.string(),
    }
)
_LISTING_DDL = "path string, is_file boolean, number string, file_name string"
_BYTES_PER_BATCH = 8 << 20


def is_lock_file() -> Column:
    """Match the lock files that spreadsheet applications create next to an open workbook."""
    return col("file_name").startswith("~$")


def is_ingestible_file(*extensions: str) -> Column:
    """Match files with one of the given case-sensitive extensions, excluding lock files."""
    return (
        any_of(col("file_name").endswith(extension) for extension in extensions)
        & ~is_lock_file()
    )


def read_landing_folder(
    spark: SparkSession,
    landing_dir: str,
    dataset: str | None = None,
    file_filter: Column | None = None,
) -> DataFrame:
    """Return one row per file in one or all datasets: file_id, agency_id, dataset, file_name and binary content.

    Only files matching `file_filter` are opened. The agency_id is null for files outside an agency directory.
    """
    ship_package(spark)
    landing_folder = HadoopFolder(spark, landing_dir)
    num_partitions = spark.sparkContext.defaultParallelism
    system, root = _resolve_filesystem(landing_folder)
    if not landing_folder.has(dataset or ""):
        raise FileNotFoundError(f"There is no folder {landing_dir}/{dataset or ''}")
    start_path = lit(f"{root}/{dataset}" if dataset else root)
    entries_df = spark.range(1, numPartitions=1).select(
        start_path.alias("path"), lit(False).alias("is_file")
    )
    # Repartition after each directory level so that a large agency's files are spread across all tasks.
    for recursive in (False, True) if dataset else (False, False, True):
        listing_df = entries_df.mapInArrow(
            partial(_list_folders, system, recursive), _LISTING_DDL
        )
        entries_df = listing_df.repartition(num_partitions, "path")

    relative_path = substr("path", lit(len(root) + 2))
    path_segments = split(relative_path, "/", 3)
    files_df = entries_df.select(
        coalesce(col("number").try_cast("long"), xxhash64(relative_path)).alias(
            "file_id"
        ),
        when(size(path_segments) == 3, path_segments[1].try_cast("long")).alias(
            "agency_id"
        ),
        path_segments[0].alias("dataset"),
        "file_name",
        "path",
    )
    output_schema = (
        "file_id long, agency_id long, dataset string, file_name string, content binary"
    )
    return (
        files_df if file_filter is None else files_df.filter(file_filter)
    ).mapInArrow(partial(_read_files, system), output_schema)


def restore_landing_folder(
    archive_df: DataFrame, landing_dir: str, datasets: Iterable[str] = ()
) -> None:
    """Write a table of archived files back to a landing folder for re-ingestion.

    A directory is created for each of `datasets`, even if the archive has no files for it.
    """
    ship_package(archive_df.sparkSession)
    system, root = _resolve_filesystem(
        HadoopFolder(archive_df.sparkSession, landing_dir)
    )
    for folder in (root, *(f"{root}/{dataset}" for dataset in datasets)):
        system.create_dir(folder)
    files_df = archive_df.select(
        "file_id", "agency_id", "dataset", "file_name", col("content").cast("binary")
    )
    files_df.mapInArrow(
        partial(_write_files, system, root), "file_id long"
    ).write.format("noop").mode("append").save()


def _resolve_filesystem(folder: HadoopFolder) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", folder.uri()))


def _list_folders(
    system: FileSystem, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand each directory entry into its contents. File entries pass through unchanged."""

    def list_entries(folder: str) -> Iterator[dict]:
        for file_info in system.get_file_info(
            FileSelector(folder, recursive=recursive)
        ):
            entry = {
                "path": file_info.path,
                "is_file": file_info.is_file,
                "file_name": file_info.base_name,
            }
            if file_info.is_file and (
                name_match := _NUMBERED_NAME_PATTERN.fullmatch(file_info.base_name)
            ):
                sidecar_path = f"{file_info.path.removesuffix('--')}.name"
                has_sidecar = (
                    not name_match[2] and system.get_file_info(sidecar_path).is_file
                )
                name = (
                    _read(system, sidecar_path).decode()
                    if has_sidecar
                    else unquote(name_match[2])
                )
                yield entry | {"number": name_match[1], "file_name": name}
            elif not (
                _LONG_NAME_PATTERN.fullmatch(file_info.base_name)
                if file_info.is_file
                else recursive
            ):
                yield entry

    for batch in batches:
        for entry in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(
                [entry] if entry["is_file"] else list(list_entries(entry["path"])),
                _LISTING_ARROW_SCHEMA,
            )


def _read_files(
    system: FileSystem, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, buffered_bytes = [], 0
        for end, path in enumerate(batch["path"].to_pylist(), 1):
            contents.append(_read(system, path))
            buffered_bytes += len(contents[-1])
            if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                file_metadata = batch[end - len(contents) : end].drop_columns("path")
                yield file_metadata.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                contents, buffered_bytes = [], 0


def _read(system: FileSystem, path: str) -> bytes:
    with system.open_input_stream(path, compression=None) as stream:
        return stream.read()


def _write_files(
    system: FileSystem, root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each row as a file. This is idempotent: a retried task writes the same bytes to the same paths."""

    def percent_encode(name: str) -> str:
        return re.sub(r"[%/:\x00-\x1f]", lambda match: quote(match[0], safe=""), name)

    def write_file(path: str, content: bytes) -> None:
        with system.open_output_stream(path, compression=None) as stream:
            stream.write(content)

    for batch in batches:
        for file in (
            batch.slice(index, 1).to_pylist()[0] for index in range(len(batch))
        ):
            folder = f"{root}/{percent_encode(file['dataset'])}/{file['agency_id']}"
            system.create_dir(folder)
            path_prefix, name = f"{folder}/file-{file['file_id']}", percent_encode(
                file["file_name"]
            )
            if len(name.encode()) > _MAX_NAME_BYTES:
                write_file(f"{path_prefix}.name", file["file_name"].encode())
                name = ""
            write_file(f"{path_prefix}--{name}", file["content"] or b"")
        yield batch.select(["file_id"])
