"""List, open and decode landed files on the executors."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import batched
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tablerefinery.operators.joins import where_not_in

Decoder = Callable[..., Iterable[pa.RecordBatch]]

BYTES_PER_TASK = 128 * 1024 * 1024

_STORAGE_COLUMNS = ("content", "path", "size_bytes")
_TINY_FILE_BYTES = 4096
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = pa.schema(
    {
        "folder": pa.string(),
        "name": pa.string(),
        "is_file": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


class _CorruptFileError(Exception):
    """Raised when a file cannot be parsed in its expected format."""


@contextmanager
def expecting_damage() -> Iterator[None]:
    """Treat exceptions in a decoder block as file corruption instead of failing the job.

    Parsers raise many exception types on malformed input, so all count as corruption except I/O
    and memory errors. Those fail the task, and Spark retries it.
    """
    try:
        yield
    except Exception as error:
        is_corrupt_bzip2 = str(error) == "Invalid data stream"
        if isinstance(error, (OSError, MemoryError)) and not is_corrupt_bzip2:
            raise
        raise _CorruptFileError(f"{type(error).__name__}: {error}") from error


def make_single_row_batch(schema: pa.Schema, **values: object) -> pa.RecordBatch:
    """Build a single-row record batch, with nulls in unspecified columns."""
    return pa.RecordBatch.from_pylist([values], schema)


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI to an Arrow file system and a path within it."""
    scheme, is_uri, remainder = location.partition(":/")
    if not is_uri:
        return fs.LocalFileSystem(), location
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + remainder.lstrip("/")
    authority, _, path = remainder.removeprefix("/").partition("/")
    file_system, base_path = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    )
    return file_system, f"{base_path.rstrip('/')}/{path}"


def list_folders(folders: DataFrame, root: str, recursive: bool) -> DataFrame:
    """List the entries of each `folder` under `root`.

    Bypasses Spark's file index, which omits empty files and names that start with `_`.
    """

    def iter_entries(folder: str) -> Iterator[dict]:
        file_system, path = resolve_file_system(f"{root}/{folder}".rstrip("/"))
        for info in file_system.get_file_info(
            fs.FileSelector(path, recursive=recursive)
        ):
            name = info.path.removeprefix(f"{path}/")
            yield dict(
                zip(
                    _ENTRY_SCHEMA.names,
                    (folder, name, info.is_file, info.size, info.mtime),
                )
            )

    def list_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for name in batch["folder"]
            for entry in iter_entries(name.as_py())
        )
        for chunk in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)

    return folders.mapInArrow(list_partition, from_arrow_schema(_ENTRY_SCHEMA))


def _open_loose(location: str) -> BinaryIO:
    """Open a file, buffering tiny ones: `zipfile` seeks before the start of an empty archive, which Arrow rejects."""
    file_system, path = resolve_file_system(location)
    stream = file_system.open_input_file(path)
    if stream.size() > _TINY_FILE_BYTES:
        return stream
    with stream:
        return io.BytesIO(stream.read())


def _open_files(batch: pa.RecordBatch) -> Iterator[BinaryIO]:
    if "content" in batch.column_names:
        return (io.BytesIO(content.as_py()) for content in batch["content"])
    return map(_open_loose, batch["path"].to_pylist())


def repartition_files(files: DataFrame) -> DataFrame:
    """Repartition files across all cores, unless the shuffle cost outweighs the benefit.

    Path-only rows are cheap to shuffle. Rows with file content keep their partitioning when the
    input is large enough for the scan to use every core anyway.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    has_content = "content" in files.columns
    if has_content and len(files.inputFiles()) < parallelism:
        return files.repartition(parallelism)
    (num_tasks,) = files.selectExpr(
        f"ceil(coalesce(sum(size_bytes), 0) / {BYTES_PER_TASK})"
    ).first()
    return (
        files
        if has_content and num_tasks >= parallelism
        else files.repartition(max(parallelism, num_tasks))
    )


def decode_files(
    files: DataFrame, decoder: Decoder, schema: pa.Schema, arguments: Sequence[str] = ()
) -> DataFrame:
    """Decode each file into rows, passing through all but its storage and `arguments` columns.

    The decoder receives the open file and the values of the `arguments` columns. The output for a
    corrupt file ends with a row whose only decoded field is `error`. Filters are not pushed down
    through a Python stage, so filter the files before calling this.
    """
    passthrough_fields = [
        field
        for field in files.schema
        if field.name not in (*_STORAGE_COLUMNS, *arguments)
    ]
    passthrough_names = [field.name for field in passthrough_fields]

    def decode_file(stream: BinaryIO, *values: object) -> Iterator[pa.RecordBatch]:
        try:
            with stream:
                yield from decoder(stream, *values)
        except _CorruptFileError as error:
            yield make_single_row_batch(schema, error=str(error))

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, stream in enumerate(_open_files(batch)):
                for decoded in decode_file(
                    stream, *(batch[name][index].as_py() for name in arguments)
                ):
                    metadata = batch.select(passthrough_names).take(
                        np.full(decoded.num_rows, index)
                    )
                    yield pa.record_batch(
                        metadata.columns + decoded.columns,
                        passthrough_names + schema.names,
                    )

    output_schema = StructType(passthrough_fields + from_arrow_schema(schema).fields)
    return repartition_files(files).mapInArrow(decode_partition, output_schema)


def split_corrupt_files(
    decoded_rows: DataFrame, name_column: str = "nome"
) -> tuple[DataFrame, DataFrame]:
    """Split checkpointed `decode_files` output into rows of valid files and each corrupt file's name and `error`."""
    errors = decoded_rows.where("error IS NOT NULL")
    return where_not_in(decoded_rows, name_column, errors), errors.groupBy(
        name_column
    ).agg(expr("min(error) AS error"))


def with_content(files: DataFrame) -> DataFrame:
    """Load each file's bytes from `path` into `content`, unless that column already exists."""
    if "content" in files.columns:
        return files
    schema = pa.schema({"content": pa.binary()})
    return decode_files(
        files,
        lambda stream: [make_single_row_batch(schema, content=stream.read())],
        schema,
    )
