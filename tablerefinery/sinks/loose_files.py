"""Export stored archive members as regular files, for tools that cannot read a table."""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from tablerefinery.functions.names import is_unsafe_path
from tablerefinery.session import checkpoint
from tablerefinery.sources.files import resolve_file_system


def export_members(contents: DataFrame, output_dir: str) -> DataFrame:
    """Write `MemberStore.contents` to a shared folder, and return each `target_path` with its size.

    Each file is written to a hidden temporary path and then renamed, so readers never see a partial
    file and task retries are safe.
    """

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_file_system(output_dir.rstrip("/"))
        chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for (target_path, _), file_chunks in groupby(
            chunks, lambda chunk: (chunk["target_path"], chunk["archive"])
        ):
            path = f"{root}/{posixpath.normpath(target_path)}"
            temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}"
            fs.create_dir(posixpath.dirname(path))
            with fs.open_output_stream(temp_path, compression=None) as stream:
                size = sum(stream.write(chunk["content"]) for chunk in file_chunks)
            fs.move(temp_path, path)
            yield pa.record_batch({"target_path": [target_path], "size_bytes": [size]})

    # Recheck the full path for path traversal, because an archive named `...zip` extracts into `..`.
    safe_chunks = contents.filter(~is_unsafe_path("target_path"))
    sorted_chunks = safe_chunks.repartition("target_path").sortWithinPartitions(
        "target_path", "archive", "chunk_no"
    )
    return checkpoint(
        sorted_chunks.mapInArrow(
            write_partition, "target_path string, size_bytes bigint"
        )
    )
