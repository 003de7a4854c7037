"""Extract ZIP archives into rows of bounded size.

Each member is decompressed once, which also verifies its checksum. Corruption may therefore be detected
after some rows have been emitted: the archive then emits an `error` row, and all its other rows must be
discarded (see `split_corrupt_files`). Directory entries are skipped, members are deduplicated by path
keeping the last one, and nested archives are not extracted.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO
from zipfile import ZipFile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when

from tablerefinery.functions.names import archive_folder, is_unsafe_path
from tablerefinery.session import Setting
from tablerefinery.sources.files import (
    decode_files,
    expecting_damage,
    make_single_row_batch,
)

CHUNK_BYTES = 1024 * 1024
# Archive bytes per task, used to distribute the members of an archive read by path across tasks.
ARCHIVE_BYTES_PER_TASK = Setting(
    "spark.tablerefinery.archiveBytesPerTask", 32 * 1024 * 1024
)

MemberReader = Callable[[str, BinaryIO], Iterable[dict]]

_CHUNK_FIELDS = {
    "size_bytes": pa.int64(),
    "sha256": pa.string(),
    "chunk_no": pa.int32(),
    "content": pa.binary(),
}
_BLOCK_FIELDS = {
    "header": pa.binary(),
    "first_line_no": pa.int64(),
    "block": pa.binary(),
}
_WHOLE_MEMBER_FIELDS = {"size_bytes": pa.int64(), "content": pa.binary()}


def _chunks(_path: str, member: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield a member as numbered chunks. The last chunk also includes the member's size and SHA-256 digest."""
    digest = hashlib.sha256()
    chunk_no = 0
    content = member.read(chunk_bytes)
    digest.update(content)
    while next_chunk := member.read(chunk_bytes):
        yield {"chunk_no": chunk_no, "content": content}
        digest.update(next_chunk)
        chunk_no, content = chunk_no + 1, next_chunk
    yield {
        "chunk_no": chunk_no,
        "content": content,
        "size_bytes": member.tell(),
        "sha256": digest.hexdigest(),
    }


def _read_member_metadata(_path: str, member: BinaryIO) -> Iterator[dict]:
    yield {
        "sha256": hashlib.file_digest(member, "sha256").hexdigest(),
        "size_bytes": member.tell(),
    }


def _read_line_blocks(
    path: str, member: BinaryIO, ending: str, block_bytes: int
) -> Iterator[dict]:
    if path.lower().endswith(ending):
        header, line_no = member.readline(), 2
        while block := member.read(block_bytes) + member.readline():
            yield {"header": header, "first_line_no": line_no, "block": block}
            line_no += block.count(b"\n")


def _read_whole_member(path: str, member: BinaryIO, ending: str) -> Iterator[dict]:
    if path.lower().endswith(ending):
        yield {"content": member.read(), "size_bytes": member.tell()}


def _read_members(
    archives: DataFrame, reader: MemberReader, fields: dict[str, pa.DataType]
) -> DataFrame:
    """Return the `fields` that `reader` yields for each member, plus one row per archive with a null `member_path`."""
    schema = pa.schema({"member_path": pa.string(), **fields, "error": pa.string()})

    def decode_archive(
        stream: BinaryIO, share: int, shares: int
    ) -> Iterator[pa.RecordBatch]:
        if share == 0:
            yield make_single_row_batch(schema)
        with expecting_damage():
            archive = ZipFile(stream)
            members_by_path = {
                info.filename: info
                for info in archive.infolist()
                if not info.filename.endswith("/")
            }
            for info in sorted(
                members_by_path.values(), key=lambda info: info.file_size
            )[share::shares]:
                with archive.open(info) as member:
                    for values in reader(info.filename, member):
                        yield make_single_row_batch(
                            schema, member_path=info.filename, **values
                        )
                    while member.read(CHUNK_BYTES):
                        pass

    # An archive stored in a table row is already in one task's memory; splitting it across tasks would copy it.
    bytes_per_task = ARCHIVE_BYTES_PER_TASK.read(archives.sparkSession)
    num_splits_sql = (
        f"greatest(1, ceil(size_bytes / {bytes_per_task}))"
        if "path" in archives.columns
        else "1"
    )
    splits = archives.selectExpr(
        "*",
        f"{num_splits_sql} AS shares",
        f"explode(sequence(0, {num_splits_sql} - 1)) AS share",
    )
    if "path" in archives.columns:
        splits = splits.withColumn("size_bytes", expr("size_bytes DIV shares"))
    return decode_files(splits, decode_archive, schema, arguments=("share", "shares"))


def expand_archives(
    archives: DataFrame, keep_content: bool = True, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Extract each archive's members as numbered chunks, plus one row for the archive itself.

    The archive row has a null `member_path` and keeps empty archives in the output. A member's last
    chunk has its `size_bytes` and `sha256`. A member whose path could escape the extraction folder is
    marked `refused`: it has metadata but no target path or content. If `keep_content` is false, each
    member produces a single metadata row.
    """
    reader = (
        partial(_chunks, chunk_bytes=chunk_bytes)
        if keep_content
        else _read_member_metadata
    )
    chunks = _read_members(archives, reader, _CHUNK_FIELDS)
    is_unsafe = is_unsafe_path("member_path")
    target_path = concat(archive_folder("archive"), lit("/"), "member_path")
    return chunks.withColumnRenamed("nome", "archive").withColumns(
        {
            "refused": is_unsafe,
            "target_path": when(~is_unsafe, target_path),
            "content": when(~is_unsafe, col("content")),
        }
    )


def read_archive_line_blocks(
    archives: DataFrame, ending: str, block_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read text members whose lowercased path ends with `ending` as blocks of complete lines.

    Each block includes the member's header and its own starting line number, so a large member
    can be parsed in parallel.
    """
    reader = partial(_read_line_blocks, ending=ending, block_bytes=block_bytes)
    return _read_members(archives.drop("modified_at"), reader, _BLOCK_FIELDS)


def read_archive_files(archives: DataFrame, ending: str) -> DataFrame:
    """Read the full `content` of members whose lowercased path ends with `ending`, excluding unsafe paths."""
    members = _read_members(
        archives.drop("modified_at"),
        partial(_read_whole_member, ending=ending),
        _WHOLE_MEMBER_FIELDS,
    )
    return members.filter(col("error").isNotNull() | ~is_unsafe_path("member_path"))
