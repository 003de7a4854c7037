"""Parse landed files that each contain one JSON array of objects.

Spark would parse such a file as a single value in one task, so the array is first split at element
boundaries into chunks that can be parsed in parallel. A file is valid if and only if its array
closes at the end of the file and every chunk is valid.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json

from tablerefinery.session import checkpoint
from tablerefinery.sources.files import (
    decode_files,
    expecting_damage,
    make_single_row_batch,
    split_corrupt_files,
)

ELEMENTS_PER_CHUNK = 10_000
MAX_ELEMENT_BYTES = 64 * 1024 * 1024

_READ_BYTES = 4 * 1024 * 1024
_JSON_WHITESPACE = b" \t\r\n"
_ESCAPE = re.compile(rb"\\.", re.DOTALL)
_IS_STRUCTURAL_BYTE = bytes(byte in b'"{}[],' for byte in range(256))
_DEPTH_DELTA = np.array(
    [(byte in b"{[") - (byte in b"}]") for byte in range(256)], np.int8
)
_CHUNK_SCHEMA = pa.schema(
    {"first_element_no": pa.int64(), "piece": pa.binary(), "error": pa.string()}
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "junk",
}


class JsonArrays(NamedTuple):
    """Parsed elements from valid files, and the `nome` and `error` of each invalid file."""

    elements: DataFrame
    invalid_files: DataFrame


def _find_element_ends(buffer: bytes) -> tuple[list[int], bool]:
    """Return element end offsets and whether the array closes. `buffer` must start at an element boundary."""
    buffer = _ESCAPE.sub(b"..", buffer)
    offsets = np.flatnonzero(np.frombuffer(buffer.translate(_IS_STRUCTURAL_BYTE), bool))
    tokens = np.frombuffer(buffer, np.uint8)[offsets]
    outside_strings = ~np.logical_xor.accumulate(tokens == ord('"'))
    depth = np.cumsum(_DEPTH_DELTA[tokens] * outside_strings, dtype=np.int32)
    commas = offsets[outside_strings & (tokens == ord(",")) & (depth == 0)]
    closing = offsets[depth < 0][:1]
    if len(closing):
        return [*commas[commas < closing[0]].tolist(), int(closing[0])], True
    return commas.tolist(), False


def _iter_chunks(
    stream: BinaryIO, size: int, max_element_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield raw JSON chunks of at most `size` elements, without the enclosing brackets."""
    blocks = iter(partial(stream.read, _READ_BYTES), b"")
    with expecting_damage():
        buffer = next(blocks, b"").removeprefix(BOM_UTF8).lstrip(_JSON_WHITESPACE)
        while not buffer and (next_block := next(blocks, b"")):
            buffer = next_block.lstrip(_JSON_WHITESPACE)
        if not buffer.startswith(b"["):
            raise ValueError("the file does not begin with an array")
        buffer, element_no = buffer[1:], 0
        while True:
            (ends, is_closed), start = _find_element_ends(buffer), 0
            for first in range(0, len(ends), size):
                stop = ends[first : first + size][-1]
                if not buffer[start:stop].strip(_JSON_WHITESPACE) and (
                    element_no + len(ends) > 1 or not is_closed
                ):
                    raise ValueError("an element is missing next to a comma")
                yield make_single_row_batch(
                    _CHUNK_SCHEMA,
                    first_element_no=element_no + first,
                    piece=buffer[start:stop],
                )
                start = stop + 1
            if is_closed:
                break
            if len(buffer) - start > max_element_bytes:
                raise ValueError(
                    f"an element has not ended after {max_element_bytes} bytes"
                )
            if not (next_block := next(blocks, b"")):
                raise ValueError("the array does not end")
            buffer, element_no = buffer[start:] + next_block, element_no + len(ends)
        if buffer[start - 1 :].rstrip(_JSON_WHITESPACE) != b"]" or any(
            block.strip(_JSON_WHITESPACE) for block in blocks
        ):
            raise ValueError("the array does not end at the end of the file")


def read_json_arrays(
    files: DataFrame,
    fields: str,
    piece_size: int = ELEMENTS_PER_CHUNK,
    max_element_bytes: int = MAX_ELEMENT_BYTES,
) -> JsonArrays:
    """Read each `element` as a struct of `fields`, with its file's `nome` and a zero-based `element_no`.

    A file that is not a single UTF-8 array of objects yields no elements. An element still
    unterminated after `max_element_bytes` is assumed to be missing a quote or bracket, and its file
    is reported as invalid for that reason.
    """
    # Wrap each chunk in an object: the corrupt record column requires a struct schema, not an array.
    envelope = expr("""'{"elements":[' || try_validate_utf8(string(piece)) || ']}'""")
    parsed = from_json(
        envelope, f"elements array<struct<{fields}>>, junk string", _STRICT_JSON_OPTIONS
    ).alias("parsed")
    is_valid = "parsed.junk IS NULL AND forall(parsed.elements, element -> element IS NOT NULL)"
    parsed_rows = checkpoint(
        decode_files(
            files,
            partial(_iter_chunks, size=piece_size, max_element_bytes=max_element_bytes),
            _CHUNK_SCHEMA,
        )
        .repartition("nome", "first_element_no")
        .select("nome", "first_element_no", "error", parsed)
        .selectExpr(
            "* EXCEPT (parsed)",
            f"CASE WHEN {is_valid} THEN parsed.elements END AS elements",
        )
        .withColumn(
            "error",
            expr(
                "nvl2(elements, NULL, nvl(error, 'not one UTF-8 JSON array of objects'))"
            ),
        )
        .selectExpr(
            "* EXCEPT (elements)", "posexplode_outer(elements) AS (position, element)"
        )
    )
    valid_rows, invalid_files = split_corrupt_files(parsed_rows)
    elements = valid_rows.filter("position IS NOT NULL")
    return JsonArrays(
        elements.selectExpr(
            "nome", "first_element_no + position AS element_no", "element"
        ),
        invalid_files,
    )
