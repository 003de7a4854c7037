"""Byte-level BPE encoding and decoding using a tokenizer file from the `tokenizers` library.

Each document's token ids are packed into one binary value as little-endian unsigned 32-bit integers,
which `numpy.frombuffer(ids, "<u4")` reads without a copy.
"""

import json
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from tablerefinery.functions.names import quoted
from tablerefinery.llm.arrays import (
    iter_batch_chunks,
    lengths_to_offsets,
    chunks,
    code_points,
    flatten_bytes,
    pack_binary,
)
from tablerefinery.llm.pair_index import MergeTable, merge_pairs
from tablerefinery.llm.segments import (
    SPLIT_PUNCTUATION,
    SEGMENT_CHUNK_BYTES,
    SegmentEncoder,
    cache_per_worker,
)


def _byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise a placeholder from U+0100 upward."""
    placeholders = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(placeholders)
        )
        for byte in range(256)
    ]


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in model_options)
        or any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
        or any(
            re.search(rf"[\s{re.escape(SPLIT_PUNCTUATION)}]", token["content"])
            for token in spec["added_tokens"]
        )
    ):
        raise ValueError(
            "Only byte-level BPE without a normaliser, word affixes or token options is supported."
        )


class ByteLevelBpe:
    """Vocabulary, merges and special tokens loaded from a tokenizer file. Truncation and padding are ignored."""

    def __init__(self, path: str) -> None:
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec)
        vocab = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.merges = MergeTable(np.array(merges, np.int32).reshape(-1, 3))

        # Represent each special token as a single-symbol word, using a character outside the byte alphabet.
        special_tokens = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.special_symbols = {
            content: chr(512 + i) for i, content in enumerate(special_tokens)
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.symbol_ids = np.zeros(512 + len(special_tokens), np.int32)
        self.symbol_ids[[ord(symbol) for symbol in alphabet]] = [
            vocab[symbol] for symbol in alphabet
        ]
        self.symbol_ids[512:] = list(special_tokens.values())

        byte_decoder = {ord(symbol): byte for byte, symbol in enumerate(alphabet)}
        token_bytes = {
            token_id: content.encode() for content, token_id in special_tokens.items()
        }
        for token, token_id in vocab.items():
            if token_id not in token_bytes:
                token_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        self.spellings = pa.array(
            [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 2)]
        )

    def encode_segments(self, segments: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each segment.

        The `tokenizers` library is used only for pre-tokenization, so that letters are classified the same way.
        """
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        words, segment_offsets = [], [0]
        for segment in segments.to_numpy(False):
            for part in self.special_pattern.split(segment):
                if part in self.special_symbols:
                    words.append(self.special_symbols[part])
                else:
                    words += [word for word, _ in pre_tokenize(part)]
            segment_offsets.append(len(words))
        symbols, _ = code_points(pa.array(["".join(words)], pa.large_string()))
        ids, word_offsets = merge_pairs(
            self.merges,
            self.symbol_ids[symbols],
            lengths_to_offsets(list(map(len, words))),
        )
        return pa.ListArray.from_arrays(
            word_offsets[segment_offsets], ids.astype(np.uint32)
        )


def _decode(token_bytes: pa.BinaryArray, packed_ids: pa.Array) -> pa.StringArray:
    """Decode each packed id list to text. Unknown ids map to the last entry of `token_bytes`, which is empty."""
    id_bytes, id_offsets = flatten_bytes(packed_ids)
    if (id_offsets % 4).any():
        raise ValueError("Token ids must be packed as 32-bit integers.")
    text_bytes, token_offsets = flatten_bytes(
        token_bytes.take(np.minimum(id_bytes.view("<u4"), len(token_bytes) - 1))
    )
    texts = pack_binary(text_bytes, token_offsets[id_offsets // 4])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([text.decode(errors="replace") for text in texts.to_pylist()])


def encode_documents(
    documents: DataFrame,
    tokenizer: ByteLevelBpe,
    round_trip: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document in full, without a shuffle. Returns `doc_id`, `n_tokens` and the packed `ids`.

    Each task processes its partition in bounded chunks, indexing the symbol pairs of the distinct words
    and merging them in rank order. With `round_trip`, it also decodes the ids into a `decoded` column,
    which avoids the second Python worker that `decode_token_ids` would need.

    A special token's literal text is encoded as that token. Null or empty text has no tokens. Each input
    row produces one output row regardless of its id. Other columns are ignored.
    """
    get_encoder = cache_per_worker(
        documents.sparkSession, lambda: SegmentEncoder(tokenizer.encode_segments)
    )
    token_bytes = tokenizer.spellings if round_trip else None

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_chunks(batches, "text", SEGMENT_CHUNK_BYTES):
            id_lists = get_encoder()(batch["text"])
            offsets = id_lists.offsets.to_numpy().astype(np.int64)
            packed_ids = pack_binary(id_lists.values.to_numpy(), offsets)
            encoded = pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(offsets),
                    "ids": packed_ids,
                }
            )
            yield (
                encoded.append_column("decoded", _decode(token_bytes, packed_ids))
                if round_trip
                else encoded
            )

    texts = documents.selectExpr(
        f"bigint({quoted(id_column)}) AS doc_id",
        f"string({quoted(text_column)}) AS text",
    )
    return texts.mapInArrow(
        encode,
        "doc_id long, n_tokens long, ids binary" + ", decoded string" * round_trip,
    )


def decode_token_ids(ids: Column, tokenizer: ByteLevelBpe) -> Column:
    """Decode packed token ids to text, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    token_bytes = tokenizer.spellings

    @arrow_udf("string")
    def decode(packed_ids: pa.Array) -> pa.Array:
        return pa.chunked_array(
            [_decode(token_bytes, chunk) for chunk in chunks(packed_ids)], pa.string()
        ).combine_chunks()

    return decode(ids)
