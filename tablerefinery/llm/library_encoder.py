"""Encode texts with the `tokenizers` library, using the fastest strategy that reproduces the tokenizer's ids.

The library is always called with one input at a time. It would otherwise spawn threads and
oversubscribe cores that are already busy.
"""

from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tablerefinery.llm.arrays import lengths_to_offsets
from tablerefinery.llm.segments import (
    SPLIT_PUNCTUATION,
    ID_LIST_TYPE,
    Encoder,
    SegmentEncoder,
    interleave,
)

_SEGMENT_BATCH_SIZE = 128
_SEPARATOR = "\0"
# Matches a word of Latin-1 letters, which are already in Unicode composed form (NFC).
_PLAIN_WORD_PATTERN = r"^[ \n]?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Covers plain words and every kind of segment boundary.
_PROBE_TEXT = "It's a  test.Of cuts,\n\n  tabs\t and 12 345; more:words!\n(so?) ÉTÉ\xa0 Größe . \r\nend... "
_PROBE_TEXT += " ".join(f"as{sign} né{sign}b" for sign in SPLIT_PUNCTUATION)


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encodings = (
        tokenizer.encode(text or "", add_special_tokens=False)
        for text in texts.to_numpy(False)
    )
    return pa.array(
        [np.array(encoding.ids, np.uint32) for encoding in encodings], ID_LIST_TYPE
    )


def _encode_segments(tokenizer: Tokenizer, segments: pa.Array) -> pa.ListArray:
    ids, lengths = [], []
    for batch in batched(segments.to_numpy(False), _SEGMENT_BATCH_SIZE):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        lengths += np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(batch)
        ).tolist()
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths), np.array(ids, np.uint32)
    )


def _build_fast_path_encoder(tokenizer: Tokenizer) -> Encoder:
    """Build an encoder that passes plain words directly to the tokenizer's model.

    Only valid for tokenizers that lowercase their input and strip whitespace.
    """
    model_only = Tokenizer(tokenizer.model)
    model_only.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
    model_only.add_special_tokens([_SEPARATOR])

    def encode(segments: pa.Array) -> pa.ListArray:
        is_plain = pc.match_substring_regex(segments, _PLAIN_WORD_PATTERN).to_numpy(
            False
        )
        words = pc.utf8_lower(pc.ascii_ltrim_whitespace(segments.filter(is_plain)))
        raw_ids = []
        for batch in batched(words.to_numpy(False), _SEGMENT_BATCH_SIZE):
            raw_ids += model_only.encode_batch_fast(
                [_SEPARATOR.join([*batch, ""])], add_special_tokens=False
            )[0].ids
        ids = np.array(raw_ids, np.uint32)
        ends = np.flatnonzero(ids == model_only.token_to_id(_SEPARATOR))
        plain_ids = pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )
        return interleave(
            is_plain, plain_ids, _encode_segments(tokenizer, segments.filter(~is_plain))
        )

    return encode


def library_encoder(spec: str) -> Encoder:
    """Build an encoder from a tokenizer file's contents. It does not truncate, pad or add special tokens.

    An encoder that caches token ids per segment is used only if it matches the tokenizer's output on
    probe texts. Otherwise, this falls back to encoding whole texts.
    """
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probes = pa.array(
        [
            _PROBE_TEXT,
            *(
                f"a {token.content} b"
                for token in tokenizer.get_added_tokens_decoder().values()
            ),
        ]
    )
    candidates = map(
        SegmentEncoder,
        (_build_fast_path_encoder(tokenizer), partial(_encode_segments, tokenizer)),
    )
    valid_encoders = (
        encoder
        for encoder in candidates
        if encoder(probes).equals(_encode_texts(tokenizer, probes))
    )
    return next(valid_encoders, partial(_encode_texts, tokenizer))
