"""Byte-pair encoding and decoding of a text column, without a shuffle.

Each task pre-tokenizes its texts and applies the BPE merges to all distinct words at once, using
the pair occurrence index in `pair_index`. Token ids are stored in the format that training data
loaders read: one binary value of little-endian unsigned 32-bit integers per text.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.pair_index import apply_merges
from loglens.llm.ragged import (
    Ragged,
    block_slices,
    byte_lengths,
    iter_blocks,
    make_struct_array,
)
from loglens.llm.tables import evaluated_once, as_text, with_fields
from loglens.llm.vocabulary import Vocabulary, PreTokenizer
from loglens.schema import column

ID_TYPE = np.dtype("<u4")

# Maximum bytes of text per pair index. Larger values re-encode fewer words but use more memory.
INDEXED_BYTES = 12 << 20

# This byte never occurs in UTF-8, so it distinguishes a special token from an identical word.
_SPECIAL_TOKEN_MARKER = b"\xff"


def _pretokenize(texts: pa.Array, pretokenizer: PreTokenizer) -> pa.ListArray:
    rows = []
    for text in texts.to_pylist():
        first, *rest = pretokenizer.split_at_special_tokens(text)
        words = pretokenizer.words(first)
        for special_token, segment in zip(rest[::2], rest[1::2]):
            words += [
                _SPECIAL_TOKEN_MARKER + special_token.encode(),
                *pretokenizer.words(segment),
            ]
        rows.append(words)
    return pa.array(rows, pa.list_(pa.binary()))


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> Ragged:
    """Return the token ids of each word in an array of distinct words."""
    word_bytes = Ragged.of_bytes(words)
    is_special = word_bytes.values[word_bytes.starts] == _SPECIAL_TOKEN_MARKER[0]
    special_ids = [
        vocabulary.special_ids[w[1:].decode()]
        for w in words.filter(is_special).to_pylist()
    ]

    word_bytes = Ragged.of_bytes(words.filter(~is_special))
    symbols = vocabulary.byte_ids[word_bytes.values]
    last_positions = word_bytes.offsets[1:] - 1
    symbols[last_positions] = vocabulary.last_byte_ids[
        word_bytes.values[last_positions]
    ]
    merged = apply_merges(Ragged(symbols, word_bytes.offsets), vocabulary.merges)

    n_special_before = np.concatenate([[0], np.cumsum(is_special)])
    offsets = merged.offsets[np.arange(len(words) + 1) - n_special_before]
    tokens = np.insert(merged.values, offsets[:-1][is_special], special_ids)
    return Ragged(tokens.astype(ID_TYPE), offsets + n_special_before)


def encode_block(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode a block of texts to packed token ids using a single pair index."""
    slices = block_slices(byte_lengths(texts))
    word_lists = [
        _pretokenize(texts[text_slice], vocabulary.splitter) for text_slice in slices
    ]
    word_offsets = [words.offsets.to_numpy() for words in word_lists]
    dict_encoded = pa.chunked_array(
        [words.values for words in word_lists]
    ).dictionary_encode()
    del word_lists
    if not len(dict_encoded):
        return pa.array([b""] * len(texts), pa.binary())
    tokens = _encode_words(dict_encoded.chunks[-1].dictionary, vocabulary)
    word_indices = np.concatenate([chunk.indices for chunk in dict_encoded.chunks])
    indices_by_slice = np.split(
        word_indices, np.cumsum([offsets[-1] for offsets in word_offsets])
    )
    return pa.concat_arrays(
        [
            tokens.take(indices).joined(offsets).to_binary()
            for indices, offsets in zip(indices_by_slice, word_offsets)
        ]
    )


def decode_block(packed_ids: pa.Array, token_bytes: Ragged) -> pa.Array:
    """Decode each row of packed token ids to text."""
    packed = Ragged.of_bytes(packed_ids)
    ids = packed.values.view(ID_TYPE)
    valid_positions = np.flatnonzero(ids < len(token_bytes))
    row_offsets = np.searchsorted(valid_positions, packed.offsets // ID_TYPE.itemsize)
    text_bytes = (
        token_bytes.take(ids[valid_positions].astype(np.int64))
        .joined(row_offsets)
        .to_binary()
    )
    return pa.array(
        [text.decode(errors="replace") for text in text_bytes.to_pylist()], pa.string()
    )


def token_count(packed_ids: Column) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (F.length(packed_ids) / ID_TYPE.itemsize).cast("long")


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids` and `n_tokens` columns, replacing any existing columns with those names.

    The ids match those of the `tokenizers` library. No special tokens are added, but any that
    appear literally in a text map to their ids. Each row is encoded independently, without
    truncation or deduplication. Null or empty text produces no tokens.
    """

    @evaluated_once
    @F.arrow_udf("binary")
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            encode_block(texts, vocabulary)
            for texts in iter_blocks(batches, INDEXED_BYTES)
        )

    encoded_df = docs_df.withColumn("token_ids", encode_texts(as_text(text_column)))
    return encoded_df.withColumn("n_tokens", token_count(F.col("token_ids")))


def decode(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode packed token ids into a `decoded` column, replacing any existing column of that name.

    Special tokens are kept as text, end-of-word markers become spaces, unknown ids are skipped, and
    invalid UTF-8 becomes U+FFFD. Null decodes to an empty string.
    """
    token_bytes = vocabulary.token_bytes

    @F.arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            decode_block(packed_ids, token_bytes) for packed_ids in iter_blocks(batches)
        )

    return encoded_df.withColumn("decoded", decode_ids(column(ids_column)))


def round_trip(
    docs_df: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""

    @evaluated_once
    @F.arrow_udf("token_ids binary, decoded string")
    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_blocks(batches, INDEXED_BYTES):
            ids = encode_block(texts, vocabulary)
            for row_slice in block_slices(byte_lengths(ids)):
                decoded = decode_block(ids[row_slice], vocabulary.token_bytes)
                yield make_struct_array(token_ids=ids[row_slice], decoded=decoded)

    result_df = with_fields(docs_df, encode_and_decode(as_text(text_column)))
    return result_df.withColumn("n_tokens", token_count(F.col("token_ids")))
