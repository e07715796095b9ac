"""Encode text as SentencePiece token ids and decode ids back to text.

Each task splits its texts into words, keeping their leading spaces, and segments only the distinct uncached ones in
sorted order (see :meth:`~tillhouse.llm.lattice.Vocabulary.segment`). Neither texts nor ids are shuffled.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import apply_text_udf, to_valid_utf8, with_struct_fields
from tillhouse.llm.lattice import SPACE_MARK, Vocabulary
from tillhouse.llm.words import (
    lengths_to_offsets,
    to_list_array,
    slice_by_size,
    to_struct_array,
)

# Limits on the bytes of text whose uncached words share a trie, the words cached per task, and the ids per decode batch.
TRIE_BYTES = 4 << 20
REMEMBERED_WORDS = 1_000_000
_ID_BATCH_SIZE = 1 << 20


def encode(docs: DataFrame, vocabulary: Vocabulary, verify: bool = False) -> DataFrame:
    """Tokenize each ``text`` in full, adding ``token_ids``, ``n_tokens`` and, if ``verify`` is set, ``round_trip``.

    The ids match the SentencePiece library, except for a literal U+2581 under a model without normalisation: it is
    encoded with byte fallback, whereas the library treats it as a space. ``round_trip`` is true if decoding
    reproduces the text. Empty text yields no ids; null text yields null ids and 0 tokens, and passes the round trip.
    Rows are encoded independently, so duplicate rows get the same ids.
    """
    schema = "token_ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    encoded = apply_text_udf(
        _Encoder(vocabulary, verify),
        schema,
        to_valid_utf8("text"),
        part_bytes=TRIE_BYTES,
    )
    return with_struct_fields(docs, encoded)


def decode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. A null array yields null, and an empty array an empty string.

    Control ids are skipped, null and out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes
    are replaced with U+FFFD.
    """

    @F.arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(vocabulary)
        for ids in batches:
            for chunk in slice_by_size(
                pc.list_value_length(ids).fill_null(0).to_numpy(), _ID_BATCH_SIZE
            ):
                yield decoder(ids[chunk])

    return rows.withColumn(
        "text",
        F.make_valid_utf8(
            decode_batches(F.col("token_ids").cast("array<bigint>")).cast("string")
        ),
    )


class _Decoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._unknown_id = vocabulary.unknown_id
        self._size = len(vocabulary.surfaces)
        # The second half of the table holds each piece's start-of-text form, without the space that encoding prepends.
        prefix = b" " if vocabulary.leading_space else b""
        start_surfaces = [
            surface.removeprefix(prefix) for surface in vocabulary.surfaces
        ]
        self._surfaces = pa.array(vocabulary.surfaces + start_surfaces, pa.binary())
        self._visible = np.array([bool(surface) for surface in vocabulary.surfaces])

    def __call__(self, token_ids: pa.Array) -> pa.Array:
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        offsets = lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
        if len(control_indices := np.flatnonzero(~self._visible[ids])):
            ids = np.delete(ids, control_indices)
            offsets = offsets - np.searchsorted(control_indices, offsets)
        ids[offsets[:-1][np.diff(offsets) > 0]] += self._size
        texts = pc.binary_join(to_list_array(offsets, self._surfaces.take(ids)), b"")
        return pc.if_else(token_ids.is_valid(), texts, None)


class _Encoder:
    """Batch encoder with a word-to-ids cache. Each task has its own copy."""

    def __init__(self, vocabulary: Vocabulary, verify: bool) -> None:
        self._vocabulary = vocabulary
        self._capacity = REMEMBERED_WORDS
        self._decoder = _Decoder(vocabulary) if verify else None
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))
        # A character that appears in no piece, such as a line feed, acts as a word separator.
        piece_chars = set("".join(vocabulary.ids))
        has_byte_fallback = bool(vocabulary.byte_ids)
        self._separates = bytes(
            has_byte_fallback and byte < 128 and chr(byte) not in piece_chars
            for byte in range(256)
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = self._marked_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        token_offsets = ids.offsets.to_numpy()[word_offsets]
        token_ids = pa.ListArray.from_arrays(
            token_offsets, ids.values, mask=texts.is_null()
        )
        fields = {
            "token_ids": token_ids,
            "n_tokens": np.diff(token_offsets).astype(np.int64),
        }
        if self._decoder:
            fields["round_trip"] = pc.equal(
                self._decoder(token_ids), texts.cast(pa.binary())
            ).fill_null(True)
        return to_struct_array(**fields)

    def _marked_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize the texts, returning a flat array of words and each text's offsets into it."""
        texts = texts.fill_null("")
        if (normalizer := self._vocabulary.normalizer) is not None:
            text_bytes = [
                normalizer.normalize(text).replace(SPACE_MARK, " ").encode()
                for text in texts.to_pylist()
            ]
        else:
            prefix = b" " if self._vocabulary.leading_space else b""
            text_bytes = [
                text and prefix + text
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        data = b"".join(text_bytes)
        byte_offsets = lengths_to_offsets([len(text) for text in text_bytes])

        is_space = np.frombuffer(data, np.uint8) == ord(" ")
        is_separator = np.frombuffer(data.translate(self._separates), bool)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            is_space[1:] & ~is_space[:-1] | is_separator[1:] | is_separator[:-1]
        )
        is_boundary[byte_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        return words, np.searchsorted(offsets, byte_offsets)

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        if len(self._words) > self._capacity:
            self._words, self._ids = (
                self._words[: self._capacity // 2],
                self._ids[: self._capacity // 2],
            )
        cache_indices = (
            pc.index_in(distinct_words, self._words).fill_null(-1).to_numpy().copy()
        )
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(distinct_words.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_ids = pa.array(
            self._vocabulary.segment(distinct_words.take(misses).to_pylist()),
            self._ids.type,
            size=len(misses),
        )
        self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        return self._ids.take(cache_indices)
