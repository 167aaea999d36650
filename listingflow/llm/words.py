"""Vectorized tokenization and word hashing on the UTF-8 bytes of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from listingflow.llm.arrays import (
    GOLDEN_RATIO_64,
    Sparse,
    sizes_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    runs,
    slices,
    segment_sums,
)

# Texts are hashed in chunks of about this size to keep the working arrays in the CPU cache.
_CHUNK_BYTES = 512 * 1024

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def _build_translation_table(separators: bytes, lower: bool) -> bytes:
    """Build a ``bytes.translate`` table mapping separators to spaces and, optionally, A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


_WHITESPACE = b" \t\n\v\f\r"
_ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Translation tables for each tokenization mode. Non-ASCII characters never split words or change.
VERBATIM = _build_translation_table(_WHITESPACE, lower=False)
LOWER_CASE = _build_translation_table(_WHITESPACE, lower=True)
ALPHANUMERIC = _build_translation_table(_ASCII_NON_ALPHANUMERIC, lower=True)


def get_text_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[memoryview, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return memoryview(b""), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return memoryview(data or b"")[offsets[0] : offsets[-1]], offsets - offsets[0]


def hash_spans(data: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of ``data``, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    hashes += sizes.astype(np.uint64) * GOLDEN_RATIO_64
    long_spans = np.flatnonzero(sizes > 8)
    extra_blocks = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(extra_blocks), extra_blocks)
    blocks = (
        uint64_view[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
    )
    blocks = mix64(mix64(blocks) + offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += segment_sums(
        blocks, sizes_to_offsets(extra_blocks), np.uint64
    )
    return hashes


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, stored in flat arrays.

    ``starts`` and ``sizes`` locate each word in the buffer returned by :func:`get_text_buffer` for
    the same texts. Text ``i`` has the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def rows(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return segment_ids(self.bounds)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def rolling_hashes(self, width: int, seed: int = 0) -> np.ndarray:
        """Hash the ``width``-word window starting at each word; valid only at window starts.

        Each window's hash combines the hashes of two shorter windows that cover it, so this takes
        only O(log width) passes.
        """
        hashes = self.hashes + np.uint64(seed)
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes[:-step] = mix64(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
            current_width += step
        return hashes


def split_words(
    texts: pa.Array | pa.ChunkedArray, translation_table: bytes
) -> TokenizedTexts:
    """Tokenize texts using one of the translation tables above. Null texts produce no words."""
    data, offsets = get_text_buffer(texts)
    parts = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32))]
    for rows in slices(offsets, _CHUNK_BYTES):
        chunk_start = offsets[rows.start]
        chunk = bytes(data[chunk_start : offsets[rows.stop]]).translate(
            translation_table
        )
        in_word = np.frombuffer(b" " + chunk + b" ", np.uint8) != ord(" ")
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[offsets[rows] - chunk_start] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        sizes = np.flatnonzero(is_boundary & in_word[:-1]) - starts
        parts.append(
            (
                hash_spans(chunk, starts, sizes),
                starts + chunk_start,
                sizes.astype(np.int32),
            )
        )
    hashes, starts, sizes = map(np.concatenate, zip(*parts))
    return TokenizedTexts(hashes, starts, sizes, np.searchsorted(starts, offsets))


def term_counts(texts: pa.Array | pa.ChunkedArray, translation_table: bytes) -> Sparse:
    """Return each text's distinct term hashes in ascending order, with their frequencies."""
    hashes, _, _, offsets = split_words(texts, translation_table)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:end].sort()
    run_offsets = runs(segment_ids(offsets), hashes)
    return Sparse(
        hashes[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def remove_words(
    texts: pa.Array | pa.ChunkedArray, words: TokenizedTexts, remove_mask: np.ndarray
) -> pa.Array:
    """Remove the masked words and their trailing whitespace from each text. Nulls are preserved."""
    data, text_offsets = get_text_buffer(texts)
    # Split the buffer into segments, each beginning at the start of a text or a word.
    segment_starts = np.insert(words.starts, words.bounds[:-1], text_offsets[:-1])
    keep_mask = np.insert(~remove_mask, words.bounds[:-1], True)
    sizes = np.diff(segment_starts, append=len(data))
    output_data = np.frombuffer(data, np.uint8)[np.repeat(keep_mask, sizes)]
    output_offsets = np.append(0, np.cumsum(sizes * keep_mask))[
        words.bounds + np.arange(len(text_offsets))
    ]
    validity_bitmap = np.packbits(np.asarray(texts.is_valid()), bitorder="little")
    buffers = [
        pa.py_buffer(buffer)
        for buffer in (validity_bitmap, output_offsets, output_data)
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers).cast(
        texts.type
    )


def to_binary_array(data, offsets: np.ndarray) -> pa.Array:
    """Wrap a buffer and its offsets as an Arrow binary array without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
