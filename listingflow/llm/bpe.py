"""Byte-level BPE encoding and decoding, vectorized across all words in a batch.

The distinct words of a batch are stored in one flat array of symbols. In each round, every word
merges its lowest-ranked pair, and only the pairs adjacent to a merge are looked up again, by binary
search over the sorted pair keys. Fully merged words are removed from the array.

A word needs one round per merge rank it uses, so it is first split into *segments* between any two
bytes that no merge joins. Segments are independent, so those of a long word merge in parallel.
"""

import json
import re
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from listingflow.llm.arrays import (
    sizes_to_offsets,
    find,
    segment_ids,
    concat_ranges,
    runs,
)
from listingflow.llm.tasks import broadcast, to_list_array, map_batches
from listingflow.llm.words import to_binary_array, get_text_buffer

_NO_RANK = np.iinfo(np.int32).max

# Character classes of the byte-level pre-tokenizer regex, and the suffixes it treats as words.
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


class BytePairModel(NamedTuple):
    """A BPE vocabulary and its merge rules. A pair's key is ``left * len(pieces) + right``.

    ``joins[a, b]`` is true if any merge joins a token ending in byte ``a`` to one starting with
    byte ``b``.
    """

    pieces: pa.Array
    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    joins: np.ndarray
    special_ids: dict[bytes, int]

    @classmethod
    def load(cls, path: str) -> "BytePairModel":
        """Load a byte-level BPE model from a JSON file in the ``tokenizers`` library format."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE")
        vocabulary = spec["model"]["vocab"]
        alphabet = _build_byte_alphabet()
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        byte_decoder = {ord(char): byte for byte, char in enumerate(alphabet)}
        id_to_token = {
            n: token.translate(byte_decoder) for token, n in vocabulary.items()
        }
        id_to_token |= {n: token.decode("latin-1") for token, n in special_ids.items()}
        pieces = [
            id_to_token.get(n, "").encode("latin-1")
            for n in range(max(id_to_token) + 1)
        ]

        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        left_ids, right_ids, merged_ids = np.array(merges, np.int64).reshape(-1, 3).T
        merge_rank = np.full(len(pieces), -1)
        np.maximum.at(merge_rank, merged_ids, np.arange(len(merged_ids)))
        if (
            np.maximum(merge_rank[left_ids], merge_rank[right_ids])
            >= np.arange(len(merged_ids))
        ).any():
            raise ValueError(f"{path} has a merge that uses the result of a later one")
        keys = left_ids * len(pieces) + right_ids
        order = np.argsort(keys)
        joins = np.zeros((256, 256), bool)
        joins[[pieces[n][-1] for n in left_ids], [pieces[n][0] for n in right_ids]] = (
            True
        )
        return cls(
            pieces=pa.array(pieces, pa.large_binary()),
            byte_ids=np.array([vocabulary[char] for char in alphabet], np.int32),
            pair_keys=keys[order],
            pair_ranks=np.append(order, _NO_RANK).astype(np.int32),
            merged_ids=merged_ids.astype(np.int32),
            joins=joins,
            special_ids=special_ids,
        )

    def ranks(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank. Unknown pairs get the trailing ``_NO_RANK`` sentinel."""
        keys = left_ids.astype(np.int64) * len(self.pieces) + right_ids
        # Pairs repeat heavily, so deduplicate them before the binary search.
        dict_encoded = pa.array(keys).dictionary_encode()
        ranks = self.pair_ranks[
            find(self.pair_keys, dict_encoded.dictionary.to_numpy())
        ]
        return ranks[dict_encoded.indices.to_numpy()]


def encode(
    docs: DataFrame, model: BytePairModel, decode_again: bool = False
) -> DataFrame:
    """Replace the ``text`` column with ``token_ids``, matching the ``tokenizers`` library exactly.

    No tokens are added, and there is no truncation or padding. Special tokens in the text map to
    their ids. Null and empty texts produce no tokens, and invalid UTF-8 is read as U+FFFD. Each row
    is encoded independently, regardless of length. Other columns are passed through, except an
    existing ``token_ids`` column. Duplicate rows get identical ids, and empty input returns an
    empty DataFrame.

    ``decode_again`` applies :func:`decode` in the same pass, which avoids a second Python worker.
    """
    docs = docs.drop("token_ids").withColumn("text", F.make_valid_utf8("text"))
    schema = StructType(list(docs.drop("text").schema)).add(
        "token_ids", ArrayType(IntegerType())
    )
    shared = broadcast(docs.sparkSession, model)
    if not decode_again:
        return map_batches(docs, partial(_encode_batch, shared), schema)
    schema.add("text", StringType())
    return map_batches(
        docs, lambda batch: _decode_batch(shared, _encode_batch(shared, batch)), schema
    )


def decode(encoded: DataFrame, model: BytePairModel) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing column of that name.

    Special tokens are included in the output. Null lists, null ids and unknown ids produce no text,
    and invalid UTF-8 is replaced with U+FFFD. Empty input returns an empty DataFrame.
    """
    encoded = encoded.drop("text")
    schema = StructType(list(encoded.schema)).add("text", StringType())
    shared = broadcast(encoded.sparkSession, model)
    return map_batches(
        encoded, partial(_decode_batch, shared), schema, heavy="token_ids"
    )


def _is_plain_byte_level(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or spec.get("normalizer"))
        and not any(map(model.get, unsupported_model_options))
        and not any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    )


def _build_byte_alphabet() -> list[str]:
    """Return the character that represents each byte in vocabulary files.

    Visible characters map to themselves, and the rest to consecutive code points from 256.
    """
    substitutes = map(chr, range(256, 512))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    ]


def _classify_characters(code_points: np.ndarray) -> np.ndarray:
    characters = pa.array(map(chr, code_points.tolist()), pa.string())
    masks = {
        _LETTER: pc.utf8_is_alpha(characters),
        _NUMBER: pc.utf8_is_numeric(characters),
        _SPACE: pc.match_substring_regex(characters, r"[\pZ\t-\r\x{85}]"),
    }
    return np.select([np.asarray(mask) for mask in masks.values()], list(masks)).astype(
        np.uint8
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the class of the character each byte belongs to. The input must be valid UTF-8."""
    classes = np.frombuffer(
        bytearray(data).translate(_classify_characters(np.arange(256))), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    byte_lengths = 2 + (code_points >= 0x800).astype(int) + (code_points >= 0x10000)
    classes[non_ascii] = np.repeat(
        _classify_characters(unique_code_points)[inverse], byte_lengths
    )
    return classes


def _word_start_mask(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a word under the byte-level pre-tokenizer regex.

    ``boundaries`` holds the offsets between texts. A word is a run of characters of one class. The
    last whitespace character before another run is a separate word or, if it is a plain space, is
    prefixed to that run. An apostrophe that starts a word forms one word with a contraction suffix.
    """
    classes = _classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[boundaries] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    after_space = (
        np.flatnonzero(
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        + 1
    )
    last_space = after_space - 1
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    is_start[last_space] = True
    is_start[after_space[data[last_space] == ord(" ")]] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == byte]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start


def _words(texts: pa.Array, special_tokens: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Pre-tokenize texts into a flat array of words and special tokens, with per-text offsets."""
    data, offsets = get_text_buffer(texts)
    longest_first = sorted(special_tokens, key=len, reverse=True)
    pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
    matches_by_text = (
        pattern.finditer(data, *text_span) for text_span in zip(offsets, offsets[1:])
    )
    spans = np.array(
        [match.span() for matches in matches_by_text for match in matches], np.int64
    )
    starts, ends = spans.reshape(-1, 2).T
    is_start = _word_start_mask(
        np.frombuffer(data, np.uint8), np.concatenate([offsets, starts, ends])
    )
    is_start[concat_ranges(starts + 1, ends - starts - 1)] = False
    word_offsets = np.flatnonzero(is_start)
    return to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)


def _find_split_offsets(
    model: BytePairModel, byte_values: np.ndarray, word_offsets: np.ndarray
) -> np.ndarray:
    """Return the word offsets plus every offset within a word that no token can span."""
    is_split = np.zeros(len(byte_values) + 1, bool)
    is_split[1:-1] = ~model.joins[byte_values[:-1], byte_values[1:]]
    is_split[word_offsets] = True
    return np.flatnonzero(is_split)


def _apply_merges(model: BytePairModel, words: pa.Array) -> pa.ListArray:
    """Apply the BPE merges and return the token ids of each word."""
    data, offsets = get_text_buffer(words)
    byte_values = np.frombuffer(data, np.uint8)
    splits = _find_split_offsets(model, byte_values, offsets)
    symbols = model.byte_ids[byte_values]
    segments = segment_ids(splits)
    word_offsets = np.searchsorted(splits, offsets)
    ranks = np.full(len(symbols), _NO_RANK, np.int32)
    is_dirty = np.ones(len(symbols), bool)
    is_active = np.ones(len(symbols), bool)
    special_indices = pc.index_in(
        pa.array(model.special_ids, pa.large_binary()), words
    ).to_pylist()
    for idx, token_id in zip(special_indices, model.special_ids.values()):
        if idx is not None:
            symbols[offsets[idx]], is_active[offsets[idx] + 1 : offsets[idx + 1]] = (
                token_id,
                False,
            )

    finished = [(segments[:0], symbols[:0])]
    while len(active := np.flatnonzero(is_active)):
        symbols = symbols[active]
        segments = segments[active]
        ranks = ranks[active]
        is_dirty = is_dirty[active]
        stale = np.flatnonzero(
            (is_dirty[:-1] | is_dirty[1:]) & (segments[:-1] == segments[1:])
        )
        ranks[stale] = model.ranks(symbols[stale], symbols[stale + 1])

        offsets = runs(segments)
        min_ranks = np.repeat(
            np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
        )
        is_active = min_ranks != _NO_RANK
        finished.append((segments[~is_active], symbols[~is_active]))

        idx = np.flatnonzero((ranks == min_ranks) & is_active)
        # When a pair overlaps itself, as in "aaaa", merge every other occurrence from the left.
        run_offsets = runs(idx - np.arange(len(idx)))
        idx = idx[
            (idx - np.repeat(idx[run_offsets[:-1]], np.diff(run_offsets))) & 1 == 0
        ]
        symbols[idx] = model.merged_ids[ranks[idx]]
        is_dirty = np.zeros(len(symbols), bool)
        ranks[idx], is_dirty[idx], is_active[idx + 1] = _NO_RANK, True, False

    segments, symbols = map(np.concatenate, zip(*finished))
    sizes = np.bincount(segments, minlength=len(splits) - 1)
    return to_list_array(
        sizes_to_offsets(sizes)[word_offsets],
        symbols[np.argsort(segments, kind="stable")],
    )


def _encode_batch(shared: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    words, offsets = _words(batch["text"], list(shared.value.special_ids))
    dict_encoded = words.dictionary_encode()
    tokens = _apply_merges(shared.value, dict_encoded.dictionary).take(
        dict_encoded.indices
    )
    token_ids = to_list_array(tokens.offsets.to_numpy()[offsets], tokens.values)
    return batch.append_column("token_ids", token_ids).drop_columns("text")


def _decode_batch(shared: Broadcast, batch: pa.RecordBatch) -> pa.RecordBatch:
    ids = pc.list_flatten(batch["token_ids"]).fill_null(-1).to_numpy()
    counts = pc.list_value_length(batch["token_ids"]).fill_null(0).to_numpy()
    is_unknown = (ids < 0) | (ids >= len(shared.value.pieces))
    data, offsets = get_text_buffer(
        shared.value.pieces.take(pa.array(ids, mask=is_unknown))
    )
    text_bytes = to_binary_array(data, offsets[sizes_to_offsets(counts)])
    try:
        texts = text_bytes.cast(pa.string())
    except pa.ArrowInvalid:
        texts = pa.array(
            [raw.decode(errors="replace") for raw in text_bytes.to_pylist()]
        )
    return batch.append_column("text", texts)
