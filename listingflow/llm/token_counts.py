"""Token counting for unigram tokenizers, without materialising the tokens.

An Aho-Corasick automaton finds every vocabulary piece in the distinct words of a batch. The Viterbi
recurrence is then vectorised across those words, one character position at a time, and tracks only
the best score and its piece count, so no backpointers or backtracking are needed. The few longest
words are finished in a scalar loop, which avoids per-character array operations on unbroken text.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from listingflow.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    runs,
    slices,
    segment_sums,
)
from listingflow.llm.tasks import broadcast, select_id_and_text, map_partitions
from listingflow.llm.words import to_binary_array, get_text_buffer

# SentencePiece's space marker, and an unknown character's penalty below the lowest piece score.
_METASPACE = "▁"
_UNKNOWN_PENALTY = 10.0

_MAX_CHARACTERS_PER_CHUNK = 100_000
_MAX_CACHE_BYTES = 8 * 1024**2

# Minimum number of words for a vectorised step to pay off. The value does not affect results.
_MIN_VECTORIZED_WORDS = 32


class UnigramModel(NamedTuple):
    """A scored vocabulary and the SentencePiece model used to normalise input text.

    ``scores`` and ``lengths`` have one entry per piece, plus a final one for unknown characters.
    """

    matcher: ahocorasick.Automaton
    scores: np.ndarray
    lengths: np.ndarray
    byte_fallback: bool
    spans_words: bool
    normaliser: SentencePieceProcessor

    @classmethod
    def load(cls, path: str, scores: dict[str, float] | None = None) -> "UnigramModel":
        """Load a SentencePiece model file. If given, ``scores`` replaces its normal pieces."""
        processor = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        piece_ids = range(processor.get_piece_size())
        if scores is None:
            reserved_checks = (
                processor.is_control,
                processor.is_unknown,
                processor.is_unused,
                processor.is_byte,
            )
            normal_ids = (
                n for n in piece_ids if not any(check(n) for check in reserved_checks)
            )
            scores = {
                processor.id_to_piece(n): processor.get_score(n) for n in normal_ids
            }
        matcher = ahocorasick.Automaton()
        for piece_idx, piece in enumerate(scores):
            matcher.add_word(piece, piece_idx)
        matcher.make_automaton()
        return cls(
            matcher=matcher,
            scores=np.array(
                [*scores.values(), min(scores.values()) - _UNKNOWN_PENALTY]
            ),
            lengths=np.array([*map(len, scores), 1]),
            byte_fallback=any(map(processor.is_byte, piece_ids)),
            spans_words=any(_METASPACE in piece.lstrip(_METASPACE) for piece in scores),
            normaliser=processor,
        )


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Return each row's ``doc_id`` with the ``n_tokens`` and ``score`` of its best segmentation.

    Follows the unigram model of the ``tokenizers`` library. Ties go to the path with the longest
    last piece. An out-of-vocabulary character scores below every piece. It counts as one token per
    UTF-8 byte if the model has byte fallback; otherwise consecutive ones count as a single token.

    Null and empty texts have 0 tokens and score 0, and invalid UTF-8 is read as U+FFFD. Every row
    is counted independently and in full, regardless of length or id, so duplicate rows get
    identical results. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    count_partition = partial(
        _count_partition_tokens, broadcast(docs.sparkSession, model)
    )
    return map_partitions(
        texts, count_partition, "doc_id bigint, n_tokens bigint, score double"
    )


def _count_partition_tokens(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count tokens, caching results for the first words seen, as common words recur in every batch."""
    model = shared.value
    cached_words = pa.array([], pa.large_string())
    results = np.empty((2, 0))
    for batch in batches:
        words, bounds = _words(model, batch["text"])
        encoded = pa.concat_arrays(
            [cached_words, words.cast(pa.large_string())]
        ).dictionary_encode()
        word_ids = encoded.indices.to_numpy()[len(cached_words) :]
        new_words = encoded.dictionary[len(cached_words) :]
        chunks = slices(
            sizes_to_offsets(pc.utf8_length(new_words).to_numpy()),
            _MAX_CHARACTERS_PER_CHUNK,
        )
        counts, scores = results = np.hstack(
            [results, *(_viterbi(model, new_words[chunk]) for chunk in chunks)]
        )
        cache_size = (
            np.searchsorted(get_text_buffer(encoded.dictionary)[1], _MAX_CACHE_BYTES)
            - 1
        )
        cached_words = encoded.dictionary[:cache_size]
        results = results[:, :cache_size]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": segment_sums(counts.astype(np.int64)[word_ids], bounds),
                "score": segment_sums(scores[word_ids], bounds, float),
            }
        )


def _words(model: UnigramModel, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Normalise and split texts where no piece can cross; return the words and each text's bounds."""
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    normalised = pa.array(map(model.normaliser.normalize, raw_texts), pa.large_binary())
    data, bounds = get_text_buffer(normalised)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds] = True
    if not model.spans_words:
        byte_values = np.frombuffer(data, np.uint8)
        marker = _METASPACE.encode()
        offsets = np.flatnonzero(byte_values == marker[0])
        offsets = offsets[
            (byte_values[offsets + 1] == marker[1])
            & (byte_values[offsets + 2] == marker[2])
        ]
        is_boundary[
            offsets[np.diff(offsets, prepend=-len(marker) - 1) > len(marker)]
        ] = True
    word_bounds = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_bounds), np.searchsorted(word_bounds, bounds)


def _build_lattice(
    model: UnigramModel, text: str, char_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end position and piece of every match within a word, longest first for each end.

    ``char_offsets`` holds the offset of each character of ``text`` within its own word.
    """
    ends, pieces = (
        np.fromiter(chain.from_iterable(model.matcher.iter(text)), int).reshape(-1, 2).T
    )
    lengths = model.lengths[pieces]
    within_word = lengths <= char_offsets[ends] + 1
    unknown = np.ones(len(text), bool)
    unknown[ends[lengths == 1]] = False
    ends = ends[within_word]
    pieces = pieces[within_word]
    unknown = np.flatnonzero(unknown)
    insert_at = np.searchsorted(ends, unknown, "right")
    return np.insert(ends, insert_at, unknown), np.insert(
        pieces, insert_at, len(model.scores) - 1
    )


def _viterbi(model: UnigramModel, words: pa.Array) -> np.ndarray:
    """Return the piece count and score of each word's best segmentation, as two rows."""
    text = "".join(words.to_pylist())
    sizes = pc.utf8_length(words).to_numpy()
    char_offsets = concat_ranges(np.zeros_like(sizes), sizes)
    ends, pieces = _build_lattice(model, text, char_offsets)
    num_steps = (
        np.sort(sizes)[-_MIN_VECTORIZED_WORDS]
        if len(sizes) >= _MIN_VECTORIZED_WORDS
        else 0
    )
    step_ids = np.minimum(char_offsets[ends], num_steps).astype(
        np.min_scalar_type(num_steps)
    )
    order = np.argsort(step_ids, kind="stable")
    num_batched = np.count_nonzero(step_ids < num_steps)
    ends, pieces = ends[order], pieces[order]
    # States are indexed by the last character read. The extra state at -1 is every word's start state.
    prev_states = np.where(
        model.lengths[pieces] > char_offsets[ends], -1, ends - model.lengths[pieces]
    )
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")

    scores, counts = np.zeros((2, len(text) + 1))
    is_unknown = np.zeros(len(text) + 1, bool)
    step_bounds = runs(char_offsets[ends])[: num_steps + 1]
    for step in map(slice, step_bounds, step_bounds[1:]):
        path_scores = scores[prev_states[step]] + model.scores[pieces[step]]
        state_bounds = runs(ends[step])
        best_scores = np.maximum.reduceat(path_scores, state_bounds[:-1])
        best_matches = (
            np.flatnonzero(path_scores == np.repeat(best_scores, np.diff(state_bounds)))
            + step.start
        )
        best_matches = best_matches[runs(ends[best_matches])[:-1]]
        state = ends[best_matches]
        prev_state = prev_states[best_matches]
        scores[state], counts[state] = best_scores, counts[prev_state] + 1
        if (is_unknown_piece := pieces[best_matches] == len(model.scores) - 1).any():
            state = state[is_unknown_piece]
            prev_state = prev_state[is_unknown_piece]
            extra_bytes = _utf8_sizes(code_points[state]) - 1
            counts[state] += (
                extra_bytes if model.byte_fallback else -1 * is_unknown[prev_state]
            )
            is_unknown[state] = True
    remaining = (
        ends[num_batched:],
        prev_states[num_batched:],
        pieces[num_batched:],
        code_points[ends[num_batched:]],
    )
    _finish_viterbi(model, remaining, *map(memoryview, (scores, counts, is_unknown)))
    final_states = np.cumsum(sizes) - 1
    return np.stack([counts[final_states], scores[final_states]])


def _finish_viterbi(
    model: UnigramModel,
    matches: tuple[np.ndarray, ...],
    scores: memoryview,
    counts: memoryview,
    is_unknown: memoryview,
) -> None:
    """Continue the recurrence in place over the remaining matches, which are in lattice order."""
    ends, prev_states, pieces, code_points = matches
    unknown_bytes = _utf8_sizes(code_points) * (pieces == len(model.scores) - 1)
    columns = map(memoryview, (ends, prev_states, model.scores[pieces], unknown_bytes))
    last_updated = None
    for state, prev_state, piece_score, num_bytes in zip(*columns):
        path_score = scores[prev_state] + piece_score
        if state != last_updated or path_score > scores[state]:
            added_tokens = (
                (num_bytes or 1)
                if model.byte_fallback
                else not (num_bytes and is_unknown[prev_state])
            )
            scores[state], counts[state], is_unknown[state] = (
                path_score,
                counts[prev_state] + added_tokens,
                num_bytes > 0,
            )
            last_updated = state


def _utf8_sizes(code_points: np.ndarray) -> np.ndarray:
    return np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right")
