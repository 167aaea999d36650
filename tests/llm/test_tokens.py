"""Test token counting and BPE against the ``tokenizers`` library."""

import random
import string
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from listingflow.llm import bpe
from listingflow.llm.queries import (
    BYTE_BPE_FILE,
    PIECE_BPE_FILE,
    resolve_tokenizer_path,
)
from listingflow.llm.token_counts import UnigramModel, count_tokens
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, documents, edge_case_documents
from tests.support import records, collect_tuples


@pytest.fixture(scope="module")
def awkward_rows() -> list[tuple]:
    """Return synthetic texts covering pre-tokenizer edge cases, plus one very long word."""
    rng = random.Random(4)
    fragments = [
        *"''  \n\tastmd1²!é世🔥\xa0\x85\x1c　́▁",
        "re",
        "ve",
        "ll",
        "S",
        "the",
        "aaaa",
    ]
    fragments += ["<|endoftext|>", "<|endof", "\U00016d43", "՘"]
    texts = ("".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(4000))
    rows = [*enumerate(texts), *edge_case_documents()]
    return [*rows, (-1, "".join(rng.choices(string.ascii_lowercase, k=200_000)))]


@pytest.fixture(scope="module")
def byte_pairs() -> bpe.BytePairModel:
    return bpe.BytePairModel.load(resolve_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def piece_file() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_BPE_FILE))


def reference_token_counts(
    rows, processor, scores: dict[str, float], byte_fallback: bool
) -> Counter:
    reserved_tokens = [
        ("<unk>", 0.0),
        *((f"<0x{byte:02X}>", 0.0) for byte in range(256)),
    ]
    tokenizer = Tokenizer(
        Unigram([*reserved_tokens, *scores.items()], 0, byte_fallback)
    )
    return Counter(
        (n, len(tokenizer.encode(processor.normalize(text or "")))) for n, text in rows
    )


def test_bpe_encoding_matches_reference_and_round_trips(
    spark, awkward_rows, byte_pairs
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    result_df = bpe.decode(
        bpe.encode(documents(spark, awkward_rows), byte_pairs), byte_pairs
    )
    assert result_df.columns == [
        "doc_id",
        *CONFLICTING_COLUMN_NAMES,
        "token_ids",
        "text",
    ]
    actual = Counter(
        (r["doc_id"], r["text"], *r["token_ids"]) for r in records(result_df)
    )
    assert actual == Counter(
        (n, text or "", *tokenizer.encode(text or "", add_special_tokens=False).ids)
        for n, text in awkward_rows
    )


def test_long_words_are_split_only_at_safe_token_boundaries(spark, byte_pairs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    rng = random.Random(7)
    alphabets = [
        string.ascii_letters,
        string.digits,
        string.punctuation,
        "ACGT",
        "世界のテストé",
    ]
    alphabets.append(["inter", "national", "ization", "the", "q"])
    rows = list(
        enumerate("".join(rng.choices(alphabet, k=5000)) for alphabet in alphabets)
    )
    encoded_df = bpe.encode(documents(spark, rows), byte_pairs)
    actual = {row["doc_id"]: list(row["token_ids"]) for row in records(encoded_df)}
    assert actual == {
        n: tokenizer.encode(text, add_special_tokens=False).ids for n, text in rows
    }
    assert byte_pairs.joins[*b"th"] and not byte_pairs.joins[*b"qz"]


def test_decoding_arbitrary_ids_matches_reference(spark, byte_pairs):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE_FILE))
    rng = random.Random(5)
    id_sequences = [
        rng.choices([*range(90, 260), 50256, 60000], k=6) for _ in range(300)
    ]
    rows = enumerate([*id_sequences, None, [None, -1]])
    token_ids_df = spark.createDataFrame(rows, "n int, token_ids array<int>")
    texts = [
        text
        for _, text in sorted(
            collect_tuples(bpe.decode(token_ids_df, byte_pairs).select("n", "text"))
        )
    ]
    assert texts == [
        *tokenizer.decode_batch(id_sequences, skip_special_tokens=False),
        "",
        "",
    ]


def test_load_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.BytePairModel.load(resolve_tokenizer_path("word_bpe_49k.json"))


def test_token_counts_match_reference(spark, awkward_rows, piece_file):
    normal_piece_ids = range(
        piece_file.piece_to_id("<0xFF>") + 1, piece_file.get_piece_size()
    )
    scores = {
        piece_file.id_to_piece(n): piece_file.get_score(n) for n in normal_piece_ids
    }
    model = UnigramModel.load(resolve_tokenizer_path(PIECE_BPE_FILE))
    counts_df = count_tokens(documents(spark, awkward_rows), model).select(
        "doc_id", "n_tokens"
    )
    assert Counter(collect_tuples(counts_df)) == reference_token_counts(
        awkward_rows, piece_file, scores, True
    )


@pytest.mark.parametrize("byte_fallback, more", [(True, {}), (False, {"b▁a": -2.0})])
def test_tie_breaking_and_unknown_characters_match_reference(
    spark, piece_file, byte_fallback, more
):
    scores = {
        "▁": -1.0,
        "a": -1.0,
        "b": -1.0,
        "ab": -2.0,
        "ba": -2.0,
        "aab": -3.0,
        "▁b": -2.0,
    }
    scores |= {"abab": -4.0, "ca": -15.0, "bc": -6.0, **more}
    rng = random.Random(6)
    rows = [(n, "".join(rng.choices("aaabbb cé🔥", k=n % 17))) for n in range(2000)]
    model = UnigramModel.load(resolve_tokenizer_path(PIECE_BPE_FILE), scores)
    counts_df = count_tokens(
        documents(spark, rows), model._replace(byte_fallback=byte_fallback)
    )
    expected = reference_token_counts(rows, piece_file, scores, byte_fallback)
    assert Counter(collect_tuples(counts_df.select("doc_id", "n_tokens"))) == expected


@pytest.mark.parametrize("byte_fallback", [True, False])
@pytest.mark.parametrize("words", [3, 60])
def test_tie_breaking_in_long_word_suffixes_matches_reference(
    spark, piece_file, byte_fallback, words
):
    scores = {
        "▁": -1.0,
        "a": -1.0,
        "b": -1.0,
        "ab": -2.0,
        "ba": -2.0,
        "aab": -3.0,
        "bc": -6.0,
    }
    rng = random.Random(8)
    rows = [
        (n, "".join(rng.choices("aaabbbcé世🔥", k=50 * n + 1))) for n in range(words)
    ]
    model = UnigramModel.load(resolve_tokenizer_path(PIECE_BPE_FILE), scores)
    docs_df = documents(spark, rows).coalesce(1)
    counts_df = count_tokens(docs_df, model._replace(byte_fallback=byte_fallback))
    expected = reference_token_counts(rows, piece_file, scores, byte_fallback)
    assert Counter(collect_tuples(counts_df.select("doc_id", "n_tokens"))) == expected


@pytest.mark.parametrize(
    "text, decoded, counted",
    [("NULL", "", (0, 0)), ("x'61ff'", "a�", (4, -2 - 12))],
    ids=["null", "made-up invalid UTF-8"],
)
def test_handles_single_null_or_invalid_utf8_text(
    spark, byte_pairs, text, decoded, counted
):
    docs_df = spark.sql(f"SELECT 1 AS doc_id, string({text}) AS text")
    assert (
        bpe.decode(bpe.encode(docs_df, byte_pairs), byte_pairs).first().text == decoded
    )
    model = UnigramModel.load(resolve_tokenizer_path(PIECE_BPE_FILE), {"▁a": -2.0})
    assert collect_tuples(count_tokens(docs_df, model)) == [(1, *counted)]
