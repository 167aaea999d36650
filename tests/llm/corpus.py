"""Small synthetic corpora and brute-force reference implementations of the corpus operators."""

import random
import re
import string
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby

from pyspark.sql import functions as F

from listingflow.llm.spot_signatures import ChainConfig
from tests import brute_force
from tests.support import create_df

# Names that collide with the operators' internal columns or need quoting.
CONFLICTING_COLUMN_NAMES = (
    "part _part Identity cut count key label node place score size task text_hash weight a.b"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def documents(spark, rows: list[tuple]):
    """Create a DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    docs = create_df(spark, "doc_id bigint, text string", rows)
    return docs.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def assert_documents_retained(result, expected: list[tuple]) -> None:
    """Assert that the result has exactly the expected documents, with extra columns unchanged."""
    assert result.columns == ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    extra_values = tuple(f"own {name}" for name in CONFLICTING_COLUMN_NAMES)
    assert Counter(map(tuple, result.collect())) == Counter(
        row + extra_values for row in expected
    )


def random_words(rng: random.Random, length: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def random_skewed_words(
    rng: random.Random, length: int, vocabulary: int = 20_000
) -> list[str]:
    """Sample words from a Zipf-like distribution: a few are very common and most are rare."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(length)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy with up to ``num_edits`` random substitutions, deletions or insertions."""
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return null, blank, very long and oddly spaced texts, duplicate rows, and duplicate or null IDs."""
    rng = random.Random(0)
    long_text = " ".join(random_words(rng, 30_000))
    normal_text = " ".join(random_words(rng, 80))
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "one",
        "One",
        "\0",
        "x" * 20_000,
        long_text,
        f"{long_text} more",
    ]
    texts += [
        "É é\xa0É\u2003é\x1cé",
        "don't 🔥 世界 ١٢٣",
        normal_text,
        normal_text.replace(" ", " \v\f"),
    ]
    rows = list(enumerate(texts, first_id))
    return [
        *rows,
        rows[-2],
        (first_id + 4, "another"),
        (None, normal_text),
        (None, None),
        (-5, "one"),
    ]


def words_of(
    text: str | None, lower: bool = False, separators: str = r"\x20\x09-\x0D"
) -> list:
    return re.findall(
        f"[^{separators}]+", (text or "").translate(_ASCII_LOWER if lower else {})
    )


def alphanumeric_words(text: str | None) -> list[str]:
    return words_of(text, True, r"\x00-\x2F\x3A-\x60\x7B-\x7F")


def windows(words: list[str], width: int) -> list[tuple]:
    return [tuple(words[pos : pos + width]) for pos in range(len(words) - width + 1)]


def deduplicate_substrings(rows: list[tuple], width: int) -> list[list[str]]:
    """Return each row's words, removing n-grams that also occur in a document with a smaller ID."""
    min_id_by_ngram = defaultdict(lambda: float("inf"))
    for doc_id, text in rows:
        for ngram in windows(words_of(text), width) if doc_id is not None else ():
            min_id_by_ngram[ngram] = min(min_id_by_ngram[ngram], doc_id)
    deduplicated = []
    for doc_id, text in rows:
        words, removed_positions = words_of(text), set()
        for pos, ngram in enumerate(windows(words, width)):
            if doc_id is not None and min_id_by_ngram[ngram] < doc_id:
                removed_positions.update(range(pos, pos + width))
        deduplicated.append(
            [word for pos, word in enumerate(words) if pos not in removed_positions]
        )
    return deduplicated


def similarity_clusters(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    """Return each row's ID, shingle count, cluster ID, cluster size and number of similar rows."""
    tokenized = (words_of(text, lower=True) for _, text in rows)
    shingle_sets = [
        set(windows(words, min(width, len(words)))) if words else set()
        for words in tokenized
    ]

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= Fraction(threshold) * (
            len(left) + len(right) - overlap
        )

    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if is_similar(shingle_sets[a], shingle_sets[b])
    ]
    degrees = Counter(node for edge in edges for node in edge)
    results = []
    for members in brute_force.components(
        [*edges, *((n, n) for n in range(len(rows)))]
    ):
        cluster_id = min(
            (rows[n][0] for n in members if rows[n][0] is not None), default=None
        )
        results += [
            (rows[n][0], len(shingle_sets[n]), cluster_id, len(members), degrees[n])
            for n in members
        ]
    return results


def find_benchmark_matches(
    rows: list[tuple], items: list[tuple], width: int
) -> list[tuple]:
    """Return each row's ID, word count, matched word positions and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric_words(text)
        for ngram in windows(words, min(width, len(words))) if words else ():
            item_ids_by_ngram[ngram].add(item_id)
    results = []
    for doc_id, text in rows:
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for pos, ngram in enumerate(windows(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(pos, pos + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        results.append(
            (
                doc_id,
                len(words),
                frozenset(matched_positions),
                tuple(sorted(map(str, matched_ids))),
            )
        )
    return results


def find_periodic_runs(
    words: list, min_length: int, min_exponent: float
) -> list[tuple]:
    """Return each run's start, length and smallest period, sorted by start and then period."""
    period_by_span = {}
    for period in range(1, int(len(words) / min_exponent) + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            size = len(list(group))
            if is_match and size + period >= max(min_length, min_exponent * period):
                period_by_span.setdefault((start, size + period), period)
            start += size
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: run[::2],
    )


def collapsed(words: list[str], runs: list[tuple]) -> list[str]:
    """Return the words with each periodic run collapsed to its first period."""
    removed_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return [word for pos, word in enumerate(words) if pos not in removed_positions]


def spot_signatures(
    text: str | None, config: ChainConfig = ChainConfig()
) -> set[tuple]:
    """Return a text's spot signatures as tuples of words."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    lookahead_size = config.length * config.distance
    signatures = []
    lookahead = []
    for word in reversed(words):
        if word not in config.common:
            lookahead = [word, *lookahead][:lookahead_size]
        elif chain := lookahead[config.distance - 1 :: config.distance]:
            signatures.append((word, *chain))
    if 50 * len(signatures) >= len(words):
        return set(signatures)
    return {
        tuple(words[pos : pos + lookahead_size + 1 : config.distance])
        for pos in range(len(words))
    }


def jaccard(left: set, right: set) -> float:
    overlap = len(left & right)
    return overlap / (len(left) + len(right) - overlap) if left or right else 1.0
