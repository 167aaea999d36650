"""End-to-end tests for the built-in corpus queries and the pipeline."""

import hashlib
import random
import re
import zlib
from collections import defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from listingflow.llm import queries
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, edge_case_documents, random_words
from tests.support import arrow_table, assert_same_rows, records, collect_tuples

TABLES = ("documents", "labels", "benchmark", "embeddings")

QUERIES = [
    queries.nearest_vectors,
    queries.token_counts,
    queries.repeated_passages,
    queries.near_copy_classes,
    queries.language_model_scores,
    queries.byte_pair_round_trip,
    queries.benchmark_leaks,
    queries.languages,
    queries.balanced_shards,
    queries.toxicity_scores,
    queries.ranked_documents,
]


def write_corpus_tables(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def sample(samples) -> dict[str, pa.Table]:
    """Return the smallest sample tables with edge-case rows appended."""
    edge_case_rows = {
        "documents": [
            {"doc_id": n, "text": t} for n, t in [(900, None), (901, ""), (902, " É\v")]
        ],
        "labels": [{"doc_id": 900, "toxic": 1}, {"doc_id": 901}],
        "benchmark": [{"item_id": 900}, {"item_id": 1000, "text": "É"}],
        "embeddings": [
            {"vec_id": 900},
            {"vec_id": 1000, "embedding": [float("nan")] * 64},
        ],
    }
    tables = {
        name: pq.read_table(samples / "sf0.001" / f"{name}.parquet") for name in TABLES
    }
    return {
        name: pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows[name], table.schema)]
        )
        for name, table in tables.items()
    }


@pytest.fixture(scope="module")
def corpus_dir(sample, tmp_path_factory) -> str:
    return write_corpus_tables(tmp_path_factory.mktemp("corpus"), **sample)


@pytest.mark.parametrize(
    "query", [q for q in QUERIES if queries.get_equivalent_sql(q.__name__)]
)
def test_query_matches_equivalent_sql(spark, sample, corpus_dir, query):
    with duckdb.connect() as conn:
        for name, table in sample.items():
            conn.register(name, table)
        sql_result = conn.sql(queries.get_equivalent_sql(query.__name__))
        expected = [dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()]
    assert_same_rows(query(spark, corpus_dir), expected)


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, sample, tmp_path, query):
    empty_dir = write_corpus_tables(
        tmp_path, **{name: table[:0] for name, table in sample.items()}
    )
    assert query(spark, empty_dir).isEmpty()


@pytest.mark.parametrize(
    "query",
    [queries.repeated_passages, queries.language_model_scores, queries.balanced_shards],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, corpus_dir, query):
    result_df = query(spark, corpus_dir)
    before = sorted(result_df.collect())
    spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )
    assert sorted(result_df.collect()) == before


@pytest.mark.parametrize(
    "query, folds, fold, table, column, other",
    [
        (queries.language_model_scores, 7, 2, "documents", "text", "another text"),
        (queries.languages, 4, 2, "documents", "lang", "xx"),
        (queries.toxicity_scores, 3, 1, "labels", "toxic", 1),
    ],
)
def test_held_out_rows_do_not_leak_into_training(
    spark, sample, corpus_dir, tmp_path, query, folds, fold, table, column, other
):
    def is_held_out(row: dict) -> bool:
        return zlib.crc32(str(row["doc_id"]).encode()) % folds == fold

    before = records(query(spark, corpus_dir).orderBy("doc_id"))
    assert [row["held_out"] for row in before] == list(map(is_held_out, before))
    rows = [
        row | {column: other} if is_held_out(row) else row
        for row in sample[table].to_pylist()
    ]
    modified_tables = {table: pa.Table.from_pylist(rows, sample[table].schema)}
    after = records(
        query(spark, write_corpus_tables(tmp_path, **sample | modified_tables)).orderBy(
            "doc_id"
        )
    )
    for row, baseline_row in zip(after, before, strict=True):
        if column != "text" or not row["held_out"]:
            assert row == baseline_row | {
                "score": pytest.approx(baseline_row["score"], rel=1e-6)
            }


def test_bpe_digests_match_reference_tokenizer(spark, sample, corpus_dir):
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_BPE_FILE)
    )
    expected = []
    for document in sample["documents"].to_pylist():
        ids = tokenizer.encode(document["text"] or "", add_special_tokens=False).ids
        texts = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((document["doc_id"], len(ids), *digests))
    assert sorted(
        collect_tuples(queries.byte_pair_round_trip(spark, corpus_dir))
    ) == sorted(expected)


def test_sharding_colocates_duplicates_without_python_udfs(
    spark, sample, corpus_dir, capsys
):
    result_df = queries.balanced_shards(spark, corpus_dir)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    rows_by_id = {row["doc_id"]: row for row in records(result_df)}
    shards_by_content = defaultdict(set)
    for document in sample["documents"].to_pylist():
        row, content = rows_by_id[document["doc_id"]], (document["text"] or "").encode()
        assert (row["size"], row["text_crc32"]) == (
            len(content) + 16,
            zlib.crc32(content),
        )
        shards_by_content[content].add(row["shard"])
    assert {shard for (shard,) in shards_by_content.values()} == set(range(40))


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(18)
    texts = {n: " ".join(random_words(rng, 90, 400)) for n in range(150)}
    # "grobnik" is a made-up stand-in for a toxic term.
    toxic_texts = {n: f"{texts[n]} grobnik grobnik" for n in range(0, 150, 5)}
    shared_passage = " ".join(texts[2].split()[:60])
    unique_text = " ".join(random_words(rng, 70, 400))
    question = " ".join(random_words(rng, 14, 400))
    injected_texts = {
        200: texts[1],
        201: f"{texts[1]} w1",
        202: f"{shared_passage} {unique_text}",
        203: shared_passage,
        204: f"Answer this: {question}",
        205: texts[0],
    }
    rows = [*(texts | toxic_texts | injected_texts).items(), *edge_case_documents()]
    documents = arrow_table(
        "doc_id bigint, text string, n_chars bigint",
        [(n, t, t and len(t) or 0) for n, t in rows],
    )
    for name in CONFLICTING_COLUMN_NAMES:
        documents = documents.append_column(name, pa.array([name] * len(rows)))
    data_dir = write_corpus_tables(
        tmp_path,
        documents=documents,
        labels=arrow_table(
            "doc_id bigint, toxic int", [(n, int(n in toxic_texts)) for n in range(120)]
        ),
        benchmark=arrow_table("item_id bigint, text string", [(1, question)]),
    )

    tokenized_rows = records(
        corpus_pipeline.run(spark, data_dir, str(tmp_path / "out"))
    )

    stage_input, dropped_ids_by_stage = documents, {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage_output = pq.read_table(tmp_path / "out" / name)
        assert stage_output.column_names == documents.column_names
        dropped_ids_by_stage[name] = set(stage_input["doc_id"].to_pylist()) - set(
            stage_output["doc_id"].to_pylist()
        )
        stage_input = stage_output
    assert dropped_ids_by_stage == {
        "toxicity": set(toxic_texts),
        "jaccard_join": {200, 201, 9005, 9009, 9013},
        "substring_dedup": {203},
        "decontamination": {204},
    }
    retained_by_id = {row["doc_id"]: row for row in stage_input.to_pylist()}
    assert len(retained_by_id) == len(tokenized_rows) == stage_input.num_rows
    assert (retained_by_id[202]["text"], retained_by_id[202]["n_chars"]) == (
        unique_text,
        len(unique_text),
    )
    assert all(
        (n, row["text"]) in rows for n, row in retained_by_id.items() if n != 202
    )
    tokenizer = Tokenizer.from_file(
        queries.resolve_tokenizer_path(queries.BYTE_BPE_FILE)
    )
    for row in tokenized_rows:
        assert (
            row["token_ids"]
            == tokenizer.encode(retained_by_id[row["doc_id"]]["text"] or "").ids
        )
        assert row["round_trip"]
