"""Queries that run each corpus operator on the full tables in a data directory.

The directory holds ``documents``, ``labels``, ``benchmark`` and ``embeddings`` as
``<table>.parquet``. Long outputs are hashed so that two runs are cheap to compare. A ``.sql`` file
in this package with the same name as a query is a naive DuckDB reference implementation of it.
"""

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm import bpe
from listingflow.llm.decontamination import find_benchmark_overlap
from listingflow.llm.jaccard_join import cluster_by_jaccard
from listingflow.llm.language_id import fit_language_classifier, predict_languages
from listingflow.llm.language_model import score_documents, train_language_model
from listingflow.llm.sampling import in_fold
from listingflow.llm.sharding import assign_shards
from listingflow.llm.signature_search import search, build_signature_index
from listingflow.llm.substring_dedup import remove_duplicate_substrings
from listingflow.llm.tasks import select_id_and_text
from listingflow.llm.token_counts import UnigramModel, count_tokens
from listingflow.llm.top_k import quantise_vector, top_k
from listingflow.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity_model,
    score_toxicity,
)
from listingflow.sources.tables import repartition_if_small, table_path
from listingflow.workspace import checkpoint

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"

# Per-document storage overhead in a shard, excluding the text.
_RECORD_BYTES = 16


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def get_equivalent_sql(query_name: str) -> str | None:
    """Return the DuckDB statement equivalent to a query, or None if it has no SQL equivalent."""
    sql_file = resources.files(__name__) / f"{query_name}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by integer inner product."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise_vector("embedding", 1024).alias("vector")
    )
    return top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's highest-scoring unigram segmentation."""
    model = UnigramModel.load(resolve_tokenizer_path(PIECE_BPE_FILE, tokenizer_dir))
    return count_tokens(_read_documents(spark, data_dir), model)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans that occur in an earlier document and hash the remaining text."""
    deduped = remove_duplicate_substrings(
        select_id_and_text(read(spark, data_dir, "documents")), window=50
    )
    return deduped.select(
        "doc_id", "cut.n_words", "cut.n_removed", normalized_text_sha256("text", "kept")
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.9 on three-word shingles."""
    clusters = cluster_by_jaccard(
        read(spark, data_dir, "documents"), width=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "component_size")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, holding out 1/7 of the documents from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = train_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and hashes of its token ids and decoded text."""
    model = bpe.BytePairModel.load(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return bpe.encode(
        _read_documents(spark, data_dir), model, decode_again=True
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        _sha256_column(
            F.array_join(F.col("token_ids").cast("array<string>"), ","), "ids"
        ),
        _sha256_column(F.col("text"), "decoded"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark contamination: words and items matched by word 10-grams."""
    overlap = find_benchmark_overlap(
        _read_documents(spark, data_dir), read(spark, data_dir, "benchmark")
    )
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256_column(F.array_join("item_ids", ","), "items"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 1/4 of the documents from training."""
    held_out = in_fold(4, 2)
    classifier = fit_language_classifier(
        read(spark, data_dir, "documents").where(~held_out)
    )
    predictions = predict_languages(_read_documents(spark, data_dir), classifier)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of nearly equal byte size, keeping duplicates together."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_sizes = read(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + _RECORD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.xxhash64(text_bytes).alias("group"),
    )
    return assign_shards(
        checkpoint(doc_sizes), 40, "size", "group", order=["doc_id"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 1/3 of the labels from training."""
    held_out = in_fold(3, 1)
    train_labels = read(spark, data_dir, "labels").where(~held_out)
    model = fit_toxicity_model(read(spark, data_dir, "documents"), train_labels)
    return score_toxicity(_read_documents(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.array_join(F.col("evidence.doc_id").cast("array<string>"), ",").alias(
            "nearest_ids"
        ),
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = checkpoint(build_signature_index(_read_documents(spark, data_dir)))
    return search(index, read(spark, data_dir, "benchmark"), k=10)


def normalized_text_sha256(text_col: str, prefix: str) -> Column:
    """Return the SHA-256 of a whitespace-normalized text column, aliased ``<prefix>_sha256``."""
    normalized = F.regexp_replace(
        F.coalesce(text_col, F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    return _sha256_column(F.trim(normalized), prefix)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(select_id_and_text(read(spark, data_dir, "documents")))


def _sha256_column(text: Column, prefix: str) -> Column:
    return F.sha2(text, 256).alias(f"{prefix}_sha256")
