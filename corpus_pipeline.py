"""Preprocessing pipeline that turns raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input
columns, whatever their names. All stages process texts without truncation and return an empty
result for empty input. This script is the entry point for ``listingflow.llm``:

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listingflow.llm import bpe
from listingflow.llm.decontamination import drop_contaminated
from listingflow.llm.jaccard_join import drop_near_duplicates
from listingflow.llm.queries import BYTE_BPE_FILE, read, resolve_tokenizer_path
from listingflow.llm.substring_dedup import remove_duplicate_substrings
from listingflow.llm.tasks import select_id_and_text, unique_column_name
from listingflow.llm.toxicity import drop_toxic, fit_toxicity_model
from listingflow.session import tune_shuffle_partitions, start_session
from listingflow.sources.storage import Location
from listingflow.sources.tables import repartition_if_small, table_path
from listingflow.workspace import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents.

    Each text is scored independently and in full. Null and empty texts are kept. Duplicate rows
    are either all kept or all dropped.
    """
    model = fit_toxicity_model(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return drop_toxic(repartition_if_small(docs), model)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each connected component of near-duplicates.

    Two documents are linked if their five-word shingles have a Jaccard similarity of at least 0.8.
    Null and empty texts never match and are kept. Duplicate rows are kept once. All shingles are
    compared, even for very long texts.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans found in an earlier document, and drop documents that lose every word.

    ``n_chars`` is recomputed for modified texts. Other rows, including null and empty texts, are
    unchanged. Duplicate rows are not matched against each other, and long texts are scanned in full.
    """
    report_col = unique_column_name(docs, "cut")
    n_words = F.col(report_col)["n_words"]
    n_removed = F.col(report_col)["n_removed"]
    deduped_df = remove_duplicate_substrings(docs, window=50, report=report_col).where(
        (n_removed == 0) | (n_removed < n_words)
    )
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(n_removed > 0, text_length).otherwise(F.col("n_chars"))
        )
    return deduped_df.drop(report_col)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words from any benchmark item.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``n_tokens``, ``token_ids`` and ``round_trip``.

    ``round_trip`` is true if the tokens decode to the original text. Null text is treated as empty
    and produces no tokens. Texts are not truncated, and duplicate rows are kept.
    """
    model = bpe.BytePairModel.load(resolve_tokenizer_path(BYTE_BPE_FILE))
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    texts_df = repartition_if_small(select_id_and_text(docs)).withColumn(
        "before", text_hash
    )
    return bpe.encode(texts_df, model, decode_again=True).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        "token_ids",
        (text_hash == F.col("before")).alias("round_trip"),
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_copies),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the final result.

    Each stage writes Parquet to a subdirectory of ``output``, which the next stage reads back.
    ``output`` defaults to a new directory in shared scratch storage. Existing results are never
    overwritten.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{output}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and tokenize a corpus."
    )
    parser.add_argument(
        "data", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    args = parser.parse_args()
    spark = start_session()
    tune_shuffle_partitions(
        spark, Location(spark, table_path(args.data, "documents")).size()
    )
    tokenized_df = run(spark, args.data, args.output)
    tokenized_df.agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
