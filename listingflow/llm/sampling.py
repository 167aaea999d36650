"""Deterministic fold assignment and stratified sampling of labelled documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listingflow.llm.tasks import select_id_and_text, settle
from listingflow.operators.skew import (
    broadcast_if_small,
    first_per_group,
    skew_safe_join,
)

_BANDS_PER_DOUBLING = 8


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``. Null ids are in no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def stratified_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Sample at most ``per_label`` documents for each ``label``, by a hash of ``doc_id``.

    Returns ``doc_id``, ``text``, ``label`` and ``weight``, the number of labelled documents each
    example represents. Only ids are shuffled to select the sample. Rows with a null id, label or
    text are dropped, and identical texts are deduplicated within each label.
    """
    labels = labels.select(F.col("doc_id").cast("bigint"), "label").dropna().distinct()
    hashed = labels.withColumn("draw", F.xxhash64("doc_id"))
    # Log-scale bands are narrowest at the lowest hashes, so bands within a quota are always small.
    band = F.floor(_BANDS_PER_DOUBLING * F.log2(F.shiftrightunsigned("draw", 1) + 1.0))
    hashed = hashed.withColumn("band", band)
    label_window = Window.partitionBy("label")
    count_sum = F.sum("count")
    band_stats = {
        "before": count_sum.over(label_window.orderBy("band")) - F.col("count"),
        "weight": F.greatest(count_sum.over(label_window) / per_label, F.lit(1.0)),
    }
    bands = hashed.groupBy("label", "band").count().withColumns(band_stats)
    bands = broadcast_if_small(bands.where(F.col("before") < per_label))
    # Only the band that crosses the quota needs ranking. Other rows each get their own partition.
    salt = F.when(F.col("before") + F.col("count") <= per_label, F.col("doc_id"))
    band_window = Window.partitionBy("label", "band", salt).orderBy("draw", "doc_id")
    band_rank = F.row_number().over(band_window)
    ranked = skew_safe_join(hashed, bands, ["label", "band"]).withColumn(
        "place", F.col("before") + band_rank
    )
    sampled = ranked.where(F.col("place") <= per_label).select(
        "doc_id", "label", "weight"
    )
    examples = (
        select_id_and_text(docs).dropna().join(broadcast_if_small(sampled), "doc_id")
    )
    return settle(first_per_group(examples, [F.xxhash64("text"), "label"], ["doc_id"]))
