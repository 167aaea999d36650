"""Weekly price levels per shop, controlling for differences in the laptops that shops sell.

The log of a configuration's median price at a shop in a week is modelled as a configuration effect
plus a shop-week effect, with a unit ridge penalty on the latter. A configuration's effect is just
the mean of its residuals, so it can be eliminated. That leaves one linear equation per shop-week,
regardless of the number of configurations.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listingflow.functions.periods import utc_week
from listingflow.operators.ordering import summarise_distribution
from listingflow.operators.skew import skew_safe_join
from listingflow.schema import CONFIGURATION_KEY
from listingflow.workspace import checkpoint, create_local_df

SHOP_WEEK_KEY = ["source", "week_start"]

# Up to this many shop-weeks, the linear system fits in 32 MB and is solved directly.
MAX_DIRECT_UNKNOWNS = 2048

_TOLERANCE = 1e-12


def estimate_site_price_levels(
    comparable_sightings: DataFrame, max_direct: int = MAX_DIRECT_UNKNOWNS
) -> DataFrame:
    """Return each shop-week's configuration count and ``price_level`` (1.05 is 5% more expensive)."""
    with_week = comparable_sightings.withColumn("week_start", utc_week("scraped_at"))
    medians = summarise_distribution(
        with_week, [*CONFIGURATION_KEY, *SHOP_WEEK_KEY], "price"
    )
    log_prices = checkpoint(
        medians.select(
            *CONFIGURATION_KEY, *SHOP_WEEK_KEY, F.log("median").alias("value")
        )
    )
    shop_weeks = log_prices.groupBy(*SHOP_WEEK_KEY).agg(
        F.count("*").alias("configurations")
    )
    collected_shop_weeks = shop_weeks.limit(max_direct + 1).toArrow()
    if collected_shop_weeks.num_rows <= max_direct:
        effects = _solve_directly(log_prices, collected_shop_weeks.to_pydict())
    else:
        effects = _solve_iteratively(log_prices).join(shop_weeks, SHOP_WEEK_KEY)
    return effects.select(
        *SHOP_WEEK_KEY, "configurations", F.exp("effect").alias("price_level")
    )


def _solve_directly(log_prices: DataFrame, shop_weeks: dict[str, list]) -> DataFrame:
    """Aggregate the normal equations over all configurations in one pass and solve on the driver."""
    size = len(shop_weeks["source"])
    schema = "source string, week_start date, configurations bigint"
    shop_week_index = create_local_df(
        log_prices.sparkSession, f"{schema}, slot int", **shop_weeks, slot=range(size)
    )
    coefficients = (
        log_prices.join(F.broadcast(shop_week_index), SHOP_WEEK_KEY)
        .groupBy(*CONFIGURATION_KEY)
        .agg(F.collect_list(F.struct("slot", "value")).alias("cells"))
        .select("cells")
        .mapInArrow(
            partial(_accumulate_normal_equations, size), "entry bigint, term double"
        )
        .groupBy("entry")
        .agg(F.sum("term").alias("term"))
        .toArrow()
    )
    augmented_matrix = np.eye(size, size + 1)
    augmented_matrix.flat[coefficients["entry"].to_numpy()] += coefficients[
        "term"
    ].to_numpy()
    effects = np.linalg.solve(augmented_matrix[:, :-1], augmented_matrix[:, -1])
    return create_local_df(
        log_prices.sparkSession,
        f"{schema}, effect double",
        **shop_weeks,
        effect=effects,
    )


def _accumulate_normal_equations(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's contribution to the normal equations as sparse matrix entries.

    The augmented matrix has one row per shop-week, with the right-hand side in the last column.
    """
    augmented_matrix = np.zeros((size, size + 1))
    for batch in batches:
        for start in range(0, batch.num_rows, 1024):
            configurations = batch["cells"][start : start + 1024]
            lengths = configurations.value_lengths().to_numpy()
            config_indices = np.repeat(np.arange(len(lengths)), lengths)
            shop_week_indices, values = (
                field.to_numpy() for field in configurations.flatten().flatten()
            )
            incidence = np.zeros((len(lengths), size))
            incidence[config_indices, shop_week_indices] = 1
            augmented_matrix[:, :-1] += (
                np.diag(incidence.sum(axis=0)) - (incidence.T / lengths) @ incidence
            )
            means = np.bincount(config_indices, values) / lengths
            augmented_matrix[:, -1] += np.bincount(
                shop_week_indices, values - means[config_indices], size
            )
    nonzero_indices = np.flatnonzero(augmented_matrix)
    yield pa.record_batch(
        {"entry": nonzero_indices, "term": augmented_matrix.flat[nonzero_indices]}
    )


def _sum_deviations(df: DataFrame) -> DataFrame:
    """Sum each value's ``deviation`` from its configuration's mean, per shop-week."""
    means = df.groupBy(*CONFIGURATION_KEY).agg(F.avg("value").alias("mean"))
    deviation = F.sum(F.col("value") - F.col("mean")).alias("deviation")
    return (
        skew_safe_join(df, means, CONFIGURATION_KEY)
        .groupBy(*SHOP_WEEK_KEY)
        .agg(deviation)
    )


def _solve_iteratively(log_prices: DataFrame) -> DataFrame:
    """Solve the normal equations by conjugate gradients, storing vectors as DataFrame columns."""
    residual = F.col("residual")
    direction = F.col("direction")
    matvec = F.col("image")

    def collect_sum(df: DataFrame, expr: Column) -> float:
        return df.agg(F.sum(expr)).first()[0]

    initial_state = {
        "effect": F.lit(0.0),
        "residual": F.col("deviation"),
        "direction": F.col("deviation"),
    }
    vectors = checkpoint(
        _sum_deviations(log_prices).withColumns(initial_state).drop("deviation")
    )
    error = initial_error = collect_sum(vectors, residual * residual)
    while error > initial_error * _TOLERANCE**2:
        directions = vectors.select(*SHOP_WEEK_KEY, direction.alias("value"))
        with_deviation = vectors.join(
            _sum_deviations(
                skew_safe_join(log_prices.drop("value"), directions, SHOP_WEEK_KEY)
            ),
            SHOP_WEEK_KEY,
        )
        vectors = checkpoint(
            with_deviation.withColumn("image", direction + F.col("deviation"))
        )
        step_size = error / collect_sum(vectors, direction * matvec)
        vectors = vectors.drop("deviation").withColumns(
            {
                "effect": F.col("effect") + direction * step_size,
                "residual": residual - matvec * step_size,
            }
        )
        error, previous_error = collect_sum(vectors, residual * residual), error
        vectors = vectors.withColumn(
            "direction", residual + direction * (error / previous_error)
        )
    return vectors.select(*SHOP_WEEK_KEY, "effect")
