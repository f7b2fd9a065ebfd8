"""Class balancing with SMOTE (Chawla et al., JAIR 2002).

Functions take a training matrix: a unique ``row_id``, ``features`` and a 0/1 ``churned``. They
scan it more than once, so it should be materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staycast.functions.draws import DEFAULT_SEED, random_fraction, random_index
from staycast.functions.vectors import interpolate
from staycast.operators.neighbours import (
    APPROXIMATE,
    Search,
    nearest_neighbours,
    with_neighbours,
)
from staycast.operators.ordering import add_row_numbers
from staycast.operators.splits import (
    DEFAULT_FOLDS,
    DEFAULT_TEST_SHARE,
    ClassSizes,
    get_class_sizes,
    allocate_holdout_quotas,
    stratified_folds,
)
from staycast.sources.tables import create_small_table
from staycast.sources.workspace import materialize

MAX_NEIGHBOURS = 5

_DRAWS_PER_TASK = 500_000


def get_minority_label(sizes: ClassSizes) -> int:
    """The rarer label, churn on a tie. A class that does not occur is the rarer one."""
    return 0 if sizes.get(0, 0) < sizes.get(1, 0) else 1


def get_neighbour_count(minority_count: int) -> int:
    """Return the number of nearest neighbours to use for each minority row."""
    return max(1, min(MAX_NEIGHBOURS, minority_count - 1))


def require_both_classes(sizes: ClassSizes) -> None:
    retained = sizes.get(0, 0)
    churned = sizes.get(1, 0)
    if min(retained, churned) < 2:
        raise ValueError(
            "Each class needs at least two training rows to be balanced; "
            f"found {retained} retained and {churned} churned."
        )


def compute_class_balance(
    df: DataFrame, test_share: float = DEFAULT_TEST_SHARE
) -> DataFrame:
    """Compute the test, train and synthetic row counts per class ahead of a training run."""
    sizes = get_class_sizes(df)
    test_sizes = allocate_holdout_quotas(sizes, test_share)
    train_sizes = {label: size - test_sizes[label] for label, size in sizes.items()}
    summary_rows = [
        (
            label,
            size,
            size / sum(sizes.values()),
            test_sizes[label],
            train_sizes[label],
            max(train_sizes.values()) - train_sizes[label],
            get_neighbour_count(min(train_sizes.values())),
        )
        for label, size in sorted(sizes.items())
    ]
    return create_small_table(
        df.sparkSession,
        summary_rows,
        "churned int, total_rows bigint, share double, test_rows bigint, train_rows bigint, "
        "synthetic_rows bigint, k_neighbours int",
    )


def find_minority_neighbours(
    matrix: DataFrame, search: Search = APPROXIMATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Find nearest neighbours within the minority class; see :func:`nearest_neighbours`."""
    sizes = get_class_sizes(matrix)
    label = get_minority_label(sizes)
    minority = matrix.filter(F.col("churned") == label)
    return nearest_neighbours(
        minority, get_neighbour_count(sizes.get(label, 0)), search, seed
    )


def generate_synthetic_rows(
    matrix: DataFrame, search: Search = APPROXIMATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate enough synthetic minority rows to make both classes the same size.

    Each row interpolates between a random minority row and one of its neighbours by a random
    fraction ``gap``. The random values depend only on the seed and ``synthetic_no``. Flags and
    counts are not rounded.
    """
    sizes = get_class_sizes(matrix)
    require_both_classes(sizes)
    label = get_minority_label(sizes)
    num_synthetic = sizes[1 - label] - sizes[label]
    k = get_neighbour_count(sizes[label])

    minority = matrix.filter(F.col("churned") == label).select("row_id", "features")
    random_draws = matrix.sparkSession.range(
        0, num_synthetic, numPartitions=1 + num_synthetic // _DRAWS_PER_TASK
    ).select(
        F.col("id").alias("synthetic_no"),
        random_index(sizes[label], seed, "base", "id").alias("position"),
        random_index(k, seed, "neighbour", "id").cast("int").alias("choice"),
        random_fraction(seed, "gap", "id").alias("gap"),
    )
    base_rows = with_neighbours(
        add_row_numbers(minority, ["row_id"], "position"), k, search, seed
    )
    return (
        random_draws.join(base_rows, "position")
        .withColumn("neighbour_row_id", F.col("neighbours")[F.col("choice")].row_id)
        .join(
            minority.toDF("neighbour_row_id", "neighbour_features"), "neighbour_row_id"
        )
        .select(
            "synthetic_no",
            F.col("row_id").alias("base_row_id"),
            "neighbour_row_id",
            "gap",
            interpolate("features", "neighbour_features", F.col("gap")).alias(
                "features"
            ),
            F.lit(label).alias("churned"),
        )
    )


def oversample(
    matrix: DataFrame, search: Search = APPROXIMATE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the original rows unchanged, plus synthetic rows with a null ``row_id``."""
    return matrix.unionByName(
        generate_synthetic_rows(matrix, search, seed), allowMissingColumns=True
    )


def with_class_weights(matrix: DataFrame) -> DataFrame:
    """Add a ``weight`` column that gives both classes equal total weight without oversampling."""
    sizes = get_class_sizes(matrix)
    require_both_classes(sizes)
    label = get_minority_label(sizes)
    weight = F.when(
        F.col("churned") == label, sizes[1 - label] / sizes[label]
    ).otherwise(1.0)
    return matrix.withColumn("weight", weight)


def oversample_and_assign_folds(
    train: DataFrame,
    num_folds: int = DEFAULT_FOLDS,
    search: Search = APPROXIMATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Oversample training rows and assign stratified folds; ``subset`` is train or synthetic.

    Synthetic rows and their source rows end up in different folds, and this leakage inflates
    cross-validation scores. Use fold scores for model selection; report only hold-out metrics.
    """
    balanced = oversample(
        train.select("row_id", "features", "churned"), search, seed
    ).withColumn(
        "subset", F.when(F.isnull("synthetic_no"), "train").otherwise("synthetic")
    )
    return stratified_folds(
        materialize(balanced),
        num_folds,
        seed,
        identity=("subset", "row_id", "synthetic_no"),
    )
