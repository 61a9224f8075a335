"""Exact running aggregates over groups of any size."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetmend.sources.scratch import materialize

Aggregate = Callable[[str], Column]

_START = Window.unboundedPreceding
_END = Window.unboundedFollowing


def running(
    rows: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[Column | str],
    agg_specs: Mapping[str, tuple[Aggregate, str]],
) -> DataFrame:
    """Add a running and a final aggregate for each ``name: (agg_fn, column)`` in ``agg_specs``.

    ``name`` aggregates up to and including the current row; ``final_name`` covers the whole group.

    A standard window sorts each group in a single task. To avoid that skew, rows are
    range-partitioned into slices of similar size, regardless of group boundaries. Each slice is
    scanned independently, with carry rows holding aggregates of the group's earlier and later
    slices.

    Each aggregate function must be able to merge its own partial results, like ``sum`` or ``max``.
    Ties in ``sort_keys`` are ordered nondeterministically.
    """
    # Materialize so that both uses below see the same partition boundaries.
    partitioned = materialize(
        rows.repartitionByRange(*group_keys, *sort_keys).withColumn(
            "_slice", F.spark_partition_id()
        )
    ).withColumns({name: F.col(column) for name, (_, column) in agg_specs.items()})
    agg_exprs = {name: agg_fn(name) for name, (agg_fn, _) in agg_specs.items()}
    window = Window.partitionBy("_slice", *group_keys).orderBy("_side", *sort_keys)
    running_frame = window.rowsBetween(_START, 0)
    full_frame = window.rowsBetween(_START, _END)
    return (
        partitioned.withColumn("_side", F.lit(0))
        .unionByName(
            _slice_carry_rows(partitioned, group_keys, agg_exprs),
            allowMissingColumns=True,
        )
        .withColumns(
            {name: agg_expr.over(running_frame) for name, agg_expr in agg_exprs.items()}
            | {
                f"final_{name}": agg_expr.over(full_frame)
                for name, agg_expr in agg_exprs.items()
            }
        )
        .filter("_side = 0")
        .drop("_slice", "_side")
    )


def with_row_number(
    rows: DataFrame, sort_keys: Sequence[Column | str], col_name: str
) -> DataFrame:
    """Add a consecutive, zero-based global row number, ordered by ``sort_keys``."""
    with_ones = rows.withColumn("_one", F.lit(1))
    numbered = running(with_ones, ["_one"], sort_keys, {col_name: (F.sum, "_one")})
    return numbered.select(*rows.columns, (F.col(col_name) - 1).alias(col_name))


def _slice_carry_rows(
    df: DataFrame, group_keys: Sequence[str], agg_exprs: dict[str, Column]
) -> DataFrame:
    """Aggregate earlier (``_side`` -1) and later (1) slices for each slice of a split group."""

    def build_carry_struct(side: int) -> Column:
        slice_order = F.col("_slice") * -side
        frame = (
            Window.partitionBy(*group_keys).orderBy(slice_order).rowsBetween(_START, -1)
        )
        values = (
            agg_expr.over(frame).alias(name) for name, agg_expr in agg_exprs.items()
        )
        return F.when(
            F.count("*").over(frame) > 0, F.struct(F.lit(side).alias("_side"), *values)
        )

    return (
        df.groupBy("_slice", *group_keys)
        .agg(*(agg_expr.alias(name) for name, agg_expr in agg_exprs.items()))
        .select(
            "_slice",
            *group_keys,
            F.array(build_carry_struct(-1), build_carry_struct(1)).alias("sides"),
        )
        .select("_slice", *group_keys, F.inline("sides"))
        .filter("_side IS NOT NULL")
    )
