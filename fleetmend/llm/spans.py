"""DataFrame helpers for spans: half-open ranges ``[start, end)`` of word positions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per document ``key``.

    Any extra ``aggregates`` are computed per document and returned as additional columns.
    """
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_span = F.col("reached").isNull() | (F.col("start") > F.col("reached"))
    starts, prev_ends = (
        F.sort_array(F.collect_list(F.when(is_new_span, F.col(name))))
        for name in ("start", "reached")
    )
    merged = F.arrays_zip(starts, F.array_append(prev_ends, F.max("end")))
    return (
        spans.withColumn("reached", prev_max_end)
        .groupBy("key")
        .agg(
            merged.cast("array<struct<start: int, end: int>>").alias("spans"),
            *aggregates
        )
    )


def total_span_length(spans: Column) -> Column:
    """Return the number of positions covered by an array of disjoint spans."""
    return F.aggregate(
        spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )


def items_outside_spans(items: Column, spans: Column) -> Column:
    """Return the array items not covered by any span. Spans must be sorted and disjoint."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(items))
    return F.flatten(
        F.zip_with(starts, ends, lambda lo, hi: F.slice(items, lo + 1, hi - lo))
    )
