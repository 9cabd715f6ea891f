"""Multi-select facet filters and the option lists they offer.

A selection maps each facet column to a list of accepted values. ``None``
accepts every non-NULL value ("all"); an empty list accepts nothing. NULL is
never accepted, so "all" still drops rows with a NULL facet value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paysight.functions.labels import decode
from paysight.session import checkpoint_dir


def facet_predicate(
    selection: Mapping[str, Sequence | None], ignore: Sequence[str] = ()
) -> Column:
    """AND of one accept-test per facet column; facets in ``ignore`` are skipped."""
    pred = F.lit(True)
    for column, values in selection.items():
        if column in ignore:
            continue
        c = F.col(column)
        if values is None:
            test = c.isNotNull()
        elif len(values) == 0:
            test = F.lit(False)
        else:
            # Two-valued (NULL gives False) and still pushed to the scan.
            test = c.isNotNull() & c.isin(list(values))
        pred = pred & test
    return pred


def facet_filter(
    df: DataFrame, selection: Mapping[str, Sequence | None], ignore: Sequence[str] = ()
) -> DataFrame:
    """Rows accepted by every facet of the selection (exact comparison)."""
    return df.filter(facet_predicate(selection, ignore))


def facet_values(df: DataFrame, facets: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Distinct non-NULL ``facet, value, num`` triples of several facet columns.

    ``value`` is the value's text and ``num`` its numeric value for numeric
    columns (NULL otherwise), kept for ordering. One scan covers every facet.
    With ``by``, the triples are distinct within each of its groups.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    packed = F.array(
        *[
            F.struct(
                F.lit(name).alias("facet"),
                F.col(name).cast("string").alias("value"),
                (
                    F.col(name).cast("double")
                    if isinstance(types[name], T.NumericType)
                    else F.lit(None).cast("double")
                ).alias("num"),
            )
            for name in facets
        ]
    )
    return (
        df.select(*by, F.explode(packed).alias("o"))
        .select(*by, "o.facet", "o.value", "o.num")
        .filter(F.col("value").isNotNull())
        .distinct()
    )


def label_and_rank(
    values: DataFrame,
    labels: Mapping[str, Mapping[str, str]] | None = None,
    unordered: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """``facet, value, label, position`` from distinct :func:`facet_values` rows.

    ``label`` comes from ``labels[facet]``, else the value; ``position`` is the
    1-based rank in ascending order (numbers numerically, text by code point),
    NULL for facets in ``unordered``. Each group of ``by`` has its own ranks.
    """
    labels = labels or {}
    label = F.col("value")
    for name, mapping in labels.items():
        label = F.when(F.col("facet") == name, decode(F.col("value"), dict(mapping))).otherwise(label)
    lists = values.withColumn("_list", F.struct(*by, "facet"))
    ranked = rank_within(lists, "_list", [F.col("num").asc_nulls_last(), F.col("value").asc()])
    position = F.when(~F.col("facet").isin(list(unordered) or [""]), F.col("_rank"))
    return ranked.select(
        *by,
        "facet",
        "value",
        label.alias("label"),
        position.cast("int").alias("position"),
    )


def rank_within(df: DataFrame, group: str, order: Sequence[Column], name: str = "_rank") -> DataFrame:
    """1-based row number of each row within its ``group`` by ``order``,
    without putting a whole group into one task.

    A global sort range-partitions the rows; each sorted partition counts its
    rows per group, the small table of counts gives every (partition, group)
    slice its offset, and rows are numbered inside their slice. A slice is at
    most one sorted partition, so the work per task is bounded by the
    partition size however large a group grows. The sorted, tagged rows are
    checkpointed (to the shared checkpoint folder) so that the offsets and
    the numbering read one and the same sort; the table of offsets has one
    row per sorted partition and group, which bounds the broadcast.
    """
    checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(F.col(group), *order).withColumn("_part", F.spark_partition_id()).checkpoint()
    counts = sorted_rows.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part", group).orderBy(*order)
    numbered = sorted_rows.withColumn("_i", F.row_number().over(within))
    return (
        numbered.join(F.broadcast(offsets), ["_part", group])
        .withColumn(name, F.col("_offset") + F.col("_i"))
        .drop("_part", "_offset", "_i")
    )


def facet_options(
    df: DataFrame,
    facets: Sequence[str],
    labels: Mapping[str, Mapping[str, str]] | None = None,
    unordered: Sequence[str] = (),
) -> DataFrame:
    """Option lists of several facet columns: :func:`facet_values`, then
    :func:`label_and_rank`."""
    return label_and_rank(facet_values(df, facets), labels, unordered)
