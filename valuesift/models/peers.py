"""Exact k-nearest-neighbor search for companies that pass the screen, without a cross join.

As in a k-d tree, companies are recursively split at quantiles into bounding boxes until each leaf
is within a size limit. A query point's own leaf gives an upper bound on the distance to its nearest
neighbors. The search then descends the tree, one equi-join per level, pruning boxes beyond it.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    lit,
    log2,
    percentile_approx,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    substring,
    transform,
    when,
)

from valuesift.functions.metrics import METRICS, all_metrics_finite
from valuesift.sources.scratch import broadcast_if_small, materialize
from valuesift.sources.tables import union_batches

# One unit of distance along each metric.
SCALES = {"per": 20.0, "pbr": 3.0, "roe": 10.0, "sales_growth": 10.0, "op_growth": 10.0}
LEAF_SIZE = 128

_MAX_SPLITS = 15
_QUANTILES = [(i + 1) / (_MAX_SPLITS + 1) for i in range(_MAX_SPLITS)]
_QUERY_COLUMNS = [f"own_{metric}" for metric in METRICS]


def _euclidean_norm(differences: list[Column]) -> Column:
    return sqrt(sum(F.pow(difference, 2) for difference in differences))


def _distance_to_point() -> Column:
    return _euclidean_norm(
        [
            col(query_col) - col(metric)
            for query_col, metric in zip(_QUERY_COLUMNS, METRICS)
        ]
    )


def _distance_to_box() -> Column:
    return _euclidean_norm(
        [
            greatest(
                col("low")[axis] - col(query_col),
                col(query_col) - col("high")[axis],
                lit(0),
            )
            for axis, query_col in enumerate(_QUERY_COLUMNS)
        ]
    )


def _top_n_per_group(
    df: DataFrame, n: int, group_cols: list[str], *order_cols: str
) -> DataFrame:
    """Keep the top ``n`` rows per group, ranked in ``place``. Spark limits before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(col("place") <= n)


def _compute_box_stats(points: DataFrame, box_size: int) -> DataFrame:
    """Compute each box's bounds and, if oversized, its split ``axis`` and thresholds (``cuts``)."""
    # Choose the widest axis by inner quantile range first, since it is robust to outliers.
    widths = [
        struct(
            (array_max(metric) - array_min(metric)).alias("inner"),
            (col("high")[axis] - col("low")[axis]).alias("outer"),
            lit(axis).alias("axis"),
        )
        for axis, metric in enumerate(METRICS)
    ]
    stride = F.pow(2, floor(log2((_MAX_SPLITS + 1) * box_size / col("size"))))
    splits = F.filter(get(array(*METRICS), "axis"), lambda _, i: (i + 1) % stride == 0)
    return (
        points.groupBy("box")
        .agg(
            count("*").alias("size"),
            array(*map(F.min, METRICS)).alias("low"),
            array(*map(F.max, METRICS)).alias("high"),
            *[
                percentile_approx(metric, _QUANTILES, 200).alias(metric)
                for metric in METRICS
            ],
        )
        .withColumn("axis", when(col("size") > box_size, greatest(*widths)["axis"]))
        .select("box", "low", "high", "axis", splits.alias("cuts"))
    )


def _child_box_id(part: Column) -> Column:
    """Build a child box's ID: its path from the root, with one hex digit per level."""
    return concat("box", F.hex(part))


def _split_into_boxes(
    points: DataFrame, box_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the points with their leaf ``box``, and the box statistics for each tree level.

    ``bound`` is the diagonal of the parent box, which is known to contain enough neighbors.
    """
    axis_value = get(array(*METRICS), "axis")
    # Assign the maximum to the last child, so that even a box with many ties is split.
    is_max = axis_value == get("high", "axis")
    child_index = size(F.filter("cuts", lambda split: (axis_value > split) | is_max))
    diagonal = _euclidean_norm(
        [col("high")[axis] - col("low")[axis] for axis in range(len(METRICS))]
    )
    pending = points.withColumns({"box": lit("0"), "bound": lit(float("inf"))})
    leaf_batches, levels = [], []
    while True:
        pending = materialize(pending)
        levels.append(broadcast_if_small(_compute_box_stats(pending, box_size)))
        oversized_boxes = levels[-1].filter(col("axis").isNotNull())
        if oversized_boxes.isEmpty():
            return materialize(union_batches([*leaf_batches, pending])), levels
        leaf_batches.append(pending.join(oversized_boxes, "box", "left_anti"))
        pending = pending.join(oversized_boxes, "box").select(
            *points.columns,
            _child_box_id(child_index).alias("box"),
            diagonal.alias("bound"),
        )


def _compute_search_radii(
    queries: DataFrame, indexed_points: DataFrame, k: int
) -> DataFrame:
    """Compute a ``radius`` per query point that contains ``k`` companies, if that many exist."""
    return (
        queries.join(indexed_points.drop("bound"), "box")
        .groupBy(*_QUERY_COLUMNS, "box", "bound")
        .agg(get(sort_array(collect_list(_distance_to_point())), k - 1).alias("in_box"))
        .select(*_QUERY_COLUMNS, "box", coalesce("in_box", "bound").alias("radius"))
    )


def _find_boxes_within_radius(queries: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return one row per query point and leaf box within its search radius."""
    frontier = queries.withColumn("box", substring("box", 1, 1))
    for boxes in levels:
        # A box missing from this level is a leaf from an earlier one and passes through unchanged.
        children = transform(sequence(lit(0), array_size("cuts")), _child_box_id)
        frontier = (
            frontier.join(boxes, "box", "left")
            .filter(col("low").isNull() | (_distance_to_box() <= col("radius")))
            .select(
                *_QUERY_COLUMNS,
                "radius",
                explode(coalesce(children, array("box"))).alias("box"),
            )
        )
    return frontier


def similar_companies(
    companies: DataFrame, n_peers: int = 5, box_size: int = LEAF_SIZE
) -> DataFrame:
    """Find the nearest peers of each passing company with finite metrics, breaking ties by code.

    Companies with identical metrics are deduplicated into one query point. Only their smallest
    codes are kept as candidates, since the rest could never win the tie-break.
    """
    k, metric_cols = n_peers + 1, list(METRICS)
    scaled = [(col(metric) / SCALES[metric]).alias(metric) for metric in METRICS]
    points = materialize(
        companies.filter(all_metrics_finite()).select("code", "passes", *scaled)
    )
    passing = points.filter("passes").select("code", *metric_cols)
    candidates = _top_n_per_group(points, k, metric_cols, "code").select(
        col("code").alias("peer_code"),
        (col("place") == 1).alias("is_first"),
        *metric_cols,
    )
    indexed_points, levels = _split_into_boxes(candidates, max(box_size, k))

    query_aliases = dict(zip(METRICS, _QUERY_COLUMNS))
    query_points = passing.select(*metric_cols).distinct()
    queries = (
        indexed_points.filter("is_first")
        .join(query_points, metric_cols)
        .withColumnsRenamed(query_aliases)
    )
    radii = _compute_search_radii(
        queries.select(*_QUERY_COLUMNS, "box", "bound"), indexed_points, k
    )
    within_radius = (
        _find_boxes_within_radius(radii, levels)
        .join(indexed_points, "box")
        .withColumn("distance", _distance_to_point())
        .filter(col("distance") <= col("radius"))
        .select(*_QUERY_COLUMNS, "peer_code", "distance")
    )
    nearest = broadcast_if_small(
        _top_n_per_group(
            within_radius, k, _QUERY_COLUMNS, "distance", "peer_code"
        ).drop("place")
    )
    peers = (
        passing.withColumnsRenamed(query_aliases)
        .join(nearest, _QUERY_COLUMNS)
        .filter("peer_code != code")
    )
    return _top_n_per_group(peers, n_peers, ["code"], "distance", "peer_code").select(
        "code", "place", "peer_code", "distance"
    )
