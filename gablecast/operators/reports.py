"""Exploratory reports. All input sales must have finite prices."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gablecast.functions.geo import CITY_CENTER, Point, distance_km
from gablecast.functions.numeric import constant, double_sql, finite_or_null, is_finite
from gablecast.functions.statistics import correlation, deviation, skewness, varies
from gablecast.operators.binning import Edges, equal_width_edges
from gablecast.operators.quantiles import HALF, column_quantiles, medians, quantiles
from gablecast.operators.ranking import join_group_stats
from gablecast.schemas import COORDINATES, HOME_ATTRIBUTES
from gablecast.workspace import materialize

# SQL expression for each price scale in the distribution reports.
PRICE_SCALES = {"raw": "price", "log": "log1p(price)"}
QUARTILES = {
    "q1_price": Fraction(1, 4),
    "median_price": HALF,
    "q3_price": Fraction(3, 4),
}
# Sales priced above this quantile form the top tier.
TOP_TIER_QUANTILE = Fraction(95, 100)
WHISKER_IQR_MULTIPLIER = 1.5


def summarise_prices(
    sales: DataFrame, by: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Compute ``sale_count``, ``mean_price`` and the exact ``median_price`` per group."""
    stats_df = quantiles(sales, "price", by, {"median_price": HALF}, max_rows)
    return stats_df.withColumnsRenamed(
        {"value_count": "sale_count", "value_mean": "mean_price"}
    )


def distribution_shape(sales: DataFrame) -> DataFrame:
    """Summarise location, spread and skewness of non-negative prices on the raw and log scales."""
    prices_df = sales.selectExpr(
        *(f"{sql} AS {scale}" for scale, sql in PRICE_SCALES.items())
    )
    median_by_scale = medians(prices_df, list(PRICE_SCALES))

    def build_stats(scale: str) -> Column:
        return F.struct(
            F.lit(scale).alias("price_scale"),
            F.count(scale).alias("sale_count"),
            F.min(scale).alias("min_value"),
            F.max(scale).alias("max_value"),
            F.avg(scale).alias("mean_value"),
            F.lit(median_by_scale.get(scale)).cast("double").alias("median_value"),
            deviation(scale).alias("sd_value"),
            skewness(scale).alias("skew_value"),
        )

    return prices_df.agg(F.array(*map(build_stats, PRICE_SCALES)).alias("rows")).select(
        F.inline("rows")
    )


def histogram(sales: DataFrame, bins: int = 50) -> DataFrame:
    """Count sales per equal-width bin on each price scale, including empty bins."""
    min_max_exprs = (
        f"array(min({value_sql}), max({value_sql}))"
        for value_sql in PRICE_SCALES.values()
    )
    ranges = sales.selectExpr(*min_max_exprs).first()
    stack_args, bin_rows = [], []
    for (scale, value_sql), (low, high) in zip(PRICE_SCALES.items(), ranges):
        edges = (
            []
            if low is None
            else [low + n * (high - low) / bins for n in range(bins + 1)]
        )
        stack_args.append(f"'{scale}', {_left_closed_bin(value_sql, edges, high)}")
        bin_rows += [
            {
                "price_scale": scale,
                "bin_no": bin_no,
                "lower_edge": lower,
                "upper_edge": upper,
            }
            for bin_no, (lower, upper) in enumerate(zip(edges, edges[1:]))
        ]
    counts_df = (
        sales.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (price_scale, bin_no)"
        )
        .groupBy("price_scale", "bin_no")
        .agg(F.count("*").alias("sale_count"))
    )
    schema = "price_scale: string, bin_no: int, lower_edge: double, upper_edge: double"
    bins_df = sales.sparkSession.tvf.inline(
        constant(bin_rows, f"array<struct<{schema}>>")
    )
    return bins_df.join(
        F.broadcast(counts_df), ["price_scale", "bin_no"], "left"
    ).fillna({"sale_count": 0})


def _left_closed_bin(
    value_sql: str, edges: Sequence[float], max_value: float | None
) -> str:
    """Return SQL that finds a value's bin by binary search, so it matches the edges exactly."""

    def search(first: int, last: int) -> str:
        if first >= last:
            return str(first)
        middle = (first + last + 1) // 2
        edge = double_sql(min(edges[middle], max_value))
        return f"if({value_sql} < {edge}, {search(first, middle - 1)}, {search(middle, last)})"

    return search(0, len(edges) - 2)


def missing_by_tier(
    sales: DataFrame, columns: Sequence[str] = HOME_ATTRIBUTES
) -> DataFrame:
    """Compute each column's missing rate for the ``top`` price tier and for the ``rest``."""
    [cutoff_price] = column_quantiles(sales, ["price"], [TOP_TIER_QUANTILE]).get(
        "price", [None]
    )
    threshold = F.lit(cutoff_price).cast("double")
    tier = F.when(F.col("price") > threshold, "top").otherwise("rest")
    null_counts = (F.count_if(F.isnull(name)).alias(name) for name in columns)
    return (
        finite_or_null(sales)
        .groupBy(tier.alias("tier"))
        .agg(
            threshold.alias("threshold_price"),
            F.count("*").alias("sale_count"),
            *null_counts,
        )
        .unpivot(
            ["tier", "threshold_price", "sale_count"],
            None,
            "column_name",
            "missing_count",
        )
        .select("tier", "column_name", "threshold_price", "sale_count", "missing_count")
        .withColumn("missing_rate", F.col("missing_count") / F.col("sale_count"))
    )


def hotspots(sales: DataFrame, bins: int = 10) -> DataFrame:
    """Summarise prices on a square grid over the sales' bounding box and rank cells by median."""
    geocoded_df = sales.filter(is_finite(*COORDINATES))
    min_max_exprs = (F.array(F.min(name), F.max(name)) for name in COORDINATES)
    row_count, *ranges = geocoded_df.agg(F.count("*"), *min_max_exprs).first()
    bin_cols = {
        f"{name}_bin": Edges(
            name, equal_width_edges(*bounds, bins) if row_count else []
        ).bin_number()
        for name, bounds in zip(COORDINATES, ranges)
    }
    binned_df = geocoded_df.withColumns(bin_cols)
    centroids_df = binned_df.groupBy(*bin_cols).agg(
        *(F.avg(c).alias(f"mean_{c}") for c in COORDINATES)
    )
    cells_df = summarise_prices(binned_df, list(bin_cols), row_count).join(
        F.broadcast(centroids_df), list(bin_cols)
    )
    # The grid has a fixed number of cells, so an unpartitioned window is safe.
    rank = F.rank().over(Window.orderBy(F.desc("median_price"))).alias("price_rank")
    return cells_df.select(
        *bin_cols,
        "sale_count",
        "mean_latitude",
        "mean_longitude",
        "mean_price",
        "median_price",
        rank,
    )


def distance_rings(sales: DataFrame, centre: Point = CITY_CENTER) -> DataFrame:
    """Summarise prices per one-kilometre ring, with each median relative to the overall median."""
    geocoded_df = sales.filter(is_finite(*COORDINATES))
    overall_median = F.lit(medians(geocoded_df, ["price"]).get("price")).cast("double")
    binned_df = geocoded_df.withColumn(
        "ring_km", F.floor(distance_km(centre)).cast("int")
    )
    return summarise_prices(binned_df, ["ring_km"]).withColumn(
        "median_ratio", F.try_divide("median_price", overall_median)
    )


def prices_over_time(sales: DataFrame) -> DataFrame:
    """Compute yearly and monthly mean prices, per property type and across all types."""
    year_col = "sale_year"
    month_col = "sale_month"
    type_col = "property_type"
    monthly_df = sales.groupBy(year_col, month_col, type_col).agg(
        F.count("*").alias("sales"), F.sum("price").alias("turnover")
    )
    grouping_sets = [
        [year_col],
        [year_col, type_col],
        [year_col, month_col],
        [year_col, month_col, type_col],
    ]
    rollup_df = monthly_df.groupingSets(
        grouping_sets, year_col, month_col, type_col
    ).agg(
        F.expr(f"if(grouping({month_col}) = 1, 'year', 'month') AS grain"),
        F.expr(f"grouping({type_col}) = 1 AS all_types"),
        F.expr("sum(sales) AS sale_count"),
        F.expr("sum(turnover) / sum(sales) AS mean_price"),
    )
    period_start = F.make_date(
        year_col, F.coalesce(month_col, F.lit(1)), F.lit(1)
    ).alias("period_start")
    return rollup_df.select(
        "grain", period_start, "all_types", type_col, "sale_count", "mean_price"
    )


def area_effect(sales: DataFrame) -> DataFrame:
    """Compute the correlation and slope of price on floor area, per property type and overall."""
    area_col = "floor_area_sqm"
    valid_df = sales.filter(is_finite(area_col))
    count = F.count("*")
    agg_exprs = (
        count.alias("sale_count"),
        F.when(count > 0, F.zeroifnull(correlation(area_col, "price"))).alias(
            "correlation"
        ),
        F.when(varies(area_col), F.regr_slope("price", area_col)).alias(
            "price_per_extra_sqm"
        ),
    )
    by_type_df = (
        valid_df.groupBy("property_type")
        .agg(*agg_exprs)
        .selectExpr("false AS all_types", "*")
    )
    overall_df = valid_df.agg(*agg_exprs).selectExpr("true AS all_types", "*")
    return by_type_df.unionByName(overall_df, allowMissingColumns=True)


def box_plots(sales: DataFrame, by: str = "property_type") -> DataFrame:
    """Compute the exact price quartiles, whiskers and outlier count per group."""
    quartiles_df = materialize(quantiles(sales, "price", [by], QUARTILES), "quartiles")
    fence_offset = f"{double_sql(WHISKER_IQR_MULTIPLIER)} * (q3_price - q1_price)"
    is_inlier = f"price BETWEEN q1_price - {fence_offset} AND q3_price + {fence_offset}"
    return (
        join_group_stats(sales.select(by, "price"), quartiles_df, [by])
        .groupBy(by)
        .agg(
            F.count("*").alias("sale_count"),
            *(F.max(name).alias(name) for name in QUARTILES),
            F.expr(f"min(price) FILTER (WHERE {is_inlier}) AS low_whisker"),
            F.expr(f"max(price) FILTER (WHERE {is_inlier}) AS high_whisker"),
            F.expr(f"count_if(NOT {is_inlier}) AS outlier_count"),
        )
    )


def market_segments(sales: DataFrame) -> DataFrame:
    """Summarise prices per district and type, with ratios to the district and type medians."""
    # Emit each sale once per grouping level so that all three medians share the same passes.
    stacked_df = sales.selectExpr(
        "stack(3, 'both', outcode, property_type, 'outcode', outcode, NULL, "
        "'property_type', NULL, property_type) AS (level, outcode, property_type)",
        "price",
    )
    stats_df = summarise_prices(
        stacked_df, ["level", "outcode", "property_type"], sales.count()
    )
    for ratio_col, group_col in {
        "district_ratio": "outcode",
        "type_ratio": "property_type",
    }.items():
        level_median = F.when(F.col("level") == group_col, F.col("median_price"))
        parent_median = F.max(level_median).over(Window.partitionBy(group_col))
        stats_df = stats_df.withColumn(
            ratio_col, F.try_divide("median_price", parent_median)
        )
    return stats_df.filter("level = 'both'").drop("level")


def approx_price_percentiles(
    sales: DataFrame, percents: Sequence[int], rank_error: float = 1e-4
) -> DataFrame:
    """Estimate price percentiles in a single pass, each within ``rank_error`` of its true rank."""
    probabilities = [percent / 100 for percent in percents]
    edges = F.percentile_approx("price", probabilities, int(1 / rank_error))
    return (
        sales.agg(F.count("*").alias("sale_count"), edges.alias("edges"))
        .select("*", F.posexplode(F.lit(list(percents))).alias("place", "pct"))
        .select("pct", "sale_count", F.get("edges", "place").alias("edge_price"))
    )


def approx_price_quartiles(
    sales: DataFrame, by: Sequence[str], rank_error: float = 2e-3
) -> DataFrame:
    """Compute the exact count, minimum and maximum and approximate quartiles of price per group."""
    probabilities = [float(prob) for prob in QUARTILES.values()]
    stats_df = sales.groupBy(*by).agg(
        F.count("*").alias("sale_count"),
        F.min("price").alias("min_price"),
        F.percentile_approx("price", probabilities, int(1 / rank_error)).alias(
            "quartiles"
        ),
        F.max("price").alias("max_price"),
    )
    quartiles = (
        F.get("quartiles", idx).alias(name) for idx, name in enumerate(QUARTILES)
    )
    return stats_df.select(*by, "sale_count", "min_price", *quartiles, "max_price")
