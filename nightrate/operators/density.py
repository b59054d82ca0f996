"""Gaussian kernel density estimation (KDE) on a grid, using Scott's rule for the bandwidth.

To avoid a cross join of rows and grid points, rows are binned into cells much narrower than the kernel. Each cell is
placed at the mean of its rows and contributes only to grid points within the kernel radius. The result is within a
fraction of a percent of the exact KDE, and after the first aggregation the cost scales with cells rather than rows.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    ceil,
    col,
    collect_list,
    count,
    covar_samp,
    desc,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
)

from nightrate.operators.distribution import Distribution
from nightrate.plans.limits import create_small_dataframe

GRID_POINTS = 200

# Kernel radii and cell sizes are in bandwidths. Curves use a larger radius because extreme outliers
# can make the grid so coarse that all of its points fall in the kernel's tails.
CURVE_KERNEL_RADIUS = 9
CURVE_CELLS_PER_BANDWIDTH = 64
SURFACE_KERNEL_RADIUS = 4.5
SURFACE_CELLS_PER_BANDWIDTH = 5
# Number of cells evaluated against a curve's grid at a time.
CELLS_PER_BATCH = 256

# Points are treated as collinear if their squared correlation is this close to 1, allowing for rounding error.
SINGULAR_TOLERANCE = 1e-12


def density_curve(
    distribution: Distribution,
    position_col: str,
    margin: float = 0,
    n_points: int = GRID_POINTS,
) -> DataFrame:
    """Compute a 1D KDE per group, returning the group keys, `point_no`, `position_col`, `bandwidth` and `density`.

    The grid spans the group's range plus `margin` bandwidths at each end. Groups with fewer than two distinct values
    are omitted. Grid points are generated after the last shuffle, since they can far outnumber a group's values.
    """
    keys = distribution.keys
    counts_df = distribution.counts.gathered.withColumnRenamed("value", "x").dropna(
        subset="x"
    )
    x, weight, n, bandwidth, start, step = map(
        col, ("x", "weight", "n", "bandwidth", "start", "step")
    )
    lo = col("lo") - margin * bandwidth
    hi = col("hi") + margin * bandwidth
    stats_df = distribution.with_aggregates(
        counts_df, n=F.sum(weight), total=F.sum(weight * x), lo=F.min(x), hi=F.max(x)
    )
    sum_of_squares = F.sum(weight * F.pow(x - col("total") / n, 2))
    grid_columns = [*keys, "n", "bandwidth", "start", "step"]
    cells_df = (
        distribution.with_aggregates(
            stats_df.filter(col("lo") < col("hi")), squares=sum_of_squares
        )
        .withColumn("bandwidth", sqrt(try_divide("squares", n - 1)) * F.pow(n, -1 / 5))
        .withColumns({"start": lo, "step": (hi - lo) / (n_points - 1)})
        .groupBy(
            *grid_columns, floor((x - start) / bandwidth * CURVE_CELLS_PER_BANDWIDTH)
        )
        .agg(
            F.sum(weight).alias("weight"),
            (F.sum(weight * x) / F.sum(weight)).alias("x"),
        )
        .groupBy(*grid_columns)
        .agg(
            sort_array(
                collect_list(struct(((x - start) / step).alias("centre"), weight))
            ).alias("cells")
        )
    )
    masses = posexplode(_curve_masses(col("cells"), bandwidth / step, n_points)).alias(
        "point_no", "mass"
    )
    position = start + col("point_no") * step
    density = col("mass") / (n * bandwidth * math.sqrt(math.tau))
    curves_df = cells_df.select(*grid_columns, masses)
    return curves_df.select(
        *keys,
        "point_no",
        position.alias(position_col),
        "bandwidth",
        density.alias("density"),
    )


def _curve_masses(cells: Column, bandwidth: Column, n_points: int) -> Column:
    """Sum the kernels of an array of (`centre`, `weight`) cells at every grid point. Distances are in grid steps."""
    grid = np.arange(n_points)

    @arrow_udf("array<double>")
    def masses_udf(curves: pa.Array, bandwidths: pa.Array) -> pa.Array:
        centres, weights = (field.to_numpy() for field in curves.flatten().flatten())
        sizes = curves.value_lengths().to_numpy()
        totals = np.zeros((len(curves), n_points))
        for total, size, end, bandwidth in zip(
            totals, sizes, np.cumsum(sizes), bandwidths.to_numpy(), strict=True
        ):
            for offset in range(end - size, end, CELLS_PER_BATCH):
                batch = slice(offset, min(offset + CELLS_PER_BATCH, end))
                distances = np.abs(grid - centres[batch, None])
                in_radius = distances < CURVE_KERNEL_RADIUS * bandwidth + 1
                total += weights[batch] @ np.exp(
                    -0.5 * (distances / bandwidth) ** 2,
                    np.zeros_like(distances),
                    where=in_radius,
                )
        return pa.ListArray.from_arrays(
            np.arange(len(curves) + 1, dtype=np.int32) * n_points, totals.ravel()
        )

    return masses_udf(cells, bandwidth)


@dataclass(frozen=True)
class _Axis:
    start: float
    step: float
    bandwidth: float

    @classmethod
    def around(
        cls, lo: float, hi: float, bandwidth: float, margin: float, n_points: int
    ) -> "_Axis":
        return cls(
            lo - margin * bandwidth,
            (hi - lo + 2 * margin * bandwidth) / (n_points - 1),
            bandwidth,
        )

    def position(self, point_no: Column) -> Column:
        return self.start + point_no * self.step

    def in_steps(self, position: Column) -> Column:
        return (position - self.start) / self.step

    @property
    def width(self) -> float:
        """The bandwidth in grid steps."""
        return self.bandwidth / self.step


def density_surface(
    df: DataFrame,
    x: str,
    y: str,
    bandwidth_factor: float = 1,
    margin: float = 3,
    n_points: int = GRID_POINTS,
) -> DataFrame:
    """Compute a 2D KDE on a square grid, returning `gx`, `gy`, coordinate columns named by `x` and `y`, and `density`.

    The kernel's covariance is proportional to the data's. The result is empty if there are fewer than three points or
    the points are collinear. The input is scanned twice.
    """
    spark = df.sparkSession
    points_df = df.select(col(x).alias("x"), col(y).alias("y")).dropna()
    [(n, x_lo, x_hi, y_lo, y_hi, x_std, y_std, covariance)] = points_df.agg(
        count("*"),
        *[agg_func(axis) for axis in "xy" for agg_func in (F.min, F.max)],
        stddev_samp("x"),
        stddev_samp("y"),
        covar_samp("x", "y"),
    ).collect()
    correlation = (
        covariance / (x_std * y_std) if n >= 3 and x_lo < x_hi and y_lo < y_hi else 1
    )
    if 1 - correlation**2 <= SINGULAR_TOLERANCE:
        return create_small_dataframe(
            spark, [], f"gx int, gy int, {x} double, {y} double, density double"
        )

    scale = bandwidth_factor * n ** (-1 / 6)
    x_axis = _Axis.around(x_lo, x_hi, scale * x_std, margin, n_points)
    y_axis = _Axis.around(y_lo, y_hi, scale * y_std, margin, n_points)
    scaled_df = points_df.select(
        x_axis.in_steps(col("x")).alias("u"), y_axis.in_steps(col("y")).alias("v")
    )
    kernels_df = _surface_kernels(
        scaled_df, x_axis.width, y_axis.width, correlation, n_points
    )
    zero_grid_df = spark.range(n_points, numPartitions=1).select(
        col("id").cast("int").alias("gx"),
        _explode_grid_points(n_points).alias("gy"),
        lit(0.0).alias("mass"),
    )
    normalizer = (
        n
        * math.tau
        * x_axis.bandwidth
        * y_axis.bandwidth
        * math.sqrt(1 - correlation**2)
    )
    return (
        kernels_df.union(zero_grid_df)
        .groupBy("gx", "gy")
        .agg((F.sum("mass") / normalizer).alias("density"))
        .select(
            "gx",
            "gy",
            x_axis.position(col("gx")).alias(x),
            y_axis.position(col("gy")).alias(y),
            "density",
        )
    )


def mass_thresholds(surface_df: DataFrame, n_levels: int, min_mass: float) -> DataFrame:
    """Return density thresholds whose contours exclude evenly spaced fractions of the mass, from `min_mass` to 1.

    The unpartitioned window sorts only the fixed-size grid.
    """
    density_window = Window.orderBy(desc("density"))
    mass_before = F.sum("density").over(
        density_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    total_mass = F.sum("density").over(
        density_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    mass_outside = min_mass + (1 - min_mass) * (col("level_no") - 1) / (n_levels - 1)
    is_inside = col("mass_before").isNull() | (
        col("mass_before") < (1 - mass_outside) * col("mass")
    )
    return (
        surface_df.select(
            "density", mass_before.alias("mass_before"), total_mass.alias("mass")
        )
        .withColumn("level_no", explode(sequence(lit(1), lit(n_levels))))
        .filter(is_inside)
        .groupBy("level_no")
        .agg(F.min("density").alias("threshold"))
        .select("level_no", mass_outside.alias("mass_outside"), "threshold")
    )


def _surface_kernels(
    scaled_df: DataFrame,
    u_bandwidth: float,
    v_bandwidth: float,
    correlation: float,
    n_points: int,
) -> DataFrame:
    """Return the kernel contributions (`gx`, `gy`, `mass`) of points (`u`, `v`). Distances are in grid steps.

    A correlated kernel factors into a marginal Gaussian in u and a conditional Gaussian in v whose mean depends on u.
    """
    u, v = col("u"), col("v")
    slope = correlation * v_bandwidth / u_bandwidth
    v_bandwidth *= math.sqrt(1 - correlation**2)
    cell_keys = {
        "cell_u": floor(u / u_bandwidth * SURFACE_CELLS_PER_BANDWIDTH),
        "cell_v": floor((v - slope * u) / v_bandwidth * SURFACE_CELLS_PER_BANDWIDTH),
    }
    cells_df = (
        scaled_df.withColumns(cell_keys)
        .groupBy(*cell_keys)
        .agg(count("*").alias("weight"), avg("u").alias("u"), avg("v").alias("v"))
        # Cells are small but expensive to process, and AQE would otherwise coalesce them into a single task.
        .repartition(scaled_df.sparkSession.sparkContext.defaultParallelism, "u", "v")
    )
    du = col("gx") - u
    return (
        cells_df.withColumn(
            "gx",
            _explode_nearby_points(u, SURFACE_KERNEL_RADIUS * u_bandwidth, n_points),
        )
        .select(
            "gx",
            (v + slope * du).alias("v"),
            (col("weight") * _gaussian_kernel(du / u_bandwidth)).alias("weight"),
        )
        .withColumn(
            "gy",
            _explode_nearby_points(v, SURFACE_KERNEL_RADIUS * v_bandwidth, n_points),
        )
        .select(
            "gx",
            "gy",
            (col("weight") * _gaussian_kernel((col("gy") - v) / v_bandwidth)).alias(
                "mass"
            ),
        )
    )


def _explode_nearby_points(
    centre: Column, radius: Column | float, n_points: int
) -> Column:
    """Explode to one row per grid point within `radius` steps of `centre`, always including the two adjacent points."""

    def clamp_to_grid(point_no: Column) -> Column:
        return least(greatest(point_no, lit(0)), lit(n_points - 1)).cast("int")

    return explode(
        sequence(
            clamp_to_grid(floor(centre - radius)), clamp_to_grid(ceil(centre + radius))
        )
    )


def _explode_grid_points(n_points: int) -> Column:
    return explode(sequence(lit(0), lit(n_points - 1)))


def _gaussian_kernel(distance: Column) -> Column:
    return exp(-0.5 * distance * distance)
