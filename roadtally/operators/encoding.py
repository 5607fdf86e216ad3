"""Imputation, scaling and categorical encoding fitted on training data only, plus feature drift metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadtally.operators import skew
from roadtally.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from roadtally.operators.splitting import TEST, TRAIN, in_partition
from roadtally.schemas import HOUR_KEY

DRIFT_COLUMNS = ("temp_celsius", "rain_1h", "snow_1h", "clouds_all", "traffic_volume")

# Standardised values this close to zero are rounding noise.
_NOISE_TOLERANCE = 1e-9


def _variance(value: Column) -> Column:
    """Return an aggregate expression for the population variance, exactly 0 if all values are equal."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_pop(value))


def fit_scaling(rows: DataFrame) -> DataFrame:
    """Fit the imputation median and the post-imputation mean and standard deviation per station and numeric feature.

    The post-imputation moments are derived from those of the non-null values, so no imputed copy is needed.
    A feature that is null throughout training gets null for all three statistics.
    """
    train = rows.filter(in_partition(TRAIN))
    medians = skew.compute_station_medians(train, NUMERIC_FEATURES).select(
        "station_id", F.posexplode("fill_values").alias("input_index", "fill_value")
    )
    moments = (
        train.select(
            *skew.STATION_GROUP_KEY,
            F.posexplode(F.array(*NUMERIC_FEATURES)).alias("input_index", "value"),
        )
        .groupBy(*skew.STATION_GROUP_KEY, "input_index")
        .agg(
            (F.count("*") - F.count("value")).alias("missing_rows"),
            (F.count("value") / F.count("*")).alias("known_share"),
            F.avg("value").alias("known_mean"),
            _variance(F.col("value")).alias("known_variance"),
        )
    )
    non_null_ratio = F.col("known_share")
    variance = F.col("known_variance")
    fill_value = F.col("fill_value")
    mean_offset = F.col("known_mean") - fill_value
    stddev = F.sqrt(
        non_null_ratio * (variance + (1 - non_null_ratio) * mean_offset * mean_offset)
    )
    return moments.join(medians, ["station_id", "input_index"]).select(
        *skew.STATION_GROUP_KEY,
        "input_index",
        F.lit(list(NUMERIC_FEATURES))[F.col("input_index")].alias("feature"),
        "missing_rows",
        fill_value,
        F.when(variance == 0, fill_value)
        .otherwise(fill_value + non_null_ratio * mean_offset)
        .alias("mean_value"),
        F.when(variance == 0, 1.0).otherwise(stddev).alias("scale_value"),
    )


def fit_levels(rows: DataFrame) -> DataFrame:
    """Return all categorical levels per station, assigning an ``indicator_index`` to those seen in training."""
    categories = F.array(*(F.col(name).cast("string") for name in CATEGORICAL_FEATURES))
    seen_in_train = F.col("train_rows") > 0
    level_window = Window.partitionBy("station_id").orderBy("input_index", "category")
    return (
        rows.select(
            *skew.STATION_GROUP_KEY,
            "partition_name",
            F.posexplode(categories).alias("input_index", "category"),
        )
        .groupBy(*skew.STATION_GROUP_KEY, "input_index", "category")
        .agg(
            F.count_if(in_partition(TRAIN)).alias("train_rows"),
            F.count_if(~in_partition(TRAIN)).alias("later_rows"),
        )
        .select(
            *skew.STATION_GROUP_KEY,
            F.lit(list(CATEGORICAL_FEATURES))[F.col("input_index")].alias("feature"),
            "category",
            "train_rows",
            "later_rows",
            F.when(seen_in_train, F.count_if(seen_in_train).over(level_window) - 1)
            .cast("int")
            .alias("indicator_index"),
        )
    )


def encode(rows: DataFrame, scaling: DataFrame, levels: DataFrame) -> DataFrame:
    """Encode each hour as imputed, standardised numeric features plus the indexes of its active one-hot indicators."""
    scaling_params = F.sort_array(
        F.collect_list(
            F.struct("input_index", "fill_value", "mean_value", "scale_value")
        )
    )
    index_maps = (
        F.map_from_entries(
            F.collect_list(
                F.when(
                    F.col("feature") == name, F.struct("category", "indicator_index")
                )
            )
        ).alias(f"{name}_index")
        for name in CATEGORICAL_FEATURES
    )
    encoding_lookup = (
        scaling.groupBy(*skew.STATION_GROUP_KEY)
        .agg(
            *(
                scaling_params[f"{param}_value"].alias(param)
                for param in ("fill", "mean", "scale")
            )
        )
        .join(
            levels.filter("indicator_index IS NOT NULL")
            .groupBy("station_id")
            .agg(*index_maps),
            "station_id",
        )
    )
    numeric_sql = f"array({', '.join(NUMERIC_FEATURES)})"
    standardised_sql = f"transform({numeric_sql}, (x, i) -> (coalesce(x, fill[i]) - mean[i]) / scale[i])"
    active_indexes = (
        F.expr(f"coalesce({name}_index[string({name})], -1)")
        for name in CATEGORICAL_FEATURES
    )
    return skew.join_station_lookup(rows, encoding_lookup).select(
        *HOUR_KEY,
        "partition_name",
        F.expr(
            f"transform({standardised_sql}, z -> if(abs(z) > {_NOISE_TOLERANCE}, z, 0))"
        ).alias("numeric_inputs"),
        F.array_remove(F.array(*active_indexes), -1).alias("active_indicators"),
        "traffic_volume",
    )


def compute_feature_drift(split_hours: DataFrame) -> DataFrame:
    """Compute the shift from training mean to test mean, in training standard deviations, per station and column."""
    train_value, test_value = (
        F.when(in_partition(name), F.col("value")) for name in (TRAIN, TEST)
    )
    train_stddev = F.sqrt(_variance(train_value))
    return (
        split_hours.filter(in_partition(TRAIN, TEST))
        .unpivot(
            ["station_id", "partition_name"],
            list(DRIFT_COLUMNS),
            "column_name",
            "value",
        )
        .groupBy("station_id", "column_name")
        .agg(
            F.count(train_value).alias("train_values"),
            F.count(test_value).alias("test_values"),
            F.avg(train_value).alias("train_mean"),
            F.avg(test_value).alias("test_mean"),
            train_stddev.alias("train_std"),
            F.try_divide(F.avg(test_value) - F.avg(train_value), train_stddev).alias(
                "standardised_shift"
            ),
        )
    )
