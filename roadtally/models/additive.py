"""Common representation of fitted additive models: a table with one row of weights per station and model.

An estimate is the intercept, plus a weighted sum of the numeric features, plus one weight per categorical
feature. Scoring is therefore a join and one generated expression, regardless of the number of stations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roadtally.operators.features import (
    CATEGORICAL_FEATURES,
    CATEGORY_TYPES,
    NUMERIC_FEATURES,
    READING_FEATURES,
)

# Preprocessing parameters for the numeric features. Weights apply to unscaled features, so scoring needs only
# the readings' imputation values; means and scales are stored so that standardised weights can be compared.
PREPROCESSING_COLUMNS = ("fill_values", "mean_values", "scale_values")

# All columns except the intercept are optional in a model table. Arrays follow the order of NUMERIC_FEATURES.
WEIGHT_TYPES = {
    "intercept": "double",
    "numeric_weights": "array<double>",
    **{
        f"{name}_weights": f"map<{dtype},double>"
        for name, dtype in CATEGORY_TYPES.items()
    },
    **dict.fromkeys(PREPROCESSING_COLUMNS, "array<double>"),
    "shared_model": "string",
}

_TERMS_TYPE = "array<struct<feature: string, category: string, weight: double>>"

# SQL expressions for the numeric features of a row joined to its model, with missing readings imputed.
FILLED_INPUTS = tuple(
    f"coalesce({name}, get(fill_values, {i}))" if name in READING_FEATURES else name
    for i, name in enumerate(NUMERIC_FEATURES)
)


def with_missing_weight_columns(models: DataFrame) -> DataFrame:
    """Add any weight columns missing from a model table as typed nulls."""
    missing = {
        name: dtype
        for name, dtype in WEIGHT_TYPES.items()
        if name not in models.columns
    }
    return models.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in missing.items()}
    )


def model_schema(train: DataFrame, model_key_ddl: str) -> StructType:
    """Return the schema of a model table fitted on ``train``.

    ``model_key_ddl`` declares the columns that identify a model within a station.
    """
    weights_ddl = ", ".join(f"{name} {dtype}" for name, dtype in WEIGHT_TYPES.items())
    return StructType.fromDDL(
        f"station_id {dict(train.dtypes)['station_id']}, shards bigint, {model_key_ddl}, {weights_ddl}"
    )


def weight_map(category: str, weight: str) -> Column:
    """Aggregate rows into a map from each non-null ``category`` value to its ``weight``."""
    return F.expr(
        f"map_from_entries(collect_list(struct({category}, {weight})) FILTER (WHERE {category} IS NOT NULL))"
    )


def with_estimate(joined: DataFrame) -> DataFrame:
    """Add the unclipped ``estimate`` to rows joined to their model. Null and non-finite terms are treated as 0."""
    products = {}
    if "numeric_weights" in joined.columns:
        products = {
            f"product_{i}": f"get(numeric_weights, {i}) * {value}"
            for i, value in enumerate(FILLED_INPUTS)
        }
    categorical_features = (
        name for name in CATEGORICAL_FEATURES if f"{name}_weights" in joined.columns
    )
    terms = [*map(_finite_or_zero, ["intercept", *products])]
    terms += [f"coalesce({name}_weights[{name}], 0)" for name in categorical_features]
    # Project the products as separate columns so codegen emits each once and the code stays small enough to compile.
    with_products = joined.selectExpr(
        "*", *(f"{product} AS {name}" for name, product in products.items())
    )
    return with_products.withColumn("estimate", F.expr(" + ".join(terms))).drop(
        *products
    )


def _finite_or_zero(value: str) -> str:
    return f"if(abs({value}) < double('inf'), {value}, 0)"


def to_terms() -> Column:
    """Convert the weight columns to the model store's ``model`` struct: an intercept and an array of terms."""
    term_arrays = [
        f"zip_with(array{NUMERIC_FEATURES}, numeric_weights, (name, weight) -> struct(name, NULL, weight))"
    ]
    for name in CATEGORICAL_FEATURES:
        term_arrays.append(
            f"transform(map_entries({name}_weights), e -> struct('{name}', e.key, e.value))"
        )
    typed_arrays = ", ".join(f"cast({terms} AS {_TERMS_TYPE})" for terms in term_arrays)
    return F.expr(
        f"struct(intercept, flatten(array_compact(array({typed_arrays}))) AS terms)"
    )


def from_terms(stored_models: DataFrame) -> DataFrame:
    """Expand the ``model`` struct into weight columns, once per model instead of once per scored row.

    Duplicate terms are summed. Terms that cannot match any row or have a non-finite weight are dropped.
    """
    terms = {"numeric_terms": _filter_terms("t.category IS NULL")}
    by_feature = _summed_weights("numeric_terms", "feature", f"array{NUMERIC_FEATURES}")
    weights = {
        "intercept": "model.intercept",
        "numeric_weights": f"if(size(numeric_terms) > 0, {by_feature}, NULL)",
    }
    for name, dtype in CATEGORY_TYPES.items():
        is_valid_category = f"string(try_cast(t.category AS {dtype})) = t.category"
        terms[f"{name}_terms"] = _filter_terms(
            f"t.feature = '{name}' AND {is_valid_category}"
        )
        weights[f"{name}_weights"] = _category_map(f"{name}_terms", dtype)
    models = stored_models.withColumns(terms).withColumns(
        {name: F.expr(expr) for name, expr in weights.items()}
    )
    return with_missing_weight_columns(models.drop("model", *terms))


def _filter_terms(condition: str) -> Column:
    return F.expr(
        f"filter(model.terms, t -> {condition} AND abs(t.weight) < double('inf'))"
    )


def _summed_weights(terms: str, field: str, keys: str) -> str:
    """Build SQL that sums, for each of ``keys``, the weights of the terms whose ``field`` equals that key."""
    return f"transform({keys}, k -> aggregate({terms}, 0D, (total, t) -> total + if(t.{field} = k, t.weight, 0)))"


def _category_map(terms: str, key_type: str) -> str:
    """Build SQL for a category-to-weight map. Summing is quadratic, so it runs only if a category is duplicated."""
    keys = f"array_distinct({terms}.category)"
    weights = f"if(size({keys}) = size({terms}), {terms}.weight, {_summed_weights(terms, 'category', keys)})"
    return f"map_from_arrays(cast({keys} AS array<{key_type}>), {weights})"
