"""The checks that cleaned hours pass before a job works on them."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadtally.errors import InvalidInputError, require_columns
from roadtally.functions.readings import is_valid_volume
from roadtally.operators.features import FEATURE_SOURCES, with_indicators
from roadtally.operators.splitting import compact_model_rows
from roadtally.schemas import HOUR_KEY
from roadtally.settings import tuned
from roadtally.sources.tables import cached, run_concurrently


def validate_hours(
    hours: DataFrame, columns: tuple[str, ...], purpose: str, unique: bool = True
) -> None:
    """Refuse input that is empty, lacks ``columns``, or has null or (if ``unique``) repeated keys.

    If ``traffic_volume`` is among the columns, it must be finite and at least 0.
    """
    _validate_rows(_select_required_columns(hours, columns, purpose), purpose, unique)


@contextmanager
def checked(
    hours: DataFrame,
    columns: tuple[str, ...],
    purpose: str,
    prepare: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Cache what ``prepare`` makes of the key and ``columns``. The block is entered once ``check_hours`` would pass."""
    hours = _select_required_columns(hours, columns, purpose)
    with tuned(hours.sparkSession), cached(prepare(hours)) as rows:
        run_concurrently(
            hours.sparkSession,
            lambda: _validate_rows(hours, purpose, unique=True),
            rows.count,
        )
        yield rows


@contextmanager
def checked_model_rows(hours: DataFrame) -> Iterator[DataFrame]:
    """Checked hours, cached with their partitions and model inputs."""
    with checked(
        hours, (*FEATURE_SOURCES, "traffic_volume"), "Training", compact_model_rows
    ) as rows:
        yield with_indicators(rows)


def _select_required_columns(
    hours: DataFrame, columns: tuple[str, ...], purpose: str
) -> DataFrame:
    needed = dict.fromkeys((*HOUR_KEY, *columns))
    require_columns(hours, needed, purpose)
    if dict(hours.dtypes)["date_time"] != "timestamp_ntz":
        raise InvalidInputError(
            f"{purpose} needs date_time as a local clock time (timestamp_ntz)"
        )
    return hours.select(*needed)


def _validate_rows(hours: DataFrame, purpose: str, unique: bool) -> None:
    """One job counts all kinds of fault."""
    faults = {
        "no station": F.isnull("station_id"),
        "an invalid timestamp": F.isnull("date_time"),
    }
    if "traffic_volume" in hours.columns:
        faults["a volume that is missing, negative or not finite"] = ~is_valid_volume()
    counts = [
        F.count("*").alias("rows"),
        *(F.count_if(found).alias(fault) for fault, found in faults.items()),
    ]
    if unique:
        repeats = F.expr("sum(rows - 1) AS `a repeated timestamp`")
        totals = (
            hours.groupBy(*HOUR_KEY)
            .agg(*counts)
            .agg(*(F.sum(n).alias(n) for n in ("rows", *faults)), repeats)
        )
    else:
        totals = hours.agg(*counts)

    found = totals.first().asDict()
    if not found.pop("rows"):
        raise InvalidInputError(f"{purpose} got no rows")
    problems = [f"{count} with {fault}" for fault, count in found.items() if count]
    if problems:
        raise InvalidInputError(f"{purpose} refuses these rows: {'; '.join(problems)}")
