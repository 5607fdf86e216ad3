"""Per-station model fitting with NumPy, for stations known to fit in a single shard."""

from collections.abc import Callable, Iterator
from itertools import batched, chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadtally.operators.features import CONDITION_FEATURES
from roadtally.operators.skew import repartition_by_shard

# Arrays keyed by column name. Numeric nulls are represented as NaN.
Columns = dict[str, np.ndarray]

_MODELS_PER_BATCH = 500


def to_numpy_columns(table: pa.Table | pa.RecordBatch) -> Columns:
    return {
        name: table[name].to_numpy(zero_copy_only=False) for name in table.column_names
    }


def weather_indicators(bitmasks: np.ndarray) -> np.ndarray:
    """Unpack the bitmasks produced by ``pack_indicators`` into one array per weather indicator."""
    return bitmasks >> np.arange(len(CONDITION_FEATURES))[:, None] & 1


def fit_small_stations(
    df: DataFrame, fit_fn: Callable[[Columns], list[dict]], schema: StructType
) -> DataFrame:
    """Apply ``fit_fn`` to each single-shard station and return the model rows. The caller handles larger stations.

    Most stations have a few hundred rows, so a grouped map would spend more time opening an Arrow stream per
    station than fitting it. Instead, sorted rows are streamed in full batches and split at station boundaries.
    """
    arrow_schema = to_arrow_schema(schema)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for models in batched(
            chain.from_iterable(map(fit_fn, _iter_stations(batches))), _MODELS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(models, arrow_schema)

    return repartition_by_shard(df.where("shards = 1")).mapInArrow(
        fit_partition, schema
    )


def _iter_stations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for _, group in groupby(
        chain.from_iterable(map(_split_batch_by_station, batches)),
        key=lambda chunk: chunk["station_id"][0],
    ):
        chunks = list(group)
        yield {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in chunks[0]
        }


def _split_batch_by_station(batch: pa.RecordBatch) -> Iterator[Columns]:
    columns = to_numpy_columns(batch)
    station_ids = columns["station_id"]
    for start, end in pairwise(
        [0, *np.flatnonzero(station_ids[1:] != station_ids[:-1]) + 1, len(station_ids)]
    ):
        yield {name: values[start:end] for name, values in columns.items()}
