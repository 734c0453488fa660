"""Sum a fixed-size array over all rows of a DataFrame to compute statistics for model fitting."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accumulate_array(
    df: DataFrame,
    shape: tuple[int, ...],
    add_batch: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Accumulate into a zero-initialised array by calling `add_batch(array, batch)` on every batch.

    Each task builds a partial array and Spark sums them element-wise, so only one array is collected to the driver.
    """

    def accumulate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            add_batch(sums, batch)
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"cell": indices, "amount": sums.flat[indices]})

    partial_sums = df.mapInArrow(accumulate_partition, "cell long, amount double")
    sparse_totals = (
        partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[sparse_totals["cell"].to_numpy()] = sparse_totals["amount"].to_numpy()
    return total
