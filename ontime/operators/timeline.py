"""Fixed-width time bucketing, which turns time range lookups into equi-joins. Times are in minutes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, floor, sequence

from ontime.functions.clocks import MINUTES_PER_DAY

TIME_BUCKET = "block"


def get_time_bucket(minute: Column, width: int = MINUTES_PER_DAY) -> Column:
    """Return the index of the ``width``-minute bucket containing ``minute``."""
    return floor(minute / width)


def explode_time_buckets(
    df: DataFrame, start: Column, end: Column, width: int = MINUTES_PER_DAY
) -> DataFrame:
    """Explode each row into every time bucket from ``start`` to ``end`` inclusive, dropping it if either is null."""
    return df.withColumn(
        TIME_BUCKET,
        explode(sequence(get_time_bucket(start, width), get_time_bucket(end, width))),
    )
