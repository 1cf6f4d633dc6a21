"""As-of join: match each probe row to the latest reading at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from poolscope.operators.series import Series, last_non_null


def latest_reading(
    probes: DataFrame, readings: DataFrame, key: str, time: str, tiebreak: Sequence[str]
) -> DataFrame:
    """Add a ``reading`` struct to each probe: the latest row of ``readings`` with the same key, at or before its time.

    Both inputs must have the ``key`` and ``time`` columns. Within each input, rows with the same key and time must
    either differ in the ``tiebreak`` columns present in that input or be duplicates, which are deduplicated.

    The inputs are unioned into one series and the readings are forward-filled. This avoids a range join, which
    would match every probe with every earlier reading for its key.
    """
    reading_struct = struct(*(name for name in readings.columns if name != key)).alias(
        "_reading"
    )
    sort_cols = [key, time, *(name for name in tiebreak if name in readings.columns)]
    combined = readings.select(
        *sort_cols, reading_struct, lit(False).alias("_is_probe")
    ).unionByName(probes.withColumn("_is_probe", lit(True)), allowMissingColumns=True)
    series = Series.of(combined, [key], [time, "_is_probe", *tiebreak], has_copies=True)
    matched = series.distinct(reading=last_non_null("_reading")).where("_is_probe")
    return matched.rows().select(*probes.columns, "reading")
