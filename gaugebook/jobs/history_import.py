"""Bootstrap a window history from Parquet files written by single-node tools."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import expr, timestamp_micros, to_date

from gaugebook.cluster.files import AnyPath
from gaugebook.schemas import KEY_COLUMNS, WINDOW_HISTORY, with_missing_columns
from gaugebook.sources.history import (
    SHORT_NAMES,
    WindowHistory,
    nanos_compatible_session,
)


def import_windows(
    spark: SparkSession, source_path: AnyPath, history_path: AnyPath
) -> WindowHistory:
    """Import the windows in a folder into the history, overwriting the dates they cover.

    The key, date and average columns are required; all others are optional. Nanosecond timestamps,
    as written by pandas, are supported.
    """
    import_session = nanos_compatible_session(spark)
    windows = import_session.read.parquet(
        str(source_path), mergeSchema=True
    ).withColumnsRenamed(SHORT_NAMES)
    for col_name in ("win_start", "win_end"):
        if (col_name, "bigint") in windows.dtypes:
            windows = windows.withColumn(
                col_name, timestamp_micros(expr(f"{col_name} div 1000"))
            )
    if missing_cols := {*KEY_COLUMNS, "win_date", "avg_value"} - set(windows.columns):
        raise ValueError(
            f"the windows in {source_path} lack the columns {sorted(missing_cols)}"
        )
    dated_windows = with_missing_columns(
        windows.dropna(subset=["win_date"]), WINDOW_HISTORY
    )
    WindowHistory(import_session, history_path).replace_dates(
        dated_windows.withColumn("win_date", to_date("win_date"))
    )
    return WindowHistory(spark, history_path)
