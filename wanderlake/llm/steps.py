"""Materialize intermediate results of long jobs to survive executor loss and free disk early."""

from pyspark.sql import DataFrame

from wanderlake.session import session_settings
from wanderlake.sources.scratch import materialize

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def save(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage and clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, label)
