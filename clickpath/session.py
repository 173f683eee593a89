"""SparkSession construction with the settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall clock (dates are compared as text, but
# hit timestamps are bucketed by UTC day), adaptive execution for skewed keys
# such as the monitoring visitor, Arrow for the pandas-backed operators, and
# checkpoints that are deleted once nothing refers to them.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "clickpath",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a SparkSession with the package defaults.

    ``conf`` entries override the defaults; cluster launchers normally pass
    ``spark.checkpoint.dir`` and ``spark.sql.warehouse.dir`` here or in
    ``spark-defaults.conf``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
