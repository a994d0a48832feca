"""Session settings for jobs that work through whole texts in several steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Settings of jobs whose every step ends in a written table, a checkpoint or a small result,
#: so that nothing reads its shuffle files again. Whole texts need small batches.
STEP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20),
}


@contextmanager
def step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STEP_CONF`` for a while, then give the session its own settings back."""
    before = {key: spark.conf.get(key) for key in STEP_CONF}
    for key, value in STEP_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
