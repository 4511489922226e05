"""The default clock of batch jobs.

Jobs that compare with "now" take an explicit ``as_of``. When none is given
they run as of the newest record stored in the frame log: the latest moment
the warehouse has heard about. Reruns over the same tables then give the
same answer, which a wall clock would not.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sightline.functions.timefns import to_micros
from sightline.sources.tables import read_table

LOG_CLOCK_SQL = "(SELECT max(record_ts) FROM frame_messages)"


def log_clock(spark: SparkSession, root: str) -> int:
    """Microseconds of the newest ``record_ts`` in ``frame_messages``."""
    row = read_table(spark, root, "frame_messages").agg(F.unix_micros(F.max("record_ts"))).first()
    if row[0] is None:
        raise ValueError("the frame log is empty; pass as_of explicitly")
    return int(row[0])


def resolve_clock(spark: SparkSession, root: str, as_of) -> int:
    """The given clock in microseconds, or the log's clock when none is given."""
    return log_clock(spark, root) if as_of is None else to_micros(as_of)
