"""Operations logs: step audit, quality results and run summaries (append-only)."""

from __future__ import annotations

import datetime as dt
import threading
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftline.plans.tables import TableStore

AUDIT_TABLE = "ops/pipeline_audit"
QUALITY_TABLE = "ops/data_quality_results"
SUMMARY_TABLE = "ops/pipeline_run_summary"

AUDIT_SCHEMA = T.StructType([
    T.StructField("step_name", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("input_count", T.LongType()),
    T.StructField("output_count", T.LongType()),
    T.StructField("message", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
    T.StructField("duration_seconds", T.LongType()),
])
QUALITY_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("target_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("observed_value", T.StringType()),
    T.StructField("details", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("checked_at", T.TimestampType()),
])
SUMMARY_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("asset_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("notes", T.StringType()),
    T.StructField("generated_at", T.TimestampType()),
])


def ensure_ops_tables(store: TableStore) -> None:
    """Create the three logs with their fixed schemas if absent."""
    store.ensure_log(AUDIT_TABLE, AUDIT_SCHEMA)
    store.ensure_log(QUALITY_TABLE, QUALITY_SCHEMA)
    store.ensure_log(SUMMARY_TABLE, SUMMARY_SCHEMA)


def utc_now() -> dt.datetime:
    """Current UTC time truncated to the second, as a naive UTC datetime."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0, tzinfo=None)


@dataclass
class StepRecord:
    step_name: str
    batch_id: str
    status: str = "SUCCESS"
    input_count: int = 0
    output_count: int = 0
    message: str = ""
    started_at: dt.datetime = field(default_factory=utc_now)
    ended_at: dt.datetime | None = None

    def row(self) -> tuple:
        ended = self.ended_at or self.started_at
        if ended < self.started_at:
            ended = self.started_at
        return (self.step_name, self.batch_id, self.status, int(self.input_count), int(self.output_count),
                self.message, self.started_at, ended, max(int((ended - self.started_at).total_seconds()), 0))


class AuditLog:
    """Collects one record per executed step and appends them to the audit log.

    Records are metadata (one per step and drop), not data rows; they are appended
    in one small write per flush instead of one write per step.
    """

    def __init__(self, store: TableStore):
        self.store = store
        self.pending: list[StepRecord] = []
        self._lock = threading.Lock()

    @contextmanager
    def step(self, step_name: str, batch_id: str):
        rec = StepRecord(step_name, batch_id)
        try:
            yield rec
        except Exception as exc:
            rec.status, rec.message = "FAILED", f"{type(exc).__name__}: {exc}"[:2000]
            rec.ended_at = utc_now()
            self.pending.append(rec)
            self.flush()  # the run may end here
            raise
        rec.ended_at = utc_now()
        self.pending.append(rec)

    def record(self, rec: StepRecord) -> None:
        self.pending.append(rec)

    def flush(self) -> DataFrame | None:
        """Append pending records (FAILED ones included) in one write."""
        with self._lock:
            if not self.pending:
                return None
            records, self.pending = self.pending, []
            df = self.store.spark.createDataFrame([r.row() for r in records], AUDIT_SCHEMA)
            self.store.append(AUDIT_TABLE, df, AUDIT_SCHEMA)
            return df

    def read(self) -> DataFrame:
        return self.store.read_log(AUDIT_TABLE, AUDIT_SCHEMA)


def stamp_time(df: DataFrame, column: str, at: dt.datetime | None = None) -> DataFrame:
    return df.withColumn(column, F.lit(at or utc_now()).cast("timestamp"))

