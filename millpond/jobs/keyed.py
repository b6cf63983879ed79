"""Keyed streaming job with five per-key retention stages followed by a no-op sink."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millpond.operators.keyed_buffers import drop_null_keys
from millpond.plans.settings import JobSettings
from millpond.session import run_concurrently
from millpond.storage.batch_table import BatchTable
from millpond.storage.topics import discard
from millpond.streaming.flow import create_foreach_batch_flow
from millpond.streaming.keyed_buffers import KeyedBuffers
from millpond.streaming.throttle import let_in


class KeyedJob:
    """Provides a `flow` that buffers the latest events per key from `events_df` and quarantines rows with null keys.

    The job has a single region. It uses only rps, statesize and stateratio from `settings`, and all three may change
    between restarts. On the first start, the buffers are initialized from `saved_buffers`, a saved_key_state table.
    """

    def __init__(
        self,
        events_df: DataFrame,
        work_dir: str,
        settings: JobSettings = JobSettings(),
        *,
        saved_buffers: DataFrame | None = None,
    ) -> None:
        self._buffers = KeyedBuffers(
            events_df.sparkSession,
            f"{work_dir}/buffers",
            settings.stages,
            saved_buffers,
        )
        self._quarantine = BatchTable(
            events_df.sparkSession, f"{work_dir}/quarantine", events_df.schema
        )
        self.flow = create_foreach_batch_flow(
            let_in(events_df, settings.rps).select(*events_df.columns),
            work_dir,
            self._process,
        )

    def buffers(self) -> DataFrame:
        """Return the saved state as one (stage, event_key, event_id, payload, origin, age) row per entry."""
        return self._buffers.entries()

    def quarantined(self) -> DataFrame:
        return self._quarantine.read()

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._quarantine.append(
                batch_df.filter(F.col("event_key").isNull()), batch_id
            ),
            lambda: self._buffers.take(batch_df, batch_id),
            lambda: discard(drop_null_keys(batch_df)),
        )
