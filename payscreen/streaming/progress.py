"""Progress reports of a streaming query, complete however long it runs."""

from __future__ import annotations

import queue

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener


class TriggerLog(StreamingQueryListener):
    """Keeps one small row per trigger of every query that starts after it.

    A row holds batch_id, input_rows, dropped_rows (behind the watermark) and
    the watermark's text.
    """

    SCHEMA = "batch_id bigint, input_rows bigint, dropped_rows bigint, watermark string"

    def __init__(self) -> None:
        self._rows: dict[str, list[tuple]] = {}
        self._ended: queue.Queue[str] = queue.Queue()

    def onQueryStarted(self, event) -> None:
        self._rows[str(event.runId)] = []

    def onQueryProgress(self, event) -> None:
        p = event.progress
        dropped = sum(op.numRowsDroppedByWatermark for op in p.stateOperators)
        self._rows.setdefault(str(p.runId), []).append((p.batchId, p.numInputRows, dropped, p.eventTime.get("watermark")))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended.put(str(event.runId))

    def rows(self, query: StreamingQuery) -> list[tuple]:
        """All rows of ``query``, which has stopped; its last reports may still be on their way."""
        while self._ended.get(timeout=60) != str(query.runId):
            pass
        return self._rows[str(query.runId)]
