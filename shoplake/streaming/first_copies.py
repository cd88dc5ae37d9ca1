"""The earliest copy of every request in a stream that may send a request again."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql.streaming.stateful_processor import StatefulProcessor

FIRST_COPY = "request_id string, user_id bigint, ts timestamp_ntz, body string, moved_from timestamp_ntz"


class FirstCopies(StatefulProcessor):
    """Remembers when each request was first sent, and nothing else of it."""

    def init(self, handle) -> None:
        self.earliest = handle.getValueState("earliest", "ts timestamp_ntz")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        first = min(rows, key=lambda r: r.ts)
        known = self.earliest.get()[0] if self.earliest.exists() else None
        if known is None or first.ts < known:
            self.earliest.update((first.ts,))
            yield Row(request_id=key[0], user_id=first.user_id, ts=first.ts, body=first.body, moved_from=known)

    def close(self) -> None:
        pass


def first_copies(requests: DataFrame) -> DataFrame:
    """Each request when it first arrives, and again whenever an earlier copy arrives late.

    ``moved_from`` is then the time it was known by before. Other copies are dropped.
    """
    return requests.groupBy("request_id").transformWithState(FirstCopies(), FIRST_COPY, "update", "none")
