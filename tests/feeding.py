"""Helper for feeding input to live tables one batch at a time."""

from itertools import count
from pathlib import Path

from dispense_recon.streaming.live_table import LiveTable
from tests.building import write_table
from tests.comparing import to_sorted_rows


class StreamFeeder:
    """Writes one file per feed, then restarts the streaming query to ingest them."""

    def __init__(self, live_table: LiveTable, inbox: Path) -> None:
        self.live = live_table
        self._inbox = inbox
        self._numbers = count()

    def deliver(self, **rows_by_feed: list[dict]) -> None:
        batch_number = next(self._numbers)
        for feed in self.live.feeds:
            write_table(
                self._inbox / feed / f"{batch_number}.parquet",
                feed,
                rows_by_feed.get(feed, []),
            )
        self.live.start(str(self._inbox)).awaitTermination()

    def rows(self, *columns: str) -> list[tuple]:
        return to_sorted_rows(self.live.read(), *columns)
