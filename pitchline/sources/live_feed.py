"""A data source that polls the live-scores API, one request per input partition.

    spark.dataSource.register(LiveScoresSource)
    polls = (spark.read.format("live_scores")
             .option("urls", json.dumps([url1, url2, ...]))
             .option("timeout", "10")
             .option("first_poll_id", "1000")
             .load())

Each request runs in its own task, so many endpoints or pages are fetched in parallel, and the
rows have the landed-response shape (poll_id, fetched_at, status, body, error) that the feed
operators read. A timeout or transport failure gives a null status and the error text; an HTTP
error keeps its status and body. ``file:`` URLs read responses landed on shared storage as
successful fetches.

Read as a stream, the source polls all URLs once in every ``interval`` seconds. The stream's offset
is the number of the interval since 1970, and poll ids follow from it, so they grow over restarts.
Intervals that pass while the stream is down or busy are not made up for: the API only knows the
present. For the same reason a repeated batch gets new answers, and jobs store a batch's answers
before they use them.
"""

from __future__ import annotations

import datetime as dt
import json
import socket
import time
import urllib.error
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

SCHEMA = "poll_id bigint, fetched_at timestamp, status int, body string, error string"


def fetch(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """(status, body, error) of one GET request."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            body = resp.read().decode("utf-8", errors="replace")
            status = getattr(resp, "status", None)
            if status is None and url.startswith("file:"):
                status = 200
            return status, body, None
    except urllib.error.HTTPError as e:
        body = e.read().decode("utf-8", errors="replace") if e.fp is not None else None
        return e.code, body, f"HTTP {e.code}"
    except (urllib.error.URLError, socket.timeout, TimeoutError, OSError) as e:
        return None, None, str(getattr(e, "reason", e))


class LiveScoresReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.urls = json.loads(options.get("urls", "[]"))
        self.timeout = float(options.get("timeout", "10"))
        self.first_poll_id = int(options.get("first_poll_id", "0"))

    def partitions(self):
        return [InputPartition((self.first_poll_id + i, url)) for i, url in enumerate(self.urls)]

    def read(self, partition):
        poll_id, url = partition.value
        fetched_at = dt.datetime.now(dt.timezone.utc)
        status, body, error = fetch(url, self.timeout)
        yield (poll_id, fetched_at, status, body, error)


class LiveScoresStreamReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.batch = LiveScoresReader(options)
        self.interval = float(options.get("interval", "10"))

    def _now(self) -> int:
        return int(time.time() // self.interval)

    def initialOffset(self) -> dict:
        return {"interval": self._now() - 1}

    def latestOffset(self) -> dict:
        return {"interval": self._now()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        first = end["interval"] * len(self.batch.urls)
        return [InputPartition((first + i, url)) for i, url in enumerate(self.batch.urls)] if end != start else []

    def read(self, partition):
        return self.batch.read(partition)


class LiveScoresSource(DataSource):
    """Source ``live_scores``: one landed-response row per polled URL."""

    @classmethod
    def name(cls) -> str:
        return "live_scores"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return LiveScoresReader(self.options)

    def streamReader(self, schema) -> DataSourceStreamReader:
        return LiveScoresStreamReader(self.options)
