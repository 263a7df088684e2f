"""The request API as a Spark data source, and the time window the API is asked for.

``read_api`` fetches every record created in ``[since, until)``: one input partition
per day, each paging through the source in key order on an executor until a short
page says it is exhausted. An HTTP error raises and fails the job. The fetch function
is pluggable (``module:function``) so the reader can be pointed at any source.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from requestflow.functions.parsing import parse_timestamp, wall_clock
from requestflow.schema import API_FIELDS

DEFAULT_PAGE_SIZE = 1000


def http_fetch(url: str, since: str, until: str, limit: int, offset: int) -> list[dict]:
    """One page of records with ``created_date`` in ``[since, until)`` from an endpoint taking
    ``$where``, ``$order``, ``$limit`` and ``$offset`` query parameters and answering with a JSON array."""
    query = urllib.parse.urlencode(
        {
            "$where": f"created_date >= '{since}' AND created_date < '{until}'",
            "$order": "unique_key",
            "$limit": str(limit),
            "$offset": str(offset),
        }
    )
    with urllib.request.urlopen(f"{url}?{query}", timeout=60) as response:
        return json.loads(response.read().decode("utf-8"))


def _resolve(path: str):
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


def _as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False)


class DayRange(InputPartition):
    def __init__(self, since: str, until: str):
        self.since = since
        self.until = until


class RequestApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options.get("url", "")
        self.since = options["since"]
        self.until = options["until"]
        self.page_size = int(options.get("page_size", DEFAULT_PAGE_SIZE))
        self.fetch = options.get("fetch", "requestflow.sources.api:http_fetch")

    def partitions(self):
        start = dt.datetime.fromisoformat(self.since)
        end = dt.datetime.fromisoformat(self.until)
        parts = []
        lo = start
        while lo < end:
            hi = min(dt.datetime.combine(lo.date() + dt.timedelta(days=1), dt.time()), end)
            parts.append(DayRange(lo.isoformat(), hi.isoformat()))
            lo = hi
        return parts or [DayRange(self.since, self.since)]

    def read(self, partition: DayRange):
        if partition.since >= partition.until:
            return
        fetch = getattr(self, "fetch_callable", None) or _resolve(self.fetch)
        offset = 0
        while True:
            page = fetch(self.url, partition.since, partition.until, self.page_size, offset)
            if not page:  # a source may send fewer records a page than asked for
                return
            for record in page:
                yield tuple(_as_text(record.get(f)) for f in API_FIELDS)
            offset += len(page)


class RequestApiSource(DataSource):
    """``spark.read.format("request_api")`` with options url, since, until, page_size, fetch."""

    @classmethod
    def name(cls):
        return "request_api"

    def schema(self):
        return ", ".join(f"{f} string" for f in API_FIELDS)

    def reader(self, schema):
        return RequestApiReader(self.options)


def api_window(records: DataFrame, since: str, until: str, col: str = "created_date") -> DataFrame:
    """Keep records whose ``created_date`` parses to a time in ``[since, until)``; text is unchanged."""
    t = parse_timestamp(col)
    lo = wall_clock(since)
    hi = wall_clock(until)
    return records.where((t >= lo) & (t < hi))


def _source_with(fetch):
    """A data source class whose reader calls ``fetch`` (shipped to executors with the class)."""

    class Source(RequestApiSource):
        @classmethod
        def name(cls):
            return "request_api_custom"

        def reader(self, schema):
            reader = RequestApiReader(self.options)
            reader.fetch_callable = fetch
            return reader

    return Source


def read_api(spark: SparkSession, url: str, since: str, until: str, fetch=None,
             page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """All records the source holds with ``created_date`` in ``[since, until)``, fields as text.

    ``fetch`` is ``None`` (HTTP), a ``module:function`` path, or a callable with the
    signature of ``http_fetch``.
    """
    if callable(fetch):
        source = _source_with(fetch)
        fetch = None
    else:
        source = RequestApiSource
    spark.dataSource.register(source)
    reader = (
        spark.read.format(source.name())
        .option("url", url)
        .option("since", since)
        .option("until", until)
        .option("page_size", str(page_size))
    )
    if fetch:
        reader = reader.option("fetch", fetch)
    return api_window(reader.load(), since, until)
