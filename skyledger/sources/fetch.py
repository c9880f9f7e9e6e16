"""Fetching documents from the weather service, one request per row.

A request table (one row per location, or per location and date) is spread
over partitions; each partition opens one client from ``transport`` and
sends its rows' requests in Arrow batches via ``mapInPandas``.  The
transport is a picklable factory, so tests replay landed documents instead
of calling a server.  Bodies should be landed once and parsed from there:
retried tasks and repeated actions call the service again.
"""

from __future__ import annotations

import datetime as dt
import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.urls import request_url

FETCHED_SCHEMA = "status int, body string, fetched_at timestamp"
REQUESTS_PER_CLIENT = 200
NO_ANSWER = 0  # status of a request that the service did not answer


class HttpClient:
    """Plain HTTP GET client; the API key is added here, never stored in a column."""

    def __init__(self, base_url: str, api_key: str | None = None, timeout_s: float = 30.0):
        self.base_url = base_url.rstrip("/") + "/"
        self.api_key = api_key
        self.timeout_s = timeout_s

    def get(self, url: str) -> tuple[int, str]:
        full = self.base_url + url
        if self.api_key:
            full += "&key=" + urllib.parse.quote(self.api_key)
        try:
            with urllib.request.urlopen(full, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (OSError, http.client.HTTPException) as err:  # no connection, or one that broke off
            return NO_ANSWER, type(err).__name__


class HttpTransport:
    """Factory of :class:`HttpClient`, one per partition."""

    def __init__(self, base_url: str, api_key: str | None = None, timeout_s: float = 30.0):
        self.args = (base_url, api_key, timeout_s)

    def __call__(self) -> HttpClient:
        return HttpClient(*self.args)


def fetch(request_rows: DataFrame, transport: Callable[[], object], url_col: str = "url",
          partitions: int | None = None) -> DataFrame:
    """Send each row's request; adds ``status``, ``body`` and ``fetched_at``.

    A client answers one URL with ``get(url)``, or a whole Arrow batch with
    ``get_batch(pandas_frame)`` returning (status, body) pairs.
    ``partitions`` bounds the number of clients; by default there is one for
    about every ``REQUESTS_PER_CLIENT`` requests.
    """
    in_cols = request_rows.columns
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                       for f in request_rows.schema.fields) + ", " + FETCHED_SCHEMA

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = transport()
        for pdf in batches:
            if hasattr(client, "get_batch"):
                results = client.get_batch(pdf)
            else:
                results = [client.get(u) for u in pdf[url_col]]
            out = pdf[in_cols].copy()
            out["status"] = [r[0] for r in results]
            out["body"] = [r[1] for r in results]
            out["fetched_at"] = pd.Timestamp(dt.datetime.now(dt.timezone.utc))
            yield out

    clients = partitions or request_rows.count() // REQUESTS_PER_CLIENT + 1
    return request_rows.repartition(clients).mapInPandas(call, schema)


def current_requests(locations: DataFrame, endpoint: str = "current.json") -> DataFrame:
    """One current-reading request per active location with a query."""
    return (locations.where(F.col("active") & F.col("query").isNotNull())
            .select("location_id", request_url(endpoint, F.col("query"), aqi=F.col("aqi")).alias("url")))


def history_requests(request_days: DataFrame, locations: DataFrame,
                     endpoint: str = "history.json") -> DataFrame:
    """One history request per (location_id, request_date) row."""
    return (request_days.join(locations.select("location_id", "query"), "location_id")
            .where(F.col("query").isNotNull())
            .select("location_id", "request_date",
                    request_url(endpoint, F.col("query"), dt=F.col("request_date")).alias("url")))


def fetch_current(locations: DataFrame, transport: Callable[[], object],
                  partitions: int | None = None) -> DataFrame:
    """Current reading (with or without air quality) for every active location."""
    return fetch(current_requests(locations), transport, partitions=partitions)


def fetch_history(request_days: DataFrame, locations: DataFrame, transport: Callable[[], object],
                  partitions: int | None = None) -> DataFrame:
    """One day of hourly history for each (location_id, request_date) row."""
    return fetch(history_requests(request_days, locations), transport, partitions=partitions)
