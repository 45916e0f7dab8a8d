"""Fetch feed windows in parallel on the executors and land the raw responses.

Each run's window is one request.  The windows DataFrame is spread over
tasks and every task fetches its own windows through a *transport*, a small
picklable callable ``(window_start, window_end) -> (http_status, body)``.
``HttpFeed`` talks to the remote feed.  A transport returns ``(None, None)``
when the request itself fails, so a failed window becomes a visible row
instead of an exception.  ``landed_windows`` answers from responses that
have landed before, without a request.

Responses are written once and read back, so later steps never fetch a
window twice when Spark recomputes a partition.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from apsis.sinks.files import write_parquet

Transport = Callable[[str, str], tuple]

LANDED = ("run_id long, window_start string, window_end string, fetched_at timestamp, "
          "http_status int, body string")


class HttpFeed:
    """GET ``base_url?start_date=..&end_date=..&api_key=..`` with a timeout.

    The key is sent with the request only: it never enters rows, Spark
    options or error messages.  Any transport error yields ``(None, None)``;
    an HTTP error status yields that status and the error body.
    """

    def __init__(self, base_url: str, api_key: str | None = None, timeout_s: float = 30.0):
        self.base_url = base_url
        self._api_key = api_key
        self.timeout_s = timeout_s

    def __repr__(self) -> str:
        return f"HttpFeed({self.base_url!r})"

    def url(self, start: str, end: str) -> str:
        params = {"start_date": start, "end_date": end}
        if self._api_key:
            params["api_key"] = self._api_key
        return f"{self.base_url}?{urllib.parse.urlencode(params)}"

    def __call__(self, start: str, end: str) -> tuple:
        try:
            with urllib.request.urlopen(self.url(start, end), timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except Exception:
            return None, None


def _fetch_partition(transport: Transport) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for run_id, start, end in zip(batch["run_id"], batch["window_start"],
                                          batch["window_end"]):
                status, body = transport(start, end)
                rows.append((run_id, start, end, dt.datetime.now(dt.timezone.utc), status, body))
            out = pd.DataFrame(rows, columns=["run_id", "window_start", "window_end",
                                              "fetched_at", "http_status", "body"])
            out["http_status"] = out["http_status"].astype("Int32")
            yield out
    return fetch


def _requests(windows: DataFrame) -> DataFrame:
    return windows.select("run_id", F.date_format("window_start", "yyyy-MM-dd").alias("window_start"),
                          F.date_format("window_end", "yyyy-MM-dd").alias("window_end"))


def landed_windows(windows: DataFrame, responses: DataFrame, out: str) -> DataFrame:
    """Give every (run_id, window_start, window_end) row the latest landed response for its window.

    A window without one counts as a request that failed.  Lands and returns the
    same columns as ``fetch_windows``; bodies are joined once, after the choice.
    """
    bounds = ["window_start", "window_end"]
    latest = responses.groupBy(*bounds).agg(
        F.max(F.struct("fetched_at", "response_id")).alias("_latest")).select(*bounds, "_latest.response_id")
    bodies = responses.select("response_id", "fetched_at", "http_status", "body").dropDuplicates(["response_id"])
    answered = _requests(windows).join(latest, bounds, "left").join(bodies, "response_id", "left")
    return write_parquet(answered.select("response_id", "run_id", *bounds, "fetched_at", "http_status", "body"), out)


def fetch_windows(windows: DataFrame, transport: Transport, out: str,
                  windows_per_task: int = 4) -> DataFrame:
    """Fetch every (run_id, window_start, window_end) row and land it at ``out``.

    Windows are dealt round-robin into tasks of about ``windows_per_task``
    requests, so a backfill of thousands of runs fetches in parallel.
    Returns the landed responses with a ``response_id`` (a hash of run,
    window and fetch time), read back from ``out``.
    """
    requests = _requests(windows)
    tasks = max(1, -(-requests.count() // windows_per_task))
    landed = (requests.repartition(tasks)
              .mapInPandas(_fetch_partition(transport), LANDED)
              .withColumn("response_id", F.xxhash64("run_id", "window_start", "window_end",
                                                     "fetched_at")))
    landed.select("response_id", "run_id", "window_start", "window_end", "fetched_at",
                  "http_status", "body").write.mode("append").parquet(out)
    return windows.sparkSession.read.parquet(out)
