"""The reply ledger: what is sent, what is sent again, and what a rerun leaves alone."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest

from tickwise.session import new_run_dir
from tickwise.sources import quote_service

WHEN = dt.datetime(2026, 1, 5, 6)


def service(folder: str, answers: dict[str, list]):
    """A made-up quote service: it notes each call as a file and gives each symbol its answers in turn."""
    def send(url: str):
        name = url.split("=")[-1]
        calls = sum(f.startswith(f"{name}-") for f in os.listdir(folder))
        tempfile.mkstemp(prefix=f"{name}-", dir=folder)
        own = answers.get(name, [("{}", 200)])
        return own[min(calls, len(own) - 1)]
    return send


def calls(folder: str) -> dict[str, int]:
    names = [f.split("-")[0] for f in os.listdir(folder)]
    return {n: names.count(n) for n in sorted(set(names))}


@pytest.fixture
def requests(spark):
    rows = [(i, s, f"https://quotes.example/q?symbol={s}", WHEN) for i, s in enumerate(["GOOD", "BUSY", "DOWN", "GONE", "NOTE"])]
    return spark.createDataFrame(rows, "stock_id long, symbol string, request_url string, extraction_timestamp timestamp_ntz")


ANSWERS = {"BUSY": [("slow down", 429), ('{"a": 1}', 200)], "DOWN": [(None, None)], "GONE": [("no such symbol", 404)],
           "NOTE": [('{ "Note": "call limit"}', 200), ("error", 503), ('{"b": 2}', 200)]}


@pytest.mark.parametrize("round_size", [2, 1000])
def test_only_open_requests_are_sent(spark, requests, tmp_path, round_size):
    ledger = f"{new_run_dir(spark, 'ledger')}/replies"
    fetch = lambda asked: {r.symbol: (r.json_response, r.http_status_code) for r in quote_service.fetch_missing(
        asked, ledger, service(str(tmp_path), ANSWERS), round_size=round_size).collect()}
    first = fetch(requests.filter("symbol = 'GOOD'"))
    assert first == {"GOOD": ("{}", 200)}
    found = fetch(requests)
    assert found == {"GOOD": ("{}", 200), "BUSY": ('{"a": 1}', 200), "DOWN": (None, None), "GONE": ("no such symbol", 404),
                     "NOTE": ('{"b": 2}', 200)}
    assert calls(str(tmp_path)) == {"BUSY": 2, "DOWN": 3, "GONE": 1, "GOOD": 1, "NOTE": 3}
    assert fetch(requests) == found
    assert calls(str(tmp_path)) == {"BUSY": 2, "DOWN": 6, "GONE": 1, "GOOD": 1, "NOTE": 3}
    assert fetch(requests.limit(0)) == {}


def test_a_stop_loses_one_round_at_most(spark, requests, tmp_path):
    ledger = f"{new_run_dir(spark, 'ledger')}/replies"
    good = service(str(tmp_path), {})

    def stopping(url: str):
        if url.endswith("GONE"):
            raise RuntimeError("stopped for the test")
        return good(url)

    with pytest.raises(Exception, match="stopped for the test"):
        quote_service.fetch_missing(requests, ledger, stopping, round_size=1)
    assert len(quote_service.fetch_missing(requests, ledger, good, round_size=1).collect()) == 5
    assert set(calls(str(tmp_path)).values()) == {1}


def test_requests_keep_their_pace(requests, tmp_path):
    started = time.monotonic()
    assert quote_service.fetch_quotes(requests, service(str(tmp_path), {}), concurrency=1, per_second=5).count() == 5
    assert time.monotonic() - started >= 0.8
