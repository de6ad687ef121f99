"""Fetching documents for a table of URLs.

Outcomes are settled from a log of requests, whoever made them:

* ``fetch_outcomes`` settles outcomes from a log of responses, one row per attempt, as recorded
  by an earlier run or a test double of the API. It is plain Spark: one aggregate per URL.
* ``request_log`` makes the requests itself, on the executors, and returns such a log. The transport
  is a function passed in, so answers can also come from files or an earlier log. The number of
  tasks bounds how many requests are made at once.

A URL that never succeeds becomes a row with ``ok = false`` and its attempts; it never stops the
batch. Requests have side effects, so store a log before using it twice.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlake.functions import parse_json

MAX_ATTEMPTS = 5
HTTP_OK = 200


def fetch_outcomes(responses: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Outcome per distinct URL of a response log ``(url, attempt, status, body)``.

    Attempts run 1, 2, ... up to ``max_attempts``; an attempt succeeds when the status is 200
    and the body parses as JSON, and the first success ends the URL. A failure leads to the next
    attempt, and a URL stops when that attempt is not in the log. Identical repeated log rows
    count once. ``last_status`` is the status of the last attempt made (NULL for a timeout).

    One aggregate per URL: the few (at most ``max_attempts``) attempt headers are collected
    without bodies, and the first good body is picked with ``min_by`` in the same pass.
    """
    tries = (
        responses.select("url", "attempt", "status", "body")
        .where(F.col("url").isNotNull() & F.col("attempt").between(1, max_attempts))
        .dropDuplicates(["url", "attempt"])
        .withColumn("good", F.coalesce((F.col("status") == HTTP_OK) & parse_json("body").isNotNull(), F.lit(False)))
    )
    per_url = tries.groupBy("url").agg(
        F.sort_array(F.collect_list(F.struct("attempt", "status"))).alias("log"),
        F.min(F.when(F.col("good"), F.col("attempt"))).alias("first_good"),
        F.min_by("body", F.when(F.col("good"), F.col("attempt"))).alias("good_body"),
    )
    # Attempts 1..n that were all logged: with the log sorted, count while attempt == count + 1.
    logged = F.aggregate("log", F.lit(0), lambda n, t: F.when(t["attempt"] == n + 1, n + 1).otherwise(n))
    with_prefix = per_url.withColumn("logged", logged)
    ok = F.coalesce(F.col("first_good") <= F.col("logged"), F.lit(False))
    attempts = F.when(ok, F.col("first_good")).otherwise(F.col("logged"))
    last = F.filter("log", lambda t: t["attempt"] == attempts)
    return with_prefix.select(
        "url",
        ok.alias("ok"),
        attempts.cast("int").alias("attempts"),
        F.when(ok, F.col("good_body")).alias("payload"),
        F.when(F.size(last) > 0, F.element_at(last, 1)["status"]).cast("int").alias("last_status"),
    )


def outcomes_for(requests: DataFrame, outcomes: DataFrame, url_col: str = "url") -> DataFrame:
    """Outcomes of the requested URLs; a URL with no logged attempt failed after 0 attempts."""
    joined = requests.join(outcomes, requests[url_col] == outcomes["url"], "left").drop(outcomes["url"])
    return joined.withColumn("ok", F.coalesce("ok", F.lit(False))).withColumn(
        "attempts", F.coalesce("attempts", F.lit(0)).cast("int")
    )


# What a transport is asked for: the url, the attempt and all other columns of the URL table.
Request = Mapping[str, object]
# A transport takes a request and a timeout in seconds and returns (status, body); it raises on a
# network error or timeout, which counts as a failed attempt with no status.
Transport = Callable[[Request, float], tuple[int, str]]

LOG_SCHEMA = "url string, attempt int, wait_seconds int, status int, body string"


def http_get(request: Request, timeout: float) -> tuple[int, str]:
    """Transport over HTTP."""
    try:
        with urllib.request.urlopen(str(request["url"]), timeout=timeout) as answer:
            return answer.status, answer.read().decode("utf-8")
    except urllib.error.HTTPError as refused:
        return refused.code, refused.read().decode("utf-8", "replace")


def logged_answer(request: Request, timeout: float) -> tuple[int, str]:
    """Transport that gives the answer an earlier log holds for the attempt; see ``with_logged_answers``."""
    for answer in request["answers"] if request["answers"] is not None else ():
        if answer["attempt"] == request["attempt"] and answer["status"] is not None:
            return answer["status"], answer["body"]
    raise TimeoutError(request["url"])


def with_logged_answers(urls: DataFrame, log: DataFrame) -> DataFrame:
    """``urls`` with the ``answers`` that ``logged_answer`` gives."""
    answers = log.dropDuplicates(["url", "attempt"]).groupBy("url").agg(F.collect_list(F.struct("attempt", "status", "body")).alias("answers"))
    return urls.join(answers, "url", "left")


def is_json(body: str | None) -> bool:
    try:
        json.loads(body or "")
        return True
    except ValueError:
        return False


def waits(attempt: int) -> int:
    """Seconds to wait before an attempt: none, 2, 2, 4, 8, and never more than 10."""
    return 0 if attempt == 1 else min(10, max(2, 2 ** (attempt - 2)))


def request_log(
    urls: DataFrame,
    transport: Transport = http_get,
    *,
    max_attempts: int = MAX_ATTEMPTS,
    timeout: float = 10.0,
    at_once: int = 10,
    sleep: Callable[[float], None] = time.sleep,
) -> DataFrame:
    """Request every ``url`` until it succeeds or ``max_attempts`` are used up; one row per request.

    A request succeeds with status 200 and a JSON body, and its url is then left alone. ``urls`` should
    hold each url once; at most ``at_once`` requests are open at a time. A task that is lost with its
    executor makes its requests again.
    """

    def attempts(request: dict) -> Iterator[tuple]:
        for attempt in range(1, max_attempts + 1):
            sleep(waits(attempt))
            try:
                status, body = transport({**request, "attempt": attempt}, timeout)
            except Exception:
                status, body = None, None
            yield request["url"], attempt, waits(attempt), status, body
            if status == HTTP_OK and is_json(body):
                return

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for request in batch.to_dict("records"):
                log = pd.DataFrame(list(attempts(request)), columns=["url", "attempt", "wait_seconds", "status", "body"])
                yield log.astype({"status": "Int32"})

    return urls.where(F.col("url").isNotNull()).repartition(at_once).mapInPandas(run, LOG_SCHEMA)
