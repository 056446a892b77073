"""Lookups against the postcode service, as Spark tasks.

Points are spread over ``partitions`` tasks and each task sends its requests from
``mapInPandas``.  The overall request rate is one budget, which the tasks divide anew every few
seconds: those that still have points share it, so the rate neither exceeds the limit nor
drops when some tasks are done early.  A 429 reply waits for its ``Retry-After`` before
the next attempt, timeouts, connection failures and 5xx replies are retried up to the
attempt limit, and every attempt -- failed or not -- becomes one row of the raw reply log.

Requests are side effects inside a lazy plan: write the returned log once and derive
everything else (outcomes, error log) from the written copy, so that later actions and
task retries of downstream stages never send a request again.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from dataclasses import dataclass
from typing import Callable, Iterator

import pandas as pd
from pyspark import BarrierTaskContext, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoenrich.sources.tables import BULK_LOG_SCHEMA, REPLY_LOG_SCHEMA


@dataclass(frozen=True)
class LookupPolicy:
    """Timeout, retry and throttling settings of the lookups."""

    max_attempts: int = 3
    timeout_s: float = 5.0
    error_pause_s: float = 0.3
    requests_per_second: float = 15.0
    default_retry_after_s: float = 1.0
    #: Seconds after which tasks divide the request budget anew; meeting takes about one.
    round_s: float = 10.0


@dataclass(frozen=True)
class Reply:
    """What one request gave: an HTTP status and body, or a transport failure."""

    http_status: int | None = None
    body: str | None = None
    retry_after: str | None = None
    failure: str | None = None


#: ``transport(lat, lon, timeout_s) -> Reply`` for single lookups.
Transport = Callable[[float, float, float], Reply]
#: ``transport(request_body, timeout_s) -> Reply`` for bulk lookups.
BulkTransport = Callable[[str, float], Reply]


def _wait_seconds(retry_after: str | None, default: float) -> float:
    try:
        value = float(retry_after) if retry_after is not None else default
    except ValueError:
        value = default
    return max(0.0, value)


def _should_retry(reply: Reply) -> bool:
    """A timeout, a lost connection, throttling and server errors may pass; other replies are final."""
    if reply.failure == "timeout" or reply.http_status is None:
        return True
    return reply.http_status == 429 or reply.http_status >= 500


class _OwnShare:
    """Spaces the requests of one task so that it keeps to a fixed share of the budget."""

    def __init__(self, per_second: float, sleep, clock):
        self.interval, self.sleep, self.clock, self.next_at = 1.0 / per_second, sleep, clock, 0.0

    def wait(self) -> None:
        now = self.clock()
        if now < self.next_at:
            self.sleep(self.next_at - now)
            now = self.next_at
        self.next_at = now + self.interval

    def finish(self) -> None:
        """Nobody waits for this task."""


class _SharedBudget:
    """Spaces the requests of tasks that run side by side and share one budget.

    Time goes in rounds.  At the start of each, every task tells the others whether it still has
    points, and those that do divide the round's requests.  All tasks wait for each other
    there, so a round never starts early while there are points, and one that a slow reply holds up
    starts late.
    """

    def __init__(self, policy: LookupPolicy, sleep, clock, context: BarrierTaskContext):
        self.round_s = max(policy.round_s, 1.0 / policy.requests_per_second)
        self.requests = int(policy.requests_per_second * self.round_s + 1e-9)
        self.sleep, self.clock, self.context = sleep, clock, context
        self.left, self.ends, self.next_at, self.interval = 0, 0.0, 0.0, 0.0

    def _begin_round(self, has_points: bool) -> bool:
        """Divide the next round's requests; False if no task has points left."""
        if has_points:
            self.sleep(max(0.0, self.ends - self.clock()))
        told = self.context.allGather("1" if has_points else "0")
        busy = [task for task, points in enumerate(told) if points == "1"]
        now = self.clock()
        self.ends = now + self.round_s
        if has_points:
            place = busy.index(self.context.partitionId())
            self.left = self.requests // len(busy) + (place < self.requests % len(busy))
            self.interval = self.round_s / max(1, self.left)
            self.next_at = now + self.interval * place / len(busy)        # tasks take turns
        return bool(busy)

    def wait(self) -> None:
        while not self.left or max(self.clock(), self.next_at) >= self.ends:
            self._begin_round(has_points=True)
        self.sleep(max(0.0, self.next_at - self.clock()))
        self.left, self.next_at = self.left - 1, max(self.next_at, self.clock()) + self.interval

    def finish(self) -> None:
        """Keep meeting the others until all are done."""
        while self._begin_round(has_points=False):
            pass


class StandingClock:
    """A clock that only moves when something waits, to replay recorded replies in no time."""

    def __init__(self, now: float = 0.0):
        self.now = now

    def sleep(self, seconds: float) -> None:
        self.now += seconds

    def __call__(self) -> float:
        return self.now


def _stamp(seconds: float) -> pd.Timestamp:
    """Epoch seconds as a UTC timestamp with microsecond resolution."""
    return pd.Timestamp(int(round(seconds * 1_000_000)), unit="us", tz="UTC")


def _call(send: Callable[[], Reply]) -> Reply:
    try:
        return send()
    except TimeoutError:
        return Reply(failure="timeout")
    except Exception as exc:
        return Reply(failure=f"{type(exc).__name__}: {exc}")


def _attempts(send: Callable[[], Reply], policy: LookupPolicy, throttle: _OwnShare | _SharedBudget, sleep, clock):
    """Yield ``(attempt, requested_at, reply, elapsed_ms)`` until a final reply."""
    for attempt in range(1, policy.max_attempts + 1):
        throttle.wait()
        started = clock()
        reply = _call(send)
        elapsed = int(round((clock() - started) * 1000))
        yield attempt, started, reply, elapsed
        if not _should_retry(reply) or attempt == policy.max_attempts:
            return
        if reply.http_status == 429:
            sleep(_wait_seconds(reply.retry_after, policy.default_retry_after_s))
        else:
            sleep(policy.error_pause_s)


def _send_all(rows: DataFrame, attempts_of: Callable[..., Iterator[dict]], schema: str, policy: LookupPolicy, partitions: int,
              sleep, clock) -> DataFrame:
    """Send the requests of all ``rows``; ``attempts_of(row, attempt)`` gives a row's log rows,
    where ``attempt(send)`` sends until a reply is final.

    Tasks share the budget while they run, for which all of them must run at the same time.
    Where executors come and go (dynamic allocation), and in a replay, whose tasks have no common
    time, each keeps to an equal, fixed share.
    """
    context = rows.sparkSession.sparkContext
    dynamic = context.getConf().get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    shared = not dynamic and not isinstance(clock, StandingClock)
    if shared:
        partitions = max(1, min(partitions, context.defaultParallelism))
    columns = [f.split()[0] for f in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        budget = (_SharedBudget(policy, sleep, clock, BarrierTaskContext.get()) if shared
                  else _OwnShare(policy.requests_per_second / partitions, sleep, clock))
        for batch in batches:
            yield _frame([logged for row in batch.itertuples(index=False)
                          for logged in attempts_of(row, lambda send: _attempts(send, policy, budget, sleep, clock))], columns)
        budget.finish()

    return rows.repartition(partitions).mapInPandas(run, schema, barrier=shared)


def _single_attempts(send_for: Callable[..., Callable[[], Reply]]):
    """Log rows of single-point requests; ``send_for(row)`` gives what sends a point's request."""
    sent = [0]

    def attempts_of(row, attempt) -> Iterator[dict]:
        for number, started, reply, elapsed in attempt(send_for(row)):
            yield {"request_id": (TaskContext.get().partitionId() << 32) + sent[0], "lat": row.lat, "lon": row.lon, "attempt": number,
                   "requested_at": _stamp(started), "http_status": reply.http_status, "retry_after": reply.retry_after,
                   "failure": reply.failure, "elapsed_ms": elapsed, "body": reply.body}
            sent[0] += 1
    return attempts_of


def fetch_replies(points: DataFrame, transport: Transport, policy: LookupPolicy = LookupPolicy(),
                  partitions: int = 15, sleep=time.sleep, clock=time.time) -> DataFrame:
    """One reply-log row per request sent for each ``(lat, lon)`` of ``points``."""
    attempts_of = _single_attempts(lambda row: lambda: transport(row.lat, row.lon, policy.timeout_s))
    return _send_all(points.select("lat", "lon"), attempts_of, REPLY_LOG_SCHEMA, policy, partitions, sleep, clock)


def recorded_answers(log: DataFrame, policy: LookupPolicy = LookupPolicy()) -> DataFrame:
    """Each point's logged replies in the order in which ``replay_replies`` gives them, as ``answers``."""
    fields = ["attempt", "request_id", "http_status", "retry_after", "failure", "elapsed_ms", "body"]
    return log.dropDuplicates(["request_id"]).groupBy("lat", "lon").agg(
        F.slice(F.array_sort(F.collect_list(F.struct(*fields))), 1, policy.max_attempts).alias("answers"))


def replay_replies(points: DataFrame, log: DataFrame, policy: LookupPolicy = LookupPolicy(), partitions: int = 15) -> DataFrame:
    """As ``fetch_replies``, but a reply log plays the service, in its own time.

    A point's logged requests (copies count once), by attempt and then ``request_id``, answer its
    first, second, ... request; when they run out, the last one answers again.  Points without a
    logged request give no rows.  ``log`` may also be what ``recorded_answers`` made of it.
    """
    answers = log if "answers" in log.columns else recorded_answers(log, policy)
    clock = StandingClock()

    def send_for(row) -> Callable[[], Reply]:
        logged = iter(row.answers)
        last = [None]

        def send() -> Reply:
            last[0] = answer = next(logged, last[0])
            clock.sleep((answer["elapsed_ms"] or 0) / 1000)
            return Reply(answer["http_status"], answer["body"], answer["retry_after"], answer["failure"])
        return send

    return _send_all(points.select("lat", "lon").join(answers, ["lat", "lon"]), _single_attempts(send_for), REPLY_LOG_SCHEMA, policy,
                     partitions, clock.sleep, clock)


def _frame(rows: list[dict], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns)
    for col in ("http_status", "attempt", "elapsed_ms"):
        if col in frame:
            frame[col] = frame[col].astype("Int32")
    return frame


def fetch_bulk_replies(batches: DataFrame, transport: BulkTransport,
                       policy: LookupPolicy = LookupPolicy(), partitions: int = 15,
                       sleep=time.sleep, clock=time.time) -> DataFrame:
    """One bulk-log row per request sent for each batch (``batch_id, geolocations``)."""
    def attempts_of(row, attempt) -> Iterator[dict]:
        for number, started, reply, _ in attempt(lambda: transport(row.request_body, policy.timeout_s)):
            yield {"batch_id": row.batch_id, "attempt": number, "requested_at": _stamp(started), "http_status": reply.http_status,
                   "failure": reply.failure, "request_body": row.request_body, "body": reply.body}

    bodies = batches.select("batch_id", F.to_json(F.struct(F.col("geolocations"))).alias("request_body"))
    return _send_all(bodies, attempts_of, BULK_LOG_SCHEMA, policy, partitions, sleep, clock)


def http_transport(base_url: str) -> Transport:
    """A single-point transport for ``GET {base_url}/postcodes?lat=..&lon=..``."""
    def send(lat: float, lon: float, timeout_s: float) -> Reply:
        url = f"{base_url.rstrip('/')}/postcodes?lat={lat!r}&lon={lon!r}"
        return _http(urllib.request.Request(url), timeout_s)
    return send


def http_bulk_transport(base_url: str) -> BulkTransport:
    """A bulk transport for ``POST {base_url}/postcodes`` with a JSON body."""
    def send(request_body: str, timeout_s: float) -> Reply:
        req = urllib.request.Request(f"{base_url.rstrip('/')}/postcodes", data=request_body.encode(),
                                     headers={"Content-Type": "application/json"}, method="POST")
        return _http(req, timeout_s)
    return send


def _http(req: urllib.request.Request, timeout_s: float) -> Reply:
    try:
        with urllib.request.urlopen(req, timeout=timeout_s) as resp:
            return Reply(http_status=resp.status, body=resp.read().decode("utf-8", "replace"),
                         retry_after=resp.headers.get("Retry-After"))
    except urllib.error.HTTPError as exc:
        body = exc.read().decode("utf-8", "replace") if exc.fp else None
        return Reply(http_status=exc.code, body=body, retry_after=exc.headers.get("Retry-After"),
                     failure=f"HTTPError: {exc.code} {exc.reason}")
    except (TimeoutError, urllib.error.URLError) as exc:
        if isinstance(exc, TimeoutError) or isinstance(getattr(exc, "reason", None), TimeoutError):
            return Reply(failure="timeout")
        return Reply(failure=f"ConnectionError: {exc}")
