"""Delivery of rendered envelopes to the receiver.

``deliver`` spreads payload rows over ``partitions`` tasks and runs a receiver client in
each through ``mapInPandas`` (Arrow batches, one client per task). The receiver is the
only pluggable part:

- ``HttpReceiver`` POSTs each envelope as ``text/xml; charset=utf-8`` to a configured
  endpoint with a mandatory timeout and an idempotency key header. There is no default
  endpoint.
- ``RecordedReceiver`` is a stand-in that answers from recorded receiver answers carried
  on each row, for replays and tests.

Delivery is at least once: a task retry sends its rows again, so callers write the
result once and read it back instead of evaluating the delivery plan twice.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import datetime, timezone

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ANSWER_FIELDS = [
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("error", T.StringType(), True),
    T.StructField("finished_at", T.TimestampNTZType(), True),
]

# Columns a row may carry for the stand-in receiver: the recorded answer, if any.
RECORDED_STATUS = "_recorded_status"
RECORDED_ERROR = "_recorded_error"
RECORDED_FINISHED = "_recorded_finished"
RECORDED_PRESENT = "_recorded_present"


@dataclass
class HttpReceiver:
    """POST envelopes to ``url``; any HTTP status is an answer, a failure to connect an error."""

    url: str
    timeout_s: float
    headers: dict[str, str] = field(default_factory=dict)
    opener: Callable | None = None

    def __post_init__(self):
        if not self.url:
            raise ValueError("HttpReceiver needs an endpoint URL")
        if not self.timeout_s or self.timeout_s <= 0:
            raise ValueError("HttpReceiver needs a positive timeout")

    def answer(self, rows: pd.DataFrame) -> pd.DataFrame:
        open_url = self.opener or urllib.request.urlopen
        statuses, errors, finished = [], [], []
        for key, body in zip(rows["idempotency_key"], rows["envelope"]):
            request = urllib.request.Request(
                self.url, data=body.encode("utf-8"), method="POST",
                headers={"Content-Type": "text/xml; charset=utf-8",
                         "Idempotency-Key": str(key), **self.headers})
            status, error = None, None
            try:
                with open_url(request, timeout=self.timeout_s) as response:
                    status = int(response.status)
            except urllib.error.HTTPError as exc:
                status = int(exc.code)
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            statuses.append(status)
            errors.append(error)
            finished.append(datetime.now(timezone.utc).replace(tzinfo=None))
        return pd.DataFrame({"http_status": pd.array(statuses, dtype="Int32"),
                             "error": errors, "finished_at": finished})


@dataclass
class RecordedReceiver:
    """Stand-in receiver answering from recorded answers carried on each row.

    A row without a recorded answer (or rows without the recorded columns at all) get
    ``default_status`` (None means no answer) and the finish time ``default_finished``.
    """

    default_status: int | None = 200
    default_finished: datetime | None = None

    def answer(self, rows: pd.DataFrame) -> pd.DataFrame:
        if RECORDED_PRESENT not in rows:
            rows = rows.assign(**{RECORDED_PRESENT: False, RECORDED_STATUS: None,
                                  RECORDED_ERROR: None, RECORDED_FINISHED: None})
        present = rows[RECORDED_PRESENT].astype("boolean").fillna(False).astype(bool)
        status = rows[RECORDED_STATUS].astype("Int32").where(present, self.default_status)
        error = rows[RECORDED_ERROR].where(present, None)
        finished = rows[RECORDED_FINISHED].where(present, self.default_finished)
        return pd.DataFrame({"http_status": pd.array(status, dtype="Int32"),
                             "error": error.astype(object),
                             "finished_at": pd.to_datetime(finished)})


def deliver(payloads: DataFrame, receiver, key_columns: list[str], partitions: int | None = None,
            min_interval_s: float = 0.0) -> DataFrame:
    """Send every row's ``envelope`` and return ``key_columns`` plus the answer fields.

    Rows need ``envelope`` and ``idempotency_key`` columns (and the recorded columns
    for a ``RecordedReceiver``). ``min_interval_s`` is the least time for each send, whatever
    its answer. All tasks share it: each of ``partitions`` tasks (then 1 by default) sends only
    every ``partitions * min_interval_s`` seconds and begins in its own turn, so more tasks
    tolerate slower answers but never send faster.
    """
    schema = T.StructType([payloads.schema[c] for c in key_columns] + ANSWER_FIELDS)
    if min_interval_s:
        partitions = partitions or 1
    rows = payloads.repartition(partitions) if partitions else payloads

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        following = time.monotonic() + TaskContext.get().partitionId() * min_interval_s
        for batch in batches:
            out = []
            for start in range(len(batch)):
                time.sleep(max(following - time.monotonic(), 0))
                following = time.monotonic() + partitions * min_interval_s
                one = batch.iloc[start:start + 1]
                answer = receiver.answer(one.reset_index(drop=True))
                keys = one[key_columns].reset_index(drop=True)
                out.append(pd.concat([keys, answer], axis=1))
            if out:
                yield pd.concat(out, ignore_index=True)

    def send_batched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.reset_index(drop=True)
            answer = receiver.answer(batch)
            yield pd.concat([batch[key_columns], answer], axis=1)

    return rows.mapInPandas(send if min_interval_s else send_batched, schema)
