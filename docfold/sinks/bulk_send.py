"""Deliver bulk NDJSON bodies to the search service in bounded batches.

Each Spark task walks its partition of action rows, cuts them into bodies of
at most ``max_actions`` actions and ``max_bytes`` bytes, hands each body to a
sender and yields the response as one row shaped like the ``bulk_responses``
table, so the bulk parsers read sent responses directly. Only one body per
task is held in memory. A lost executor re-runs its tasks and so resends
their bodies: delivery is at least once, which keyed upserts and deletes
absorb.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import sys

import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame

from docfold.operators.bulk import ndjson_lines
from docfold.session import materialize

# The batching code and the senders run in Python workers, which need not have
# this package installed: ship this module's code with each task by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SENT_SCHEMA = "response_id bigint, sent_at timestamp_ntz, index_name string, actions int, bytes bigint, body string"

# Sends a body and gives the response; None if the service wants smaller bodies.
Sender = Callable[[bytes], str | None]


class HttpSender:
    """POST each body to ``<url>/_bulk`` and return the response text.

    A busy service (429, 503) is asked again after a growing pause, ``tries`` times in all. A
    body it finds too large (413) is split by the caller. Any other refusal fails the task.
    """

    def __init__(self, url: str, timeout: float = 60.0, headers: dict[str, str] | None = None, tries: int = 6):
        self.url = url.rstrip("/") + "/_bulk"
        self.timeout, self.tries = timeout, tries
        self.headers = {"Content-Type": "application/x-ndjson", **(headers or {})}

    def __call__(self, body: bytes) -> str | None:
        request = urllib.request.Request(self.url, data=body, headers=self.headers, method="POST")
        for attempt in range(self.tries):
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as response:
                    return response.read().decode("utf-8")
            except urllib.error.HTTPError as refused:
                if refused.code == 413:
                    return None
                if refused.code not in (429, 503) or attempt == self.tries - 1:
                    raise
                time.sleep(2**attempt)
        raise ValueError("tries must be positive")


class SpoolSender:
    """Drop each body as one file into a spool folder for a shipper to deliver.

    The folder may be a local path or any URI that ``pyarrow.fs`` opens
    (HDFS, object stores; ``s3a://`` is read as ``s3://``). The response is a receipt in the service's own form, with
    an item for every action and the status 202 of a request taken but not carried out yet.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/").replace("s3a://", "s3://", 1)

    def __call__(self, body: bytes) -> str:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(self.folder)
        filesystem.create_dir(base, recursive=True)
        name = f"{base}/{uuid.uuid4().hex}.ndjson"
        with filesystem.open_output_stream(name) as out:
            out.write(body)
        return json.dumps({"spooled": name, "bytes": len(body), "errors": False, "items": _taken(body)})


def _taken(body: bytes) -> list[dict]:
    """An item for each action of a bulk body."""
    items, lines = [], iter(body.splitlines())
    for line in lines:
        op, target = next(iter(json.loads(line).items()))
        items.append({op: {**target, "status": 202}})
        if op != "delete":
            next(lines)  # its document
    return items


def _batches(lines: Iterator[str], max_actions: int, max_bytes: int) -> Iterator[list[bytes]]:
    buf: list[bytes] = []
    size = 0
    for line in lines:
        record = line.encode("utf-8") + b"\n"
        if buf and (len(buf) >= max_actions or size + len(record) > max_bytes):
            yield buf
            buf, size = [], 0
        buf.append(record)
        size += len(record)
    if buf:
        yield buf


def _deliver(send: Sender, records: list[bytes]) -> Iterator[tuple[int, int, str]]:
    """Send the records in one body, or in halves if it is too large: actions, bytes, response."""
    body = b"".join(records)
    response = send(body)
    if response is not None:
        yield len(records), len(body), response
    elif len(records) == 1:
        raise ValueError(f"the service takes no body of {len(body)} bytes, which holds one action")
    else:
        half = len(records) // 2
        yield from _deliver(send, records[:half])
        yield from _deliver(send, records[half:])


def send_bulk(
    actions: DataFrame,
    send: Sender,
    index_name: str,
    max_actions: int = 500,
    max_bytes: int = 5_000_000,
    parallelism: int | None = None,
) -> DataFrame:
    """Send ``actions`` (``action`` and optional ``source``) in bounded bodies; one row per body.

    Each partition sends its bodies one after another, so the number of
    partitions is the number of concurrent requests; ``parallelism``
    repartitions the actions to bound it to what the service can take.
    ``response_id`` is (partition << 32) + body number, stable across retries
    of a task; ``body`` is the service's response text. Everything is sent at once, and the
    responses are kept in the checkpoint folder, so reading them sends nothing again.
    """
    if max_actions <= 0 or max_bytes <= 0:
        raise ValueError("max_actions and max_bytes must be positive")
    if parallelism is not None:
        actions = actions.repartition(parallelism)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()

        def values() -> Iterator[str]:
            for frame in frames:
                yield from frame["value"]

        sent = (r for records in _batches(values(), max_actions, max_bytes) for r in _deliver(send, records))
        for number, (count, size, response) in enumerate(sent):
            yield pd.DataFrame(
                {
                    "response_id": [(part << 32) + number],
                    "sent_at": [pd.Timestamp(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                    "index_name": [index_name],
                    "actions": [count],
                    "bytes": [size],
                    "body": [response],
                }
            )

    return materialize(ndjson_lines(actions).mapInPandas(run, SENT_SCHEMA))
