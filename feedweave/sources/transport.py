"""Network access through an injected transport.

Jobs never open connections themselves: a Transport turns one request into
one response, and Spark decides where it runs. Requests are partitioned by
host (so one host's requests share a task and its connection reuse, and a
slow host does not stall the others) and sent in Arrow batches by
`mapInPandas`.

Credentials never appear in tables: a row carries a `credential_ref`, which
the transport resolves when it sends.
"""

from __future__ import annotations

import base64
import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedweave import workspace


@dataclass
class Response:
    code: int
    body: str | None
    location: str | None = None
    content: bytes | None = None


class Transport:
    """Sends one request. Subclasses must be picklable (they travel to executors)."""

    def send(self, method: str, url: str, body: str | None, credential_ref: str | None, row: dict) -> Response:
        raise NotImplementedError


class HttpTransport(Transport):
    """Plain HTTP(S) with Basic credentials resolved from a reference.

    `credentials` maps a credential_ref to (user, password); it is called on
    the executor, so it should read from the cluster's secret store.
    """

    def __init__(self, credentials: Callable[[str], tuple[str, str]] | None = None, timeout: float = 20.0):
        self.credentials = credentials
        self.timeout = timeout

    def send(self, method, url, body, credential_ref, row):
        data = body.encode("utf-8") if body is not None else None
        req = urllib.request.Request(url, data=data, method=method)
        if data is not None:
            req.add_header("Content-Type", "application/json")
        if credential_ref and self.credentials is not None:
            user, password = self.credentials(credential_ref)
            token = base64.b64encode(f"{user}:{password}".encode()).decode()
            req.add_header("Authorization", f"Basic {token}")
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                raw = resp.read()
                return Response(resp.status, raw.decode("utf-8", "replace"), resp.headers.get("Location"), raw)
        except urllib.error.HTTPError as exc:
            raw = exc.read() if exc.fp is not None else b""
            return Response(exc.code, raw.decode("utf-8", "replace"), None, raw)
        except (urllib.error.URLError, TimeoutError, OSError) as exc:
            return Response(599, f"transport error: {exc}", None, None)


RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("code", T.IntegerType()),
        T.StructField("result", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("sent_ts", T.TimestampType()),
    ]
)


#: Tasks that may send to one host at the same time.
TASKS_PER_HOST = 4


def _send_all(transport: Transport, attempts: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                for attempt in range(1, attempts + 1):
                    r = transport.send(row["method"], row["url"], row.get("body"), row.get("credential_ref"),
                                       {**row, "attempt": attempt})
                    out.append({
                        "request_id": row["request_id"], "attempt": attempt, "code": int(r.code),
                        "result": r.body, "location": r.location, "content": r.content,
                        "sent_ts": dt.datetime.now(dt.timezone.utc).replace(tzinfo=None),
                    })
                    if 200 <= r.code < 300:
                        break
            yield pd.DataFrame(out, columns=RESPONSE_SCHEMA.fieldNames())

    return run


def send(requests: DataFrame, transport: Transport, attempts: int = 2, by: str = "host") -> DataFrame:
    """Send each request; a non-2xx response is retried at once, up to `attempts` tries.

    `requests` needs request_id, method, url, body and credential_ref; `by`
    names the column requests are grouped by (the host). Every attempt is a
    response row. Responses should be written before anything reads them:
    a lost task may be re-run, and a request is not idempotent.
    """
    workspace.ship_library(requests.sparkSession)
    cols = ["request_id", "method", "url", "body", "credential_ref"]
    extra = [c for c in requests.columns if c not in cols and c != by]
    part = F.pmod(F.xxhash64("request_id"), F.lit(TASKS_PER_HOST))
    r = requests.repartition(by, part).sortWithinPartitions(by, "request_id")
    return r.select(*cols, *extra).mapInPandas(_send_all(transport, attempts), RESPONSE_SCHEMA)


def host_of(url) -> F.Column:
    u = F.col(url) if isinstance(url, str) else url
    return F.regexp_extract(u, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/:?#]+)", 1)
