"""REST endpoints fetched in parallel, one GET per URL.

URLs are rows of a DataFrame, spread over tasks and fetched by a small
per-partition Python function (``mapInPandas``), the only Python that runs on
executors.  The transport is replaceable: :class:`HttpTransport` issues real
GETs with a timeout; tests and dry runs serve responses from files.  A task
stores every response before it asks for the next one, so a task that is run
again reads what is stored and asks only for the rest.  Failures are stored for
one attempt only, so the next attempt asks again.  There is no authentication or
paging: a page URL is just another URL.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import http.client
import json
import sys
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.sources.json_docs import parse_document

TIMEOUT_SECONDS = 30
RESPONSE_SCHEMA = "url string, http_status int, body string, failure string, fetched_at string"
# Characters with a meaning in a URL; all others are sent percent-encoded.
URL_SIGNS = "%/:?#[]@!$&'()*+,;=~"


class HttpTransport:
    """GET over HTTP(S) with urllib."""

    def get(self, url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
        try:
            with urllib.request.urlopen(urllib.parse.quote(url, safe=URL_SIGNS), timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace"), None
        except TimeoutError:
            return None, None, "timeout"
        except (OSError, http.client.HTTPException) as err:
            # Also a connection that breaks off while the body is read.
            timed_out = isinstance(getattr(err, "reason", None), TimeoutError)
            return None, None, "timeout" if timed_out else "unreachable"


def response_key(url: str) -> str:
    return hashlib.sha256(url.encode("utf-8")).hexdigest()


def shared_folder(root: str):
    """pyarrow's file system and path for a folder on storage that executors share."""
    from pyarrow import fs

    uri = root if "://" in root else "file://" + root.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class StoredResponses:
    """One file per response in a shared folder, complete as soon as it is there."""

    def __init__(self, root: str):
        self.filesystem, self.base = shared_folder(root)
        self.filesystem.create_dir(self.base, recursive=True)

    def get(self, url: str) -> dict | None:
        try:
            with self.filesystem.open_input_stream(f"{self.base}/{response_key(url)}") as f:
                return json.loads(f.read())
        except FileNotFoundError:
            return None

    def put(self, response: dict) -> None:
        path = f"{self.base}/{response_key(response['url'])}"
        part = f"{path}.{uuid.uuid4().hex}"
        with self.filesystem.open_output_stream(part) as f:
            f.write(json.dumps(response).encode())
        self.filesystem.move(part, path)


class FolderTransport:
    """Serves ``<root>/<sha256(url)>.status`` and ``.body`` files as responses.

    The folder is read with pyarrow's file systems, so it can live on any
    shared storage the executors reach.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def get(self, url: str, timeout: float):
        filesystem, base = shared_folder(self.root)
        key = response_key(url)
        try:
            with filesystem.open_input_stream(f"{base}/{key}.status") as f:
                status = int(f.read().decode())
            with filesystem.open_input_stream(f"{base}/{key}.body") as f:
                body = f.read().decode("utf-8")
        except FileNotFoundError:
            return 404, "", None
        return status, body, None


def succeeded(http_status: int | None) -> bool:
    return http_status is not None and 200 <= http_status <= 299


def answered(http_status: int | None) -> bool:
    return http_status is not None


def fetch(
    urls: DataFrame,
    transport,
    folder: str,
    partitions: int = 8,
    timeout: float = TIMEOUT_SECONDS,
    attempt: str = "attempt",
    final: Callable[[int | None], bool] = answered,
) -> DataFrame:
    """One GET per distinct URL, spread over ``partitions`` tasks.

    Responses are stored under ``folder``.  Those with a ``final`` status stay: their URL is
    not requested again.  Others hold for the named ``attempt``, so that a repeated task
    does not ask twice and another attempt does.  This module and the transport's are shipped
    with the task by value, so executors do not need this package installed.
    """
    for module in {__name__, type(transport).__module__}:
        cloudpickle.register_pickle_by_value(sys.modules[module])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stored, failed = StoredResponses(folder), StoredResponses(f"{folder}/{attempt}")
        for batch in batches:
            for url in batch["url"]:
                response = stored.get(url) or failed.get(url)
                if response is None:
                    status, body, failure = transport.get(url, timeout)
                    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
                    response = {"url": url, "http_status": status, "body": body, "failure": failure}
                    response["fetched_at"] = now.isoformat(sep=" ")
                    (stored if final(status) else failed).put(response)
                yield pd.DataFrame([response]).astype({"http_status": "Int32"})

    distinct = urls.select("url").distinct()
    responses = distinct.repartition(partitions, "url").mapInPandas(run, RESPONSE_SCHEMA)
    return responses.withColumn("fetched_at", F.col("fetched_at").cast("timestamp_ntz"))


def land_responses(responses: DataFrame, folder: str) -> DataFrame:
    """Write the responses once and return the landed copy."""
    responses.write.mode("errorifexists").parquet(folder)
    return responses.sparkSession.read.parquet(folder)


def parse_responses(landed: DataFrame) -> DataFrame:
    """url, http_status, doc (one JSON value of a 2xx body) and error."""
    ok = F.col("http_status").between(200, 299)
    doc = F.when(ok, parse_document(F.col("body")))
    error = (
        F.when(F.col("failure").isNotNull(), F.col("failure"))
        .when(~ok, "http")
        .when(doc.isNull(), "parse")
    )
    landed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return landed.select("url", "http_status", doc.alias("doc"), error.alias("error"))


def rest_json_source(urls: DataFrame, transport, folder: str, partitions: int = 8) -> DataFrame:
    """Fetch, land once under ``folder``, then parse."""
    responses = fetch(urls, transport, f"{folder}/responses", partitions)
    return parse_responses(land_responses(responses, f"{folder}/landed"))
