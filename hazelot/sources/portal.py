"""Clients for the open-data portal, backed by live HTTPS requests or a table of recorded responses.

Both download ``(file_name, url)`` links into a landing folder and return one row per link: its
``outcome``, the saved file's ``size_bytes`` and ``sha256``, and the ``error`` if it failed.
A failed download does not affect the others and leaves no partial file.
"""

import http.client
import ssl
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, isnotnull, isnull, when
from pyspark.sql.types import BinaryType, StringType, StructType

from hazelot.operators.tuning import apply_join_hint
from hazelot.schemas import to_arrow_schema, to_ddl
from hazelot.session import materialize
from hazelot.sources.filesystem import (
    COPY_BUFFER_BYTES,
    Storage,
    child_uri,
    is_valid_file_name,
    qualify_path,
)
from hazelot.sources.landing import INVALID_FILE_NAME_ERROR, write_file_atomically

Result = TypeVar("Result")

# HTTP status codes for which a retry may succeed.
TRANSIENT_STATUSES = frozenset({408, 425, 429, 500, 502, 503, 504})

_DOWNLOAD_ERRORS = (OSError, ValueError, http.client.HTTPException)
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_DOWNLOAD_RESULT_SCHEMA = {
    "file_name": "string",
    "url": "string",
    "size_bytes": "bigint",
    "sha256": "string",
    "error": "string",
}


class Portal(Protocol):
    """Interface for downloading files from a portal."""

    def download_files(self, links: DataFrame, folder: str) -> DataFrame:
        """Download each link to ``folder`` under its file name and return one result row per link."""


@dataclass(frozen=True)
class HttpPortal:
    """A live portal client that verifies certificates, checks status codes and retries transient failures.

    Requests run in ``connections`` tasks, which limits the load on the portal regardless of cluster size.
    Links are untrusted, so only the allowed ``schemes`` are followed, including in redirects.
    ``handlers`` are factories for additional urllib handlers, e.g. for authentication.
    """

    timeout_seconds: float = 60
    attempts: int = 4
    backoff_seconds: float = 2
    connections: int = 16
    schemes: Sequence[str] = ("https",)
    ca_file: str | None = None
    handlers: Sequence[Callable[[], urllib.request.BaseHandler]] = ()

    def fetch_pages(self, urls: DataFrame) -> DataFrame:
        """Fetch each row's ``url`` and add the response ``body``, or a null body and the ``error`` on failure."""
        schema = (
            StructType(list(urls.schema))
            .add("body", BinaryType())
            .add("error", StringType())
        )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            opener = self.opener()
            for batch in batches:
                for index, url in enumerate(batch["url"].to_pylist()):
                    body, error = self.request(opener, url, b"".join)
                    response_columns = [
                        pa.array([body], pa.binary()),
                        pa.array([error], pa.string()),
                    ]
                    yield pa.record_batch(
                        [*batch.slice(index, 1).columns, *response_columns],
                        schema.names,
                    )

        return materialize(
            urls.repartition(self.connections).mapInArrow(fetch_partition, schema)
        )

    def download_files(self, links: DataFrame, folder: str) -> DataFrame:
        """Stream each response body to ``folder``, so files do not need to fit in memory."""
        folder = qualify_path(links.sparkSession, folder)

        def download_partition(
            batches: Iterator[pa.RecordBatch], staging_folder: str
        ) -> Iterator[pa.RecordBatch]:
            opener, storage = self.opener(), Storage()
            for batch in batches:
                rows = batch.to_pylist()
                for row in rows:
                    if row["error"] is None:
                        save = partial(
                            write_file_atomically,
                            storage,
                            child_uri(folder, row["file_name"]),
                            staging_folder,
                        )
                        result, row["error"] = self.request(opener, row["url"], save)
                        row["size_bytes"], row["sha256"] = result or (None, None)
                yield pa.RecordBatch.from_pylist(
                    rows, to_arrow_schema(_DOWNLOAD_RESULT_SCHEMA)
                )

        return _run_downloads(
            _validate_file_names(links).repartition(self.connections),
            folder,
            download_partition,
        )

    def opener(self) -> urllib.request.OpenerDirector:
        """Build a urllib opener that supports only the allowed schemes."""
        scheme_handlers = {
            "https": lambda: urllib.request.HTTPSHandler(context=self.tls_context()),
            "http": urllib.request.HTTPHandler,
            "file": urllib.request.FileHandler,
        }
        common_handlers = [
            urllib.request.ProxyHandler,
            urllib.request.UnknownHandler,
            urllib.request.HTTPRedirectHandler,
            urllib.request.HTTPDefaultErrorHandler,
            urllib.request.HTTPErrorProcessor,
        ]
        opener = urllib.request.OpenerDirector()
        for factory in [
            *self.handlers,
            *(scheme_handlers[scheme] for scheme in self.schemes),
            *common_handlers,
        ]:
            opener.add_handler(factory())
        return opener

    def tls_context(self) -> ssl.SSLContext:
        """Create a TLS context that verifies the certificate and hostname."""
        return ssl.create_default_context(cafile=self.ca_file)

    def request(
        self,
        opener: urllib.request.OpenerDirector,
        url: str,
        consume: Callable[[Iterator[bytes]], Result],
    ) -> tuple[Result | None, str | None]:
        """Stream the body at ``url`` to ``consume``, with retries. Return its result or the last attempt's error."""
        for attempt in range(1, self.attempts + 1):
            try:
                return consume(self._body(opener, url)), None
            except _DOWNLOAD_ERRORS as exc:
                if attempt == self.attempts or not _is_transient(exc):
                    return None, f"{type(exc).__name__}: {exc}"
                time.sleep(self.backoff_seconds * 2 ** (attempt - 1))
        raise ValueError("attempts must be at least 1")

    def _body(self, opener: urllib.request.OpenerDirector, url: str) -> Iterator[bytes]:
        with opener.open(
            urllib.parse.quote(url, _URL_SAFE_CHARS), timeout=self.timeout_seconds
        ) as response:
            if response.status not in (200, None):
                raise urllib.error.HTTPError(
                    url, response.status, "not a whole file", response.headers, None
                )
            size = 0
            while chunk := response.read(COPY_BUFFER_BYTES):
                size += len(chunk)
                yield chunk
            if size < int(response.headers.get("Content-Length", size)):
                raise ConnectionError(f"the answer broke off after {size} bytes")


@dataclass(frozen=True)
class RecordedPortal:
    """A portal that replays responses recorded by a crawler, with one ``(url, status, body)`` row per URL."""

    responses: DataFrame

    def download_files(self, links: DataFrame, folder: str) -> DataFrame:
        """Save the body of each link with an HTTP 200 response. Bodies are not shuffled when ``links`` is small."""
        folder, status = qualify_path(links.sparkSession, folder), col("status")
        http_error = when(status.isNull(), "no answer").when(
            status != 200, format_string("HTTP %d", status)
        )
        validated = _validate_file_names(links).join(
            self.responses.select("url", "status"), "url", "left"
        )
        validated = materialize(
            validated.select(
                "file_name", "url", coalesce("error", http_error).alias("error")
            )
        )
        bodies = self.responses.select("url", "body").join(
            apply_join_hint(validated.filter(isnull("error"))), "url"
        )
        link_responses = bodies.unionByName(
            validated.filter(isnotnull("error")), allowMissingColumns=True
        )

        def save_partition(
            batches: Iterator[pa.RecordBatch], staging_folder: str
        ) -> Iterator[pa.RecordBatch]:
            storage = Storage()
            for batch in batches:
                rows = batch.to_pylist()
                for row in rows:
                    if row["error"] is None:
                        uri = child_uri(folder, row["file_name"])
                        row["size_bytes"], row["sha256"] = write_file_atomically(
                            storage, uri, staging_folder, [row["body"]]
                        )
                yield pa.RecordBatch.from_pylist(
                    rows, to_arrow_schema(_DOWNLOAD_RESULT_SCHEMA)
                )

        return _run_downloads(link_responses, folder, save_partition)


def _validate_file_names(links: DataFrame) -> DataFrame:
    name_error = when(~is_valid_file_name(col("file_name")), INVALID_FILE_NAME_ERROR)
    return links.select("file_name", "url", name_error.alias("error"))


def _run_downloads(links: DataFrame, folder: str, download: Callable) -> DataFrame:
    outcome = (
        when(col("error").isNull(), "downloaded").otherwise("failed").alias("outcome")
    )
    with Storage().draft_folder(folder) as staging_folder:
        results = links.mapInArrow(
            partial(download, staging_folder=staging_folder),
            to_ddl(_DOWNLOAD_RESULT_SCHEMA),
        )
        return materialize(
            results.select("file_name", "url", outcome, "size_bytes", "sha256", "error")
        )


def _is_transient(exc: Exception) -> bool:
    if isinstance(exc, urllib.error.HTTPError):
        return exc.code in TRANSIENT_STATUSES
    cause = exc.reason if isinstance(exc, urllib.error.URLError) else exc
    non_retryable_errors = (
        ssl.SSLCertVerificationError,
        http.client.InvalidURL,
        FileNotFoundError,
        ValueError,
    )
    return isinstance(cause, Exception) and not isinstance(cause, non_retryable_errors)
