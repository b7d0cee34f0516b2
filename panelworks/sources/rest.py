"""The signed participant API, read in parallel from the executors."""

import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelworks import signing
from panelworks.operators.joins import skew_aware_join
from panelworks.schemas import INT, STRING, struct
from panelworks.session import limit_arrow_batch_size
from panelworks.workspace import materialize

# Executors receive the client's code with each task, so they need no copy of the package.
cloudpickle.register_pickle_by_value(signing)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Asks for everyone who has joined since the panel began, with their devices.
PARTICIPANT_PARAMETERS = {
    "date_from": "2023-03-31",
    "per_page": "1000",
    "include": "devices",
}

_TIMEOUT_SECONDS = 60
_ANSWER_CHARS_PER_BATCH = 2**20

# Takes a URL; returns the HTTP status and the body.
Transport = Callable[[str], tuple[int, str]]


def http_get(url: str) -> tuple[int, str]:
    try:
        with urlopen(url, timeout=_TIMEOUT_SECONDS) as answer:
            return answer.status, answer.read().decode(
                answer.headers.get_content_charset("utf-8")
            )
    except HTTPError as refusal:
        with refusal:
            return refusal.code, refusal.read().decode(errors="replace")


def over_http(requests: pa.RecordBatch) -> Transport:
    return http_get


@dataclass(frozen=True)
class Endpoint:
    """Where and how to ask. ``connect`` opens the transport for one task's batch of requests."""

    url: str
    credentials: signing.Credentials
    parameters: Mapping[str, str | None] = field(
        default_factory=PARTICIPANT_PARAMETERS.copy
    )
    connect: Callable[[pa.RecordBatch], Transport] = over_http
    page_parameter: str = "page"
    connections: int = 8
    attempts: int = 3
    backoff_seconds: float = 1.0

    def get(
        self, transport: Transport, parameters: Mapping[str, object]
    ) -> tuple[int, str]:
        """Send one request. If no answer comes at all, sign it afresh and send it again."""
        named = {
            self.page_parameter if name == "page" else name: value
            for name, value in parameters.items()
        }
        given = {
            name: value
            for name, value in {**self.parameters, **named}.items()
            if value is not None
        }
        for attempt in range(self.attempts):
            time.sleep(self.backoff_seconds * (2**attempt - 1))
            query = urlencode({**given, **self.credentials.sign()})
            try:
                return transport(f"{self.url}?{query}")
            except (OSError, HTTPException, ValueError) as error:
                # Only the type is kept: the error's text may quote the signed URL.
                cause = type(error).__name__
        raise ConnectionError(
            f"no answer from {self.url} in {self.attempts} attempts: {cause}"
        )


def fetch_pages(
    requests: DataFrame, endpoint: Endpoint, parameters: Sequence[str] = ("page",)
) -> DataFrame:
    """One signed GET per row, carrying its ``parameters`` columns: those, ``http_status`` and ``body``.

    Every action on the result asks again, with new signatures; save it before using it twice.
    """
    limit_arrow_batch_size(requests.sparkSession)
    names = list(parameters)

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _fetch_response_batches(
                batch.select(names), endpoint, endpoint.connect(batch)
            )

    schema = struct(requests.select(names).schema, http_status=INT, body=STRING)
    return requests.repartition(endpoint.connections, *names).mapInArrow(fetch, schema)


def _fetch_response_batches(
    asked: pa.RecordBatch, endpoint: Endpoint, transport: Transport
) -> Iterator[pa.RecordBatch]:
    """Every row of ``asked`` with its whole answer. Pages vary widely in length, so batches end by size, not count."""
    statuses, bodies, chars = [], [], 0
    for sent, request in enumerate(asked.to_pylist(), 1):
        status, body = endpoint.get(transport, request)
        statuses.append(status)
        bodies.append(body)
        chars += len(body or "")
        if chars >= _ANSWER_CHARS_PER_BATCH or sent == asked.num_rows:
            answered = asked.slice(sent - len(bodies), len(bodies))
            answered = answered.append_column(
                "http_status", pa.array(statuses, pa.int32())
            )
            yield answered.append_column("body", pa.array(bodies, pa.string()))
            statuses, bodies, chars = [], [], 0


@dataclass(frozen=True)
class ScanResults:
    """``outcomes`` has a row per scan; ``pages`` has the pages of the scans that succeeded."""

    outcomes: DataFrame
    pages: DataFrame


def run_scans(
    requests: DataFrame, endpoint: Endpoint, scan_by: Sequence[str]
) -> ScanResults:
    """Fetch every ``page`` of every scan once. A single answer other than 200 fails its whole scan."""
    answers = materialize(fetch_pages(requests, endpoint, [*scan_by, "page"]))
    refused_page = F.when(F.col("http_status") != HTTPStatus.OK.value, F.col("page"))
    tallies = answers.groupBy(*scan_by).agg(
        F.count("*").alias("pages"),
        F.count(refused_page).alias("refused_pages"),
        F.min(refused_page).alias("failed_page"),
        F.min_by("http_status", refused_page).alias("failed_status"),
    )
    # Once saved, the outcomes are known to be small, and the bodies needn't be shuffled to meet them.
    outcomes = materialize(tallies)
    whole = skew_aware_join(
        answers, outcomes.filter("refused_pages > 0"), scan_by, "left_anti"
    )
    return ScanResults(outcomes, whole.select(*scan_by, "page", "body"))
