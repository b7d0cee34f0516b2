"""Offline dry runs of the API client against recorded responses."""

import hmac
import re
import sys
import time
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus
from urllib.parse import parse_qsl, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from panelworks.signing import NONCE_LETTERS, Credentials
from panelworks.sources.paging import Service
from panelworks.sources.rest import PARTICIPANT_PARAMETERS, Endpoint, Transport

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Public demo credentials, valid only for the sandbox.
DEMO_CREDENTIALS = Credentials("demo-client", "démo-secret")

_SANDBOX_URL = "https://panel.example/api/participants"
_CLOCK_TOLERANCE_SECONDS = 300


def sandbox_endpoint(
    connections: int,
    credentials: Credentials = DEMO_CREDENTIALS,
    parameters: Mapping[str, str] | None = None,
    page_parameter: str = "page",
) -> Endpoint:
    """Create a mock endpoint that serves correctly signed requests by ``pull_date`` and page.

    The request rows must include the recorded ``http_status`` and ``body``. Each task then serves its own
    partition of the archive, so no process has to load all of it.
    """
    query_params = {**PARTICIPANT_PARAMETERS, **(parameters or {})}
    return Endpoint(
        _SANDBOX_URL,
        credentials,
        query_params,
        partial(_make_transport, page_parameter),
        page_parameter,
        connections,
    )


@dataclass(frozen=True)
class SandboxService(Service):
    """Lists and serves one pull's ``saved`` pages. The endpoint parameters must include that ``pull_date``."""

    saved: DataFrame

    def listed_pages(self) -> DataFrame:
        return self.saved.select("page")

    def fetch(self, requests: DataFrame) -> DataFrame:
        archive_df = self.saved.select("page", "pull_date", "http_status", "body").hint(
            "merge"
        )
        return super().fetch(requests.join(archive_df, "page", "left"))


def _make_transport(page_parameter: str, saved: pa.RecordBatch) -> Transport:
    pull_dates = saved["pull_date"].to_pylist()
    pages = saved["page"].to_pylist()
    positions = {
        (str(pull_date), str(page)): row_index
        for row_index, (pull_date, page) in enumerate(zip(pull_dates, pages))
    }
    return partial(_handle_request, page_parameter, saved, positions)


def _handle_request(
    page_parameter: str,
    saved: pa.RecordBatch,
    positions: dict[tuple[str, str], int],
    url: str,
) -> tuple[int, str]:
    query = dict(parse_qsl(urlsplit(url).query))
    if not _is_authenticated(query):
        return HTTPStatus.UNAUTHORIZED.value, ""
    row_index = positions.get((query.get("pull_date"), query.get(page_parameter)))
    if row_index is None:
        return HTTPStatus.NOT_FOUND.value, ""
    return saved["http_status"][row_index].as_py(), saved["body"][row_index].as_py()


def _is_authenticated(query: dict[str, str]) -> bool:
    nonce = query.get("nonce", "")
    timestamp = query.get("timestamp", "")
    return (
        query.get("api_key") == DEMO_CREDENTIALS.api_key
        and re.fullmatch(f"[A-Za-z]{{{NONCE_LETTERS}}}", nonce) is not None
        and timestamp.isdecimal()
        and abs(time.time() - int(timestamp)) <= _CLOCK_TOLERANCE_SECONDS
        and hmac.compare_digest(
            query.get("signature", ""),
            DEMO_CREDENTIALS.signature(int(timestamp), nonce),
        )
    )
