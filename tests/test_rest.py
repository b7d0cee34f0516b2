"""Tests for the REST API client. All credentials and URLs are synthetic."""

import io
import json
from datetime import date
from email.message import Message
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from panelworks.functions.hmac import hmac_sha256
from panelworks.plans import api
from panelworks.schemas import DATE, INT, STRING, struct
from panelworks.signing import Credentials
from panelworks.sources import rest
from panelworks.sources.paging import Pagination, Service, fetch_all_pages
from panelworks.sources.parquet import ParquetTable
from panelworks.sources.rest import Endpoint, fetch_pages, run_scans
from panelworks.sources.sandbox import DEMO_CREDENTIALS, sandbox_endpoint
from tests.compare import frame, rows

URL = "https://panel.example/api"
SAVED_RESPONSE_SCHEMA = struct(pull_date=DATE, page=INT, http_status=INT, body=STRING)
PULL_DATE = date(2024, 3, 20)
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MB = 2**20


def parse_query_params(url):
    return dict(parse_qsl(urlsplit(url).query))


@pytest.mark.parametrize(
    ("key", "message", "expected"),
    [
        (
            b"Jefe",
            "what do ya want for nothing?",
            "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843",
        ),
        (
            b"\xaa" * 131,
            "Test Using Larger Than Block-Size Key - Hash Key First",
            "60e431591ee0b67f0d8a26aacbf5b77f8e0bc6213728c5140546040f0ee37f54",
        ),
    ],
    ids=["short key", "long key"],
)
def test_hmac_sha256_matches_rfc_4231_vectors(spark, key, message, expected):
    assert rows(
        spark.range(1).select(hmac_sha256(spark, key, F.lit(message).cast("binary")))
    ) == [(expected,)]


def test_requests_are_signed_individually_and_distributed_across_partitions(spark):
    endpoint = Endpoint(
        URL,
        DEMO_CREDENTIALS,
        connect=lambda batch: lambda url: (200, url),
        connections=4,
    )
    responses_df = fetch_pages(spark.range(1, 301).toDF("page"), endpoint).withColumn(
        "task", F.spark_partition_id()
    )
    responses = responses_df.collect()
    sent_queries = [parse_query_params(response.body) for response in responses]

    assert len({response.task for response in responses}) == 4
    assert sorted(int(query["page"]) for query in sent_queries) == list(range(1, 301))
    assert len({query["nonce"] for query in sent_queries}) == 300
    for query in sent_queries:
        assert (query["date_from"], query["per_page"], query["include"]) == (
            "2023-03-31",
            "1000",
            "devices",
        )
        assert query["signature"] == DEMO_CREDENTIALS.signature(
            int(query["timestamp"]), query["nonce"]
        )


@pytest.mark.parametrize(("own_limit", "most_mb"), [(None, 9), ("2m", 3)])
def test_input_arrow_batch_size_is_bounded_for_wide_requests(spark, own_limit, most_mb):
    session = spark.newSession()
    if own_limit:
        session.conf.set(ARROW_BATCH_BYTES_KEY, own_limit)
    requests_df = session.range(60).selectExpr(
        "id AS page", "rpad(string(id), 500000, 'x') AS body"
    )
    endpoint = Endpoint(
        URL,
        DEMO_CREDENTIALS,
        connect=lambda batch: lambda _: (200, str(batch.nbytes)),
        connections=1,
    )
    pages, batch_sizes = zip(*rows(fetch_pages(requests_df, endpoint), "page", "body"))
    assert list(pages) == list(range(60))
    assert max(map(int, batch_sizes)) < most_mb * MB


def test_large_responses_are_flushed_in_bounded_batches_without_truncation(
    spark, monkeypatch
):
    bodies = ["x" * 2 * MB, None, "", *(f"{page:é<200000}" for page in range(70)), None]
    expected = [
        {"page": page, "http_status": 200 + page, "body": body}
        for page, body in enumerate(bodies)
    ]

    def transport(url):
        page = int(parse_query_params(url)["page"])
        return 200 + page, bodies[page]

    requests_df = spark.range(len(bodies)).toDF("page")
    request_batch = pa.record_batch({"page": range(len(bodies))})
    monkeypatch.setattr(
        type(requests_df),
        "mapInArrow",
        lambda _, func, schema: list(func(iter([request_batch]))),
    )
    batches = fetch_pages(
        requests_df, Endpoint(URL, DEMO_CREDENTIALS, connect=lambda batch: transport)
    )
    assert max(batch.nbytes for batch in batches) < 3 * MB
    assert pa.Table.from_batches(batches).to_pylist() == expected


def test_retries_use_new_signature_and_error_omits_it():
    sent_queries = []

    def failing_transport(url):
        sent_queries.append(parse_query_params(url))
        raise OSError(f"cannot open {url}")

    endpoint = Endpoint(URL, Credentials("client", "hunter2"), backoff_seconds=0)
    with pytest.raises(ConnectionError) as exc_info:
        endpoint.get(failing_transport, {"page": 1})
    assert len({query["nonce"] for query in sent_queries}) == endpoint.attempts
    assert "signature" not in str(exc_info.value) and exc_info.value.__context__ is None
    assert "hunter2" not in repr(endpoint)


def test_http_get_returns_status_and_body_for_success_and_error(monkeypatch):
    def fake_urlopen(url, timeout):
        if url.endswith("refused"):
            raise HTTPError(url, 503, "busy", Message(), io.BytesIO(b"later"))
        return addinfourl(io.BytesIO("é".encode()), Message(), url, 200)

    monkeypatch.setattr(rest, "urlopen", fake_urlopen)
    assert [rest.http_get(f"{URL}/{path}") for path in ("fine", "refused")] == [
        (200, "é"),
        (503, "later"),
    ]


@pytest.mark.parametrize(
    "credentials",
    [
        Credentials("demo-client", "demo-secret"),
        Credentials("other-client", "démo-secret"),
    ],
)
def test_sandbox_rejects_invalid_credentials(spark, credentials):
    scans = run_scans(
        frame(spark, SAVED_RESPONSE_SCHEMA, (PULL_DATE, 1, 200, "{}")),
        sandbox_endpoint(2, credentials),
        ["pull_date"],
    )
    assert rows(scans.outcomes, "failed_status") == [(401,)]
    assert rows(scans.pages) == []


def test_failed_scans_are_reported_with_their_status(spark, messy_dir, tmp_path):
    api.signed_rest_scan(spark, messy_dir, tmp_path)
    failed_df = ParquetTable(spark, tmp_path / "failed_scans").read()
    assert rows(failed_df, "pull_date", "failed_page", "failed_status") == [
        (date(2024, 3, 7), 3, 503)
    ]


def create_fake_service(handler, **options):
    """Create a fake service that responds with the status and records returned by ``handler(query)``."""

    def transport(url):
        status, records = handler(dict(parse_qsl(urlsplit(url).query)))
        return status, json.dumps({"participants": records, "asked": url})

    return Service(
        Endpoint(
            URL,
            DEMO_CREDENTIALS,
            connect=lambda batch: transport,
            connections=2,
            **options,
        )
    )


@pytest.mark.parametrize(
    ("answer", "last_page", "last_status"),
    [
        pytest.param(
            lambda page: (200, [{"id": page}] if page <= 9 else []),
            10,
            200,
            id="nine pages",
        ),
        pytest.param(lambda page: (200, []), 1, 200, id="no records"),
        pytest.param(
            lambda page: (200 if page != 3 else 500, [{"id": page}]),
            3,
            500,
            id="refusal",
        ),
        pytest.param(
            lambda page: (200, [{"id": 1}, {"id": 2}]), 1, 200, id="page number ignored"
        ),
        pytest.param(
            lambda page: (200, [{"id": min(page, 11)}]),
            11,
            200,
            id="last page repeated",
        ),
        pytest.param(
            lambda page: (200, [{"id": page}] * (page in (2, 9, 17))),
            18,
            200,
            id="empty pages between",
        ),
        pytest.param(
            lambda page: (200, [{"id": page % 2}] * (page <= 6)),
            7,
            200,
            id="first page again",
        ),
        pytest.param(
            lambda page: (200, [{"id": None, "tags": page}] * (page <= 20)),
            21,
            200,
            id="null ids",
        ),
    ],
)
def test_pagination_stops_only_when_no_new_records_follow(
    spark, answer, last_page, last_status
):
    responses_df = fetch_all_pages(
        spark, create_fake_service(lambda query: answer(int(query["page"])))
    )
    expected = [(page, 200) for page in range(1, last_page)] + [
        (last_page, last_status)
    ]
    assert rows(responses_df, "page", "http_status") == expected


@pytest.mark.parametrize(
    ("paging", "asked"),
    [(Pagination(count=2), ["1", "2"]), (Pagination(single=True), [None])],
)
def test_pagination_and_query_parameters_are_configurable(spark, paging, asked):
    parameters = {"date_from": "2024-01-01", "per_page": "5", "include": None}
    service = create_fake_service(
        lambda query: (200, []), parameters=parameters, page_parameter="p"
    )
    responses = rows(fetch_all_pages(spark, service, paging), "page", "body")
    sent_queries = [
        parse_query_params(json.loads(body)["asked"]) for _, body in responses
    ]
    assert [page for page, _ in responses] == [1, 2][: len(asked)] and [
        query.get("p") for query in sent_queries
    ] == asked
    assert all(
        query["per_page"] == "5" and not {"page", "include"} & query.keys()
        for query in sent_queries
    )


def test_signature_audit_does_not_leak_key_in_query_plan(spark, messy_dir, capsys):
    api.request_signature_audit(spark, messy_dir).explain(extended=True)
    plan = capsys.readouterr().out.lower()
    encoded_keys = [
        bytes(byte ^ pad for byte in DEMO_CREDENTIALS.key).hex()
        for pad in (0, 0x36, 0x5C)
    ]
    assert not any(text in plan for text in (DEMO_CREDENTIALS.secret, *encoded_keys))
