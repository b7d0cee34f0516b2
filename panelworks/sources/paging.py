"""Fetch all pages of a paginated API, whether or not the page count is known in advance."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelworks.operators.responses import decode_responses
from panelworks.sources.rest import Endpoint, fetch_pages
from panelworks.workspace import read_saved_results, save


@dataclass(frozen=True)
class Pagination:
    """Pagination options: a ``single`` request without a page number, pages 1 to ``count``, or all pages.

    To discover all pages of a service that doesn't list them, the client keeps fetching until at least
    ``quiet_pages`` consecutive pages are all empty or all contain the same records.
    """

    count: int | None = None
    single: bool = False
    quiet_pages: int = 8

    def __post_init__(self) -> None:
        if (
            self.quiet_pages < 2
            or self.count is not None
            and (self.count < 1 or self.single)
        ):
            raise ValueError(
                "ask for a positive page count or a single request, and for two quiet pages or more"
            )


@dataclass(frozen=True)
class Service:
    """Client for the API at ``endpoint``. Override ``listed_pages`` if the API can list its pages."""

    endpoint: Endpoint

    def listed_pages(self) -> DataFrame | None:
        """Return one row per available ``page``, or None if the service doesn't list its pages."""
        return None

    def fetch(self, requests: DataFrame) -> DataFrame:
        """Return ``page``, ``http_status`` and ``body`` for each request. A null ``page`` is omitted from the URL."""
        return fetch_pages(requests, self.endpoint)


def fetch_all_pages(
    spark: SparkSession, service: Service, paging: Pagination = Pagination()
) -> DataFrame:
    """Return ``page``, ``http_status`` and ``body`` for every page of a pull. Materialize the result before reuse."""
    if paging.single:
        return service.fetch(spark.range(1).selectExpr("int(NULL) AS page")).fillna(
            {"page": 1}
        )
    pages = (
        _build_page_requests(spark, range(1, paging.count + 1))
        if paging.count
        else service.listed_pages()
    )
    return (
        _probe_pages(spark, service, paging.quiet_pages)
        if pages is None
        else service.fetch(pages)
    )


def _probe_pages(
    spark: SparkSession, service: Service, min_identical_pages: int
) -> DataFrame:
    """Fetch growing batches of pages in parallel until the data ends or an invalid response fails the pull.

    The data ends when all pages in a batch are identical: either empty, or holding the records that the
    service repeats past its last page. Only this trailing sequence of identical pages is truncated, keeping
    its first page. Earlier empty or duplicate pages do not stop pagination.
    """
    page, saved_batches = F.col("page"), []
    batch_pages = range(1, 1 + max(min_identical_pages, service.endpoint.connections))
    while True:
        responses = decode_responses(
            service.fetch(_build_page_requests(spark, batch_pages)), "STRING"
        )
        hashed = responses.selectExpr(
            "page", "http_status", "body", "sha2(to_json(records), 256) AS content"
        )
        saved_batch = save(
            hashed,
            unusable=F.min(F.when(F.isnull("content"), page)),
            low=F.min("content"),
            high=F.max("content"),
        )
        saved_batches.append(saved_batch)
        fetched_pages = read_saved_results(saved_batches)
        last_page = saved_batch.metrics["unusable"]
        if not last_page and saved_batch.metrics["low"] == saved_batch.metrics["high"]:
            differing_pages = fetched_pages.filter(
                F.col("content") != saved_batch.metrics["low"]
            )
            last_page = differing_pages.agg(F.zeroifnull(F.max(page)) + 1).first()[0]
        if last_page:
            return fetched_pages.filter(page <= last_page).drop("content")
        batch_pages = range(
            batch_pages.stop,
            batch_pages.stop + max(len(batch_pages), batch_pages.stop // 2),
        )


def _build_page_requests(spark: SparkSession, pages: range) -> DataFrame:
    return spark.range(pages.start, pages.stop).selectExpr("int(id) AS page")
