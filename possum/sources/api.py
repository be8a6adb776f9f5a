"""Pull exports from the point-of-sale service as a Spark data source.

``pull_exports`` plans one input partition per store and endpoint and the
executors fetch them in parallel: sales (``pos/orders``, CSV) and line items
(``pos/line-items``, JSON) for the last ``days`` UTC days. Each response
becomes one export document row with the same columns as landed documents,
so ``plans.intake`` parses and loads it like an upload.

Credentials never enter Spark options, plans or logs: a provider function
maps a store code to its (location key, integrator key) pair on the
executor, and any error text is scrubbed of both keys and the header built
from them. TLS certificates are verified and every request has a timeout.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import ssl
import sys
import urllib.error
import urllib.parse
import urllib.request
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# Endpoint path and body format per export kind.
ENDPOINTS = {"sales": ("pos/orders", "csv"), "line_items": ("pos/line-items", "json")}
PULL_DAYS = 30
TIMEOUT_SECONDS = 30
SOURCE_NAME = "pos_pull"
SCHEMA = (
    "file_id bigint, file_name string, kind string, channel string, location_name string, "
    "http_status int, received_at timestamp, body string, error string"
)


@dataclass(frozen=True)
class PullRequest:
    store_code: str
    location_name: str
    kind: str
    url: str
    params: dict
    headers: dict


Transport = Callable[[PullRequest], tuple[int, str]]
Credentials = Callable[[str], tuple[str, str]]


def auth_header(location_key: str, integrator_key: str) -> str:
    token = base64.b64encode(f"{location_key}:{integrator_key}".encode("utf-8")).decode("ascii")
    return f"Basic {token}"


def scrub(text: str, secrets: list[str]) -> str:
    """Remove every secret from a message before it is stored or logged."""
    for secret in sorted((s for s in secrets if s), key=len, reverse=True):
        text = text.replace(secret, "***")
    return text


def https_transport(request: PullRequest) -> tuple[int, str]:
    """GET with certificate verification and a timeout; HTTP errors return their status."""
    query = urllib.parse.urlencode(request.params)
    req = urllib.request.Request(f"{request.url}?{query}", headers=request.headers, method="GET")
    context = ssl.create_default_context()
    try:
        with urllib.request.urlopen(req, timeout=TIMEOUT_SECONDS, context=context) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


class _StorePartition(InputPartition):
    def __init__(self, store_code: str, location_name: str, kind: str):
        super().__init__((store_code, location_name, kind))
        self.store_code = store_code
        self.location_name = location_name
        self.kind = kind


class _PullReader(DataSourceReader):
    def __init__(self, options: dict, transport: Transport, credentials: Credentials):
        self.options = options
        self.transport = transport
        self.credentials = credentials

    def partitions(self):
        stores = json.loads(self.options["stores"])
        return [_StorePartition(code, name, kind) for code, name in stores for kind in ENDPOINTS]

    def read(self, partition: _StorePartition) -> Iterator[tuple]:
        end = dt.date.fromisoformat(self.options["end_date"])
        days = int(self.options.get("days", PULL_DAYS))
        path, fmt = ENDPOINTS[partition.kind]
        received = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        name = f"api/{partition.store_code.lower()}_{partition.kind}_{received:%Y%m%d%H%M%S}.{fmt}"
        file_id = zlib.crc32(name.encode("utf-8")) | (1 << 40)
        secrets: list[str] = []
        try:
            location_key, integrator_key = self.credentials(partition.store_code)
            header = auth_header(location_key, integrator_key)
            secrets = [location_key, integrator_key, header, header.split(" ", 1)[1]]
            request = PullRequest(
                partition.store_code,
                partition.location_name,
                partition.kind,
                f"{self.options['base_url'].rstrip('/')}/{path}",
                {"startDate": (end - dt.timedelta(days=days)).isoformat(), "endDate": end.isoformat(), "format": fmt},
                {"Authorization": header, "Accept": "text/csv" if fmt == "csv" else "application/json"},
            )
            status, body = self.transport(request)
            error = None if status == 200 else scrub(body, secrets)
            yield (file_id, name, partition.kind, "api", partition.location_name, status, received, error or body, error)
        except Exception as exc:
            yield (file_id, name, partition.kind, "api", partition.location_name, None, received, None,
                   scrub(f"{type(exc).__name__}: {exc}", secrets))


def pull_source(transport: Transport, credentials: Credentials) -> type[DataSource]:
    """A data source class bound to a transport and a credential provider."""

    class PosPullSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return SOURCE_NAME

        def schema(self) -> str:
            return SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return _PullReader(self.options, transport, credentials)

    return PosPullSource


def pull_exports(spark: SparkSession, stores: DataFrame, base_url: str, credentials: Credentials,
                 transport: Transport = https_transport, end_date: dt.date | None = None,
                 days: int = PULL_DAYS) -> DataFrame:
    """Export documents pulled for every store of ``stores`` (store_code, location_name).

    The store list is planning metadata (one partition per store and
    endpoint), so it is read on the driver; the pulls run on executors.
    This module depends only on the standard library and PySpark and is
    shipped to the Python workers by value, so executors need no install.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(pull_source(transport, credentials))
    codes = [(r["store_code"], r["location_name"]) for r in stores.select("store_code", "location_name").collect()]
    end = end_date or dt.datetime.now(dt.timezone.utc).date()
    return (
        spark.read.format(SOURCE_NAME)
        .option("stores", json.dumps(codes))
        .option("base_url", base_url)
        .option("end_date", end.isoformat())
        .option("days", str(days))
        .load()
    )
