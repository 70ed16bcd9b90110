"""Landing responses of a remote catalog service.

Requests are a DataFrame, one row per call. A service answers them in one Spark
job: either each task calls the caller's ``fetch(url) -> (status, body)`` for its
rows, or the calls of an earlier collection are replayed from their log. Answers go
to a landing log, some requests at a time. A later run asks only for what the log
lacks, so a stop costs at most the requests that were under way, and jobs that
read the log never call the service.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.latest import latest_by
from marketlens.plans.catalog import search_request_grid
from marketlens.session import fresh_dir, list_names
from marketlens.sources.responses import landed_responses, search_hits

Fetch = Callable[[str], tuple[int, str | None]]
# Takes requests (with a column ``url``) and adds ``status``, ``body`` and ``fetched_at``.
Service = Callable[[DataFrame], DataFrame]
ANSWER = ["status", "body", "fetched_at"]
DEFAULT_ITEM_BASE = "https://catalog.example/items/"
# Seconds before each further attempt; the service is called once more than there are waits.
WAITS = (2.0, 4.0, 8.0, 16.0, 30.0)


def fetch_patiently(fetch: Fetch, url: str, waits: Sequence[float] = WAITS) -> tuple[int | None, str | None]:
    """Status and body of ``url``. A call that fails, or whose status says that
    the service is busy (429) or broken (500 and above), is made again after
    each of ``waits``; the last answer counts."""
    for wait in [*waits, None]:
        try:
            status, body = fetch(url)
        except Exception as error:
            status, body = None, f"fetch failed: {error}"
        if wait is None or (status is not None and status != 429 and status < 500):
            break
        time.sleep(wait)
    return status, body


def calling(fetch: Fetch, waits: Sequence[float] = WAITS, concurrency: int | None = None) -> Service:
    """A service that tasks call through ``fetch``, with further attempts after
    ``waits`` and at most ``concurrency`` callers at once."""
    def call(batches):
        for pdf in batches:
            statuses, bodies, times = [], [], []
            for url in pdf["url"]:
                status, body = fetch_patiently(fetch, url, waits)
                statuses.append(status)
                bodies.append(body)
                times.append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
            yield pdf.assign(status=pd.array(statuses, dtype="Int32"), body=bodies,
                             fetched_at=pd.to_datetime(times))

    def answer(requests: DataFrame) -> DataFrame:
        n = concurrency or int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        schema = T.StructType(requests.schema.fields + [
            T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
            T.StructField("fetched_at", T.TimestampType())])
        return requests.repartition(n).mapInPandas(call, schema)

    return answer


def is_final(status: Column) -> Column:
    """The service answered, and not that it is busy (429) or broken (500 and above)."""
    return F.coalesce((status != 429) & (status < 500), F.lit(False))


def replaying(recorded: DataFrame, keys: Sequence[str]) -> Service:
    """A service that answers from the log of earlier calls, found by ``keys``: with
    the first final answer of a request, as a patient caller gets it, else with its
    last one. A request that was never made gets no status."""
    order = F.struct("fetched_at", "response_id")
    answer = F.struct(*ANSWER)
    known = recorded.groupBy(*keys).agg(
        F.coalesce(F.min_by(answer, F.when(is_final(F.col("status")), order)), F.max_by(answer, order)).alias("_answer"))
    return lambda requests: requests.join(known, list(keys), "left").select(
        *requests.columns, *[F.col(f"_answer.{name}").alias(name) for name in ANSWER])


def land_missing(requests: DataFrame, keys: Sequence[str], service: Service, log: str, batches: int = 1) -> DataFrame:
    """Ask ``service`` for every request that the log at ``log`` holds no final
    answer to, and return the latest answer to each request.

    ``keys`` name a request; repeated ones are asked for once. Each of ``batches``
    is landed as a whole before the next one begins.
    """
    spark = requests.sparkSession
    wanted = requests.dropDuplicates(list(keys))
    schema = T.StructType(wanted.schema.fields + [
        T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType())])
    missing = wanted
    if list_names(spark, log):
        landed = spark.read.schema(schema).parquet(log).where(is_final(F.col("status")))
        missing = wanted.join(landed.select(*keys), list(keys), "left_anti")
    for i in range(batches):
        part = missing.where(F.pmod(F.hash(*keys), F.lit(batches)) == i) if batches > 1 else missing
        service(part).write.mode("append").parquet(log)
    answers = spark.read.schema(schema).parquet(log)
    rest = [c for c in answers.columns if c not in keys]
    return latest_by(answers.join(wanted.select(*keys), list(keys), "left_semi"), keys, ["fetched_at"], rest)


def search_pages_landing(spark: SparkSession, root: str, fetch: Fetch | None = None, target: str | None = None,
                         waits: Sequence[float] = WAITS, batches: int = 1) -> DataFrame:
    """Land one response per page of each run's search grid: run_stamp, term,
    page_offset, page_number, url, status, body, fetched_at. Without ``fetch`` the
    recorded calls are replayed; with the ``target`` of an earlier run, only pages
    without a final answer are requested."""
    keys = ["run_stamp", "term", "page_offset"]
    recorded = landed_responses(spark, root).where(F.col("endpoint") == "search")
    service = calling(fetch, waits) if fetch else replaying(recorded, keys)
    return land_missing(search_request_grid(spark, root), keys, service, target or fresh_dir(spark, "search-pages"), batches)


def item_details_landing(spark: SparkSession, root: str, fetch: Fetch | None = None, target: str | None = None,
                         base: str = DEFAULT_ITEM_BASE, waits: Sequence[float] = WAITS, batches: int = 1) -> DataFrame:
    """Land the detail document of every distinct hit of each run: run_stamp,
    item_id, url, status, body, fetched_at. An item found under several terms is
    requested once; ``fetch`` and ``target`` are as for search pages."""
    keys = ["run_stamp", "item_id"]
    responses = landed_responses(spark, root)
    requests = search_hits(responses).select(*keys, F.concat(F.lit(base), F.url_encode("item_id")).alias("url"))
    recorded = responses.where(F.col("endpoint") == "item")
    service = calling(fetch, waits) if fetch else replaying(recorded, keys)
    return land_missing(requests, keys, service, target or fresh_dir(spark, "item-details"), batches)
