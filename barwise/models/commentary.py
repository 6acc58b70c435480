"""Generate commentary for each watchlist by calling a language model from Spark tasks."""

import json
import os
import time
import urllib.request
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from typing import Any, Protocol
from urllib.error import HTTPError

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators.briefings import build_request_body
from barwise.operators.panel import union_all

# Commentary heading, formatted with the date.
HEADING_TEMPLATE = "Daily Market Commentary — %s"

NO_MODEL_MESSAGE = "No language model is configured."

# HTTP client errors that may be transient: Request Timeout and Too Many Requests.
_RETRYABLE_CLIENT_ERRORS = (408, 429)
_RESPONSE_SCHEMA = "STRUCT<commentary: STRING, error: STRING>"


class ChatClient(Protocol):
    """A callable that handles chat requests. It is sent to executors, so it must be picklable."""

    name: str

    def __call__(self, request: dict[str, Any]) -> str:
        """Return the response to a request with ``messages``, ``max_tokens`` and ``temperature``."""


@dataclass(frozen=True)
class ChatCompletionsClient:
    """A client for the model ``name`` at the chat-completions endpoint ``url``.

    The API key is read from the executor's environment at call time, so it never appears in a
    query plan, table or log.
    """

    url: str
    name: str
    key_variable: str = "BARWISE_MODEL_KEY"
    timeout_seconds: float = 60

    def __call__(self, request: dict[str, Any]) -> str:
        body = json.dumps({"model": self.name, **request}).encode()
        http_request = urllib.request.Request(
            self.url, body, {"Content-Type": "application/json"}
        )
        if api_key := os.environ.get(self.key_variable, "").strip():
            http_request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urllib.request.urlopen(
            http_request, timeout=self.timeout_seconds
        ) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def is_retryable(exc: Exception) -> bool:
    """Return whether the exception is a network or service error worth retrying."""
    if isinstance(exc, HTTPError):
        return exc.code >= 500 or exc.code in _RETRYABLE_CLIENT_ERRORS
    return isinstance(exc, OSError | HTTPException)


def generate_commentaries(
    requests: DataFrame,
    client: ChatClient | None,
    earlier: DataFrame | None = None,
    max_attempts: int = 3,
    retry_seconds: float = 1,
    threads_per_task: int = 4,
) -> DataFrame:
    """Return each request's ``heading`` and ``commentary``, or the ``error`` from its last attempt.

    ``status`` is ``ok`` for a non-empty response, ``no_model`` if there is no client, and ``failed``
    otherwise. A failed call does not affect the others. Calls cost money and are non-deterministic,
    so persist the result before using it more than once, and pass it as ``earlier`` to reuse its
    successful responses.
    """

    def call_with_retries(body: str) -> dict[str, str]:
        error = "No call was made."
        for attempt in range(max_attempts):
            time.sleep(retry_seconds * (2**attempt - 1))
            try:
                if response := client(json.loads(body)).strip():
                    return {"commentary": response}
                error = "The reply was empty."
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
                if not is_retryable(exc):
                    break
        return {"error": error}

    @F.arrow_udf(_RESPONSE_SCHEMA)
    def call_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        response_type = pa.struct({"commentary": pa.string(), "error": pa.string()})
        with ThreadPoolExecutor(threads_per_task) as pool:
            for bodies in batches:
                yield pa.array(
                    pool.map(call_with_retries, bodies.to_pylist()), response_type
                )

    pending = requests.select(
        "watchlist_id",
        F.format_string(HEADING_TEMPLATE, "heading_date").alias("heading"),
        F.lit(client and client.name).cast("string").alias("written_by"),
        F.to_json(build_request_body()).alias("body"),
    ).withColumn("request_hash", F.sha2("body", 256))
    request_keys = ["watchlist_id", "heading", "written_by", "request_hash"]
    reused = []
    if earlier is not None:
        # Without a client, fall back to previous responses from any model.
        join_keys = [name for name in request_keys if client or name != "written_by"]
        succeeded = earlier.where(F.col("status") == "ok")
        reused = [succeeded.join(pending, join_keys, "semi")]
        pending = pending.join(succeeded, join_keys, "anti")
    if client is None:
        defaults = {"status": "no_model", "commentary": None, "error": NO_MODEL_MESSAGE}
        default_columns = (
            F.lit(value).cast("string").alias(name) for name, value in defaults.items()
        )
        return union_all([pending.select(*request_keys, *default_columns), *reused])

    # Requests are small but slow, so partition by row count rather than data size. The UDF is
    # marked as non-deterministic so that the optimiser does not duplicate the call.
    partitioned = pending.repartition(
        requests.sparkSession.sparkContext.defaultParallelism
    )
    responses = partitioned.withColumn("reply", call_model.asNondeterministic()("body"))
    status = F.when(F.col("reply.error").isNull(), "ok").otherwise("failed")
    return union_all(
        [responses.select(*request_keys, status.alias("status"), "reply.*"), *reused]
    )
