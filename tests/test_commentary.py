"""Tests for commentary requests and responses. The service, API key and responses are fake."""

import io
import json
import urllib.request
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import urlparse

from barwise.jobs import sql_statements
from barwise.models.commentary import (
    NO_MODEL_MESSAGE,
    ChatCompletionsClient,
    generate_commentaries,
)
from barwise.operators import briefings, summary
from barwise.plans import dashboard
from barwise.sources.workspace import materialise
from tests.awkward import NOW, write_tables
from tests.support import (
    assert_same_rows,
    make_bar_rows,
    make_histories_df,
    make_members_df,
    run_sql,
)

SQL = sql_statements()


def test_requests_contain_digest_and_are_written_as_json(spark, awkward_dir, tmp_path):
    requests = dashboard.commentary_requests(
        spark, awkward_dir, output_dir=str(tmp_path)
    )
    columns = ["watchlist_id", "digest"]
    assert_same_rows(
        requests.select(columns),
        run_sql(SQL["metrics_digest"], awkward_dir).select(columns),
    )

    files = (Path(urlparse(uri).path) for uri in requests.inputFiles())
    documents = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    bodies = {document["watchlist_id"]: document["body"] for document in documents}
    for row in requests.collect():
        assert (
            row["heading_date"] == "03 Jul 2025"
            and row["digest"] in row["user_message"]
        )
        assert bodies[row["watchlist_id"]] == {
            "messages": [
                {"role": "system", "content": row["system_message"]},
                {"role": "user", "content": row["user_message"]},
            ],
            "max_tokens": 400,
            "temperature": 0.3,
        }


def test_missing_model_returns_no_model_status_and_fallback_text(spark, awkward_dir):
    briefing_rows = (
        run_sql(SQL["watchlist_briefing"], awkward_dir)
        .sort_by("watchlist_id")
        .to_pylist()
    )
    commentary_rows = sorted(dashboard.market_commentary(spark, awkward_dir).collect())
    for row, briefing in zip(commentary_rows, briefing_rows, strict=True):
        assert (row["status"], row["written_by"], row["commentary"]) == (
            "no_model",
            None,
            None,
        )
        assert (
            row["heading"].endswith("03 Jul 2025") and row["error"] == NO_MODEL_MESSAGE
        )
        assert (
            f"bullish on {briefing['n_bullish']} of {briefing['n_stocks']} "
            in row["fallback_text"]
        )
        assert (
            f"{briefing['n_overbought']} overbought, {briefing['n_oversold']}"
            in row["fallback_text"]
        )
        assert len(row["fallback_text"].split()) <= briefings.MAX_WORDS


def test_job_retries_only_transient_errors(spark, tmp_path):
    class FailOnceClient:
        name = "made-up-model"

        def __init__(self):
            self.seen = set()

        def __call__(self, request):
            prompt = request["messages"][1]["content"]
            status_code = (
                503 if "BUSY" in prompt else 401 if "DENIED" in prompt else None
            )
            if status_code and prompt not in self.seen:
                self.seen.add(prompt)
                raise HTTPError(
                    "https://models.invalid/chat", status_code, "refused", None, None
                )
            return "A calm day."

    tickers = ["FINE", "BUSY", "DENIED"]
    tables = {
        "price_bars": make_bar_rows(dict.fromkeys(tickers, [1])),
        "watchlist_members": [(n, ticker, 1) for n, ticker in enumerate(tickers)],
    }
    result_df = dashboard.market_commentary(
        spark, write_tables(tmp_path, tables), writer=FailOnceClient()
    )
    assert result_df.orderBy("watchlist_id").select(
        "status", "commentary", "error"
    ).collect() == [
        ("ok", "A calm day.", None),
        ("ok", "A calm day.", None),
        ("failed", None, "HTTPError: HTTP Error 401: refused"),
    ]


def test_calls_are_retried_and_rerun_resends_only_failed_requests(spark):
    class FlakyClient:
        name = "unreliable"

        def __init__(self):
            self.seen = set()

        def __call__(self, request):
            prompt = request["messages"][1]["content"]
            if "DOWN" in prompt or prompt not in self.seen:
                self.seen.add(prompt)
                raise TimeoutError("no answer")
            return "" if "MUTE" in prompt else " A calm day. "

    class RecoveredClient(FlakyClient):
        def __call__(self, request):
            return "Back."

    summary_df = summary.summary_table(
        make_histories_df(spark, {"FINE": [1], "DOWN": [1], "MUTE": [1]})
    )
    members = make_members_df(spark, ["FINE"], ["DOWN"], ["MUTE"])
    requests = briefings.commentary_requests(summary_df, members, NOW)
    responses = materialise(
        generate_commentaries(requests, FlakyClient(), retry_seconds=0)
    )
    assert responses.orderBy("watchlist_id").select(
        "status", "commentary", "error"
    ).collect() == [
        ("ok", "A calm day.", None),
        ("failed", None, "TimeoutError: no answer"),
        ("failed", None, "The reply was empty."),
    ]

    rerun_df = generate_commentaries(
        requests, RecoveredClient(), earlier=responses
    ).orderBy("watchlist_id")
    assert [row["commentary"] for row in rerun_df.collect()] == [
        "A calm day.",
        "Back.",
        "Back.",
    ]


def test_chat_client_posts_request_with_api_key(monkeypatch):
    sent_requests = []

    def fake_urlopen(request, timeout):
        sent_requests.append(request)
        return io.BytesIO(b'{"choices": [{"message": {"content": "A calm day."}}]}')

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # Dummy API key used only by this test.
    monkeypatch.setenv("BARWISE_MODEL_KEY", "made-up-key")
    assert (
        ChatCompletionsClient("https://models.invalid/chat", "small")(
            {"max_tokens": 400}
        )
        == "A calm day."
    )
    assert json.loads(sent_requests[0].data) == {"model": "small", "max_tokens": 400}
    assert sent_requests[0].get_header("Authorization") == "Bearer made-up-key"
