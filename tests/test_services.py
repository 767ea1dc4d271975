"""Tests for live and recorded services. All providers and responses are synthetic."""

import json
from datetime import date

import pytest

from concilio.plans.box_office.fetching import fetch_reports
from concilio.plans.rates import payloads, weekly
from concilio.plans.rates.queries import live_rate_quotes
from concilio.plans.resolver import enrichment, replies
from concilio.plans.resolver.queries import (
    brand_master_refresh,
    resolver_reply_items,
    resolver_retry_outcomes,
)
from concilio.plans.resolver.requests import wrap_with_prompt
from concilio.plans.viewing.backfill import backfill_ids
from concilio.services.calls import LiveService, RecordedService
from concilio.services.search import LiveSearch
from tests.helpers import write_tables, table, collect_sorted_tuples


class ProviderCallLog:
    """File-backed log of provider calls made on the executors."""

    def __init__(self, path):
        path.touch()
        self._path = path

        def record_call(entry):
            with path.open("a") as file:
                print(json.dumps(entry), file=file)
            return path.read_text().splitlines().count(json.dumps(entry))

        self.note = record_call

    def entries(self):
        return [json.loads(line) for line in self._path.read_text().splitlines()]


@pytest.fixture
def asked(tmp_path):
    return ProviderCallLog(tmp_path / "asked")


def make_live_service(spark, provider, tmp_path, **options):
    return LiveService(
        spark,
        provider,
        str(tmp_path / "calls"),
        **{"sleep": lambda seconds: None, **options},
    )


def make_requests_df(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "request string")


def test_calls_are_rate_limited_retried_and_deduplicated(spark, tmp_path, asked):
    record_call = asked.note
    sleep_log = ProviderCallLog(tmp_path / "waits")

    def provider(request):
        call_count = record_call(request)
        if request == "broken":
            raise ConnectionError("no route")
        return (
            (429, '{"retryDelay": "500s"}')
            if (request, call_count) == ("busy", 1)
            else (200, "[]")
        )

    service = make_live_service(
        spark, provider, tmp_path, max_attempts=2, sleep=sleep_log.note
    )
    service.ask(make_requests_df(spark, "fine", "fine", "busy", "broken"))
    outcomes = collect_sorted_tuples(
        replies.get_batch_outcomes(service),
        "request",
        "outcome",
        "attempts",
        "wait_seconds",
    )
    assert outcomes == [
        ("broken", "retry_failed", 2, 3),
        ("busy", "ok", 2, 500),
        ("fine", "ok", 1, 0),
    ]
    *rate_limit_delays, backoff_delay = sorted(sleep_log.entries())
    assert (
        rate_limit_delays == pytest.approx([60 / 8] * 4, abs=1)
        and 400 < backoff_delay <= 500
    )

    make_live_service(spark, provider, tmp_path, max_attempts=1).ask(
        make_requests_df(spark, "fine", "busy", "broken")
    )
    assert sorted(asked.entries()) == ["broken"] * 3 + ["busy"] * 2 + ["fine"]


def test_replay_caps_attempts_at_six_and_sums_backoff(spark):
    calls = [{"request": "late", "http_status": 429, "reply": '"retryDelay": "0s"'}] * 6
    calls += [
        {"request": "late"},
        {"request": "object", "reply": "{}"},
        {"request": "object"},
        {"request": "object"},
    ]
    calls_df = table(
        spark, "service_calls", calls, service="resolver", http_status=200, reply="[]"
    )
    assert collect_sorted_tuples(
        replies.get_batch_outcomes(RecordedService(calls_df, "resolver"))
    ) == [
        ("late", 1, "retry_failed", None, 6, 2 + 4 + 8 + 16 + 32 + 60),
        ("object", 8, "ok", 9, 2, 1),
    ]


def test_reply_items_are_scoped_to_their_request_and_deduplicated(spark):
    def make_call(cases, reply):
        request = json.dumps(
            [{"id": case_id, "brand_raw": brand} for case_id, brand in cases.items()]
        )
        return {"request": request, "reply": reply}

    calls = [
        make_call(
            {0: "old", 1: "twice"},
            'Sure: [7, {"id": 1, "brand": "A", "confidence": "0.5"}, {"id": 1}]',
        ),
        make_call(
            {1: "silent", 2: "old"},
            '[{"id": 2, "brand": 5, "confidence": "alta"}, {"id": 9, "brand": "stray"}]',
        ),
        make_call({0: "failed"}, "No puedo."),
        {"request": "not a list", "reply": "[]"},
    ]
    calls_df = table(spark, "service_calls", calls, service="resolver", http_status=200)
    answers_df = replies.get_latest_answers(RecordedService(calls_df, "resolver"))
    assert collect_sorted_tuples(
        answers_df, "brand_raw", "outcome", "ai_brand", "ai_advertiser", "confidence"
    ) == [
        ("failed", "retry_failed", "", "unknown", 0.0),
        ("old", "ok", None, None, None),
        ("silent", "ok", None, None, None),
        ("twice", "ok", "A", None, 0.5),
    ]


def test_duplicate_json_key_does_not_invalidate_reply_or_batch(spark, tmp_path):
    call = {
        "request": "[]",
        "reply": '[{"id":0,"brand":"A"},{"id":1,"brand":"B","reason":"x","reason":"y"}]',
    }
    write_tables(
        tmp_path,
        service_calls=table(
            spark, "service_calls", [call], service="resolver", http_status=200
        ),
    )
    items_df = resolver_reply_items(spark.newSession(), str(tmp_path))
    assert collect_sorted_tuples(items_df, "ai_brand", "reason") == [
        ("A", None),
        ("B", "y"),
    ]
    assert collect_sorted_tuples(
        resolver_retry_outcomes(spark.newSession(), str(tmp_path)), "outcome"
    ) == [("ok",)]


def test_quotes_are_parsed_only_from_valid_json(spark):
    valid_reply = '{"success":true,"x":1,"x":1,"quotes":{"USDBRL":4}}'
    invalid_replies = [
        '{"success":true,"quotes":{"USDBRL":5}}' + suffix
        for suffix in ("],[1", ',"x"]', "]", ",1", "]]}]")
    ]
    calls_df = table(
        spark,
        "service_calls",
        [{"reply": reply} for reply in (valid_reply, *invalid_replies)],
    )
    assert collect_sorted_tuples(payloads.quotes(calls_df), "pair", "rate") == [
        ("USDBRL", 4.0)
    ]


def test_live_rates_are_polled_on_every_run(spark, tmp_path, asked):
    record_call = asked.note

    def provider(base):
        return 200, json.dumps(
            {"success": True, "quotes": {f"{base}BRL": record_call(base)}}
        )

    for _ in range(2):
        quotes_df = live_rate_quotes(
            spark, "unused", str(tmp_path), provider, bases=["EUR"]
        )
    assert collect_sorted_tuples(quotes_df, "pair", "rate") == [
        ("EURBRL", 1.0),
        ("EURBRL", 2.0),
    ]


def test_master_refresh_uses_live_resolver_with_custom_instructions(
    spark, tmp_path, asked
):
    record_call = asked.note

    def provider(prompt):
        *preamble, cases = prompt.split("\n\n")
        (case,) = json.loads(cases)
        record_call([*preamble, case["brand_raw"]])
        answer = {"id": case["id"], "brand": "Known", "advertiser": "unknown"}
        return 200, json.dumps(
            [answer | {"confidence": 0.6 if case["brand_raw"] == "Zarzal" else 0.59}]
        )

    sheet = {
        "folder": "brand_sheets",
        "file_text": "Marca,Marca limpia,Anunciante\nNorvik,Late,\nXilema,Xilema,Sur",
    }
    data_dir = write_tables(
        tmp_path,
        brand_master=table(spark, "brand_master", [{"brand_alias": "Norvik"}]),
        landing_files=table(spark, "landing_files", [sheet], file_name="draft.csv"),
        ad_brands=table(
            spark,
            "ad_brands",
            [{"feed_brand": name} for name in ("Xilema Chile", "Yedra", "Zarzal")],
        ),
    )
    options = {
        "instructions": "Name it.",
        "examples": "Like so.",
        "batch_size": 1,
        "calls_per_minute": 6000,
    }
    brand_master_refresh(
        spark, data_dir, f"{tmp_path}/out", provider, cutoff=0.6, **options
    )
    assert sorted(asked.entries()) == [
        ["Name it.", "Like so.", name] for name in ("Yedra", "Zarzal")
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/next_master").drop("alias_key")
    ) == [
        ("Norvik", None, None, "master", 1),
        ("Xilema", "Xilema", "Sur", "sheet", 2),
        ("Xilema Chile", "Xilema", "Sur", "fuzzy", 3),
        ("Zarzal", "Known", None, "resolver", 4),
    ]


@pytest.fixture
def model(asked):
    """Stub model that returns each raw brand name as its confidence score."""
    record_call = asked.note

    def respond(prompt):
        instructions, cases = prompt.split("\n\n")
        record_call([instructions, *(case["brand_raw"] for case in json.loads(cases))])
        items = [
            {
                "id": case["id"],
                "brand": case.get("suggestion", "Known"),
                "confidence": case["brand_raw"],
            }
            for case in json.loads(cases)
        ]
        return 200, f"```json\n{json.dumps(items)}\n```"

    return wrap_with_prompt(respond, "Name them.")


def test_live_resolver_receives_each_unmatched_brand_once(
    spark, tmp_path, asked, model
):
    def make_match_df(*brands):
        rows = [(brand, brand, None, None, "NUEVO/REVISAR", "") for brand in brands]
        base_schema = "brand_key string, feed_brand string, feed_advertiser string, match_scope string"
        matched_row = ("K", "0.9", None, "brand", "COINCIDE", "")
        return spark.createDataFrame(
            [*rows, matched_row], f"{base_schema}, decision string, label string"
        )

    service = make_live_service(spark, model, tmp_path)
    enrichment.enrich_unmatched(
        make_match_df("0.74", "0.75", "0.9"), service, batch_size=2
    )
    enriched_df = enrichment.write_enriched(
        make_match_df(None, "0.74", "0.75", "0.9"), service, str(tmp_path), batch_size=2
    )
    assert asked.entries() == [
        ["Name them.", "0.74", "0.75"],
        ["Name them.", "0.9"],
        ["Name them.", None],
    ]
    assert collect_sorted_tuples(
        enriched_df, "brand_key", "ai_brand", "confidence", "needs_review"
    ) == [
        (None, "Known", 0.0, True),
        ("0.74", "Known", 0.74, True),
        ("0.75", "Known", 0.75, False),
        ("0.9", "Known", 0.9, False),
        ("K", "", 0.0, False),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/enrichment_summary")
    ) == [(4, 4, 2, 2, 0.5)]


def test_live_resolver_receives_suggestions(spark, tmp_path, model):
    schema = "feed_advertiser string, feed_brand string, suggestion string"
    review_df = spark.createDataFrame([(None, "0.8", "Norvik")], schema)
    resolved_df = enrichment.resolve_suggestions(
        review_df, make_live_service(spark, model, tmp_path), str(tmp_path)
    )
    assert collect_sorted_tuples(resolved_df) == [
        ("", "0.8", "Norvik", "", "Norvik", 0.8, "")
    ]


def test_live_search_stops_at_first_id_and_resumes_from_log(spark, tmp_path, asked):
    record_call = asked.note

    def provider_a(query):
        call_count = record_call(["a", query])
        return (
            ["https://x.example/", "/title/tt0000001/"]
            if query[:3] == '"Ea' or (query[0], call_count) == ("L", 2)
            else []
        )

    def provider_b(query):
        record_call(["b", query])
        if "Late" in query:
            raise TimeoutError
        return ["tt0000002"] if "Second" in query else []

    views = [
        {"title": "Easy", "season": 1},
        {"title": "Easy"},
        {"title": "Second"},
        {"title": "Late"},
    ]
    viewing_df = table(
        spark,
        "viewing",
        [*views, {"title": " ÑU"}, {"title": "Given", "external_id": ""}],
    )
    titles_df = table(
        spark,
        "titles",
        [{"title_id": "tt0000003", "alternate_titles": [("ñu", "AR"), None]}],
    )
    search = LiveSearch(
        {"a": provider_a, "b": provider_b}, str(tmp_path / "log"), calls_per_minute=6000
    )
    for _ in range(2):
        assert collect_sorted_tuples(
            backfill_ids(viewing_df, search, titles_df, str(tmp_path)),
            "title",
            "external_id",
            "id_source",
        ) == [
            (" ÑU", "tt0000003", "regional"),
            ("Easy", "tt0000001", "a1"),
            ("Easy", "tt0000001", "a1"),
            ("Late", "tt0000001", "a2"),
            ("Second", "tt0000002", "b1"),
        ]
        call_counts = [
            sum(title in query for _, query in asked.entries())
            for title in ("Easy", "Second", "Late", "ÑU")
        ]
        assert call_counts == [1, 3, 6, 8]


def test_fetch_continues_after_failures_and_persists_fetched_reports(
    spark, tmp_path, asked
):
    record_call = asked.note

    def provider(title):
        if record_call(title) == 1 and title == "Flaky":
            raise TimeoutError("Timed out\nat step 7")
        return (None, None) if title == "Mute" else (200, f"report of {title}")

    titles = [(title, f"{title}.csv") for title in ("Fine", "Flaky", "Mute")]
    pending_df = spark.createDataFrame(titles, ["title", "file_name"])
    service = make_live_service(spark, provider, tmp_path, max_attempts=1)
    for day, flaky_status in ((1, "Error: Timed out"), (2, "Archivo guardado")):
        log_df = fetch_reports(pending_df, service, str(tmp_path), date(2025, 5, day))
        statuses = dict(collect_sorted_tuples(log_df, "title", "status"))
        assert statuses == {
            "Fine": "Archivo guardado",
            "Flaky": flaky_status,
            "Mute": "Error: no reply",
        }
        assert (tmp_path / f"fetch_log_2025-05-0{day}").exists()
    assert asked.entries().count("Fine") == 1
    saved_reports = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/fetched_reports"), "file_name", "file_text"
    )
    assert saved_reports == [
        ("Fine.csv", "report of Fine"),
        ("Flaky.csv", "report of Flaky"),
    ]


def test_rates_are_fetched_up_to_run_date_and_gaps_are_reported(spark, tmp_path):
    def provider(day):
        if day == "2025-01-13":
            return 200, json.dumps(
                {"success": False, "error": {"code": 106, "info": "No rates."}}
            )
        return 200, json.dumps(
            {
                "success": True,
                "quotes": {"USDBRL": int(day[-2:]), "USDMXN": "9", "USDUYU": 1},
            }
        )

    service = make_live_service(spark, provider, tmp_path, max_attempts=1)
    run_date = date(2025, 1, 26)
    with pytest.raises(weekly.MissingRatesError, match="2025-01-13.*106: No rates"):
        weekly.build_history(service, str(tmp_path), run_date=run_date, strict=True)
    assert not (tmp_path / "weekly_rate_history").exists()

    history_df = weekly.build_history(
        service, str(tmp_path), run_date=run_date, currencies=["MXN", "BRL"]
    )
    rates = collect_sorted_tuples(history_df, "pair", "rate", "ts_local", "delta")
    assert rates == [("USDBRL", 6.0, None, None), ("USDBRL", 20.0, None, 14.0)]
    wide_rows = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/weekly_change_wide")
    )
    assert wide_rows == [
        (date(2025, 1, 6), None, None),
        (date(2025, 1, 20), 233.333, None),
    ]
    gaps = collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/failed_mondays"))
    assert gaps == [(date(2025, 1, 13), 2, 0, "failed", 106, "No rates.")]
    assert (
        collect_sorted_tuples(
            weekly.get_calendar_status(service.calls(), run_date=date(2025, 1, 5))
        )
        == []
    )
