"""Tests for the box-office and contact jobs, using hand-built files. All names and addresses are fictitious."""

from datetime import date
from decimal import Decimal

from concilio.plans.box_office import listings, queries, reports
from concilio.plans.box_office.listings import Listings
from concilio.plans.contacts import loading
from concilio.sources.versioned import VersionedTable
from concilio.sources.warehouse import Connection
from tests.helpers import write_tables, get_executed_plan, table, collect_sorted_tuples


def make_files_df(spark, file_contents):
    return table(
        spark,
        "landing_files",
        [
            {"file_name": name, "file_text": text}
            for name, text in file_contents.items()
        ],
    )


def write_landing_table(spark, path, file_contents):
    """Write a ``landing_files`` table from file contents keyed by 'folder/name' and return the data directory."""
    rows = [
        dict(zip(("folder", "file_name"), name.split("/")), file_text=text)
        for name, text in file_contents.items()
    ]
    return write_tables(path, landing_files=table(spark, "landing_files", rows))


def make_admissions_csv(**admissions):
    lines = [
        f'1/2/2025,"{title}",{count},1,1.00' for title, count in admissions.items()
    ]
    return "\n".join(
        ["Films", "Range", "release_date,title,admissions,weeks,gross", *lines]
    )


def report(*lines):
    return "\n".join(["Weekly takings", "", "", "Gross, week", *lines])


def test_ingests_from_landing_directory(spark, tmp_path):
    file_contents = {
        "listings/listing_20251230_1.csv": make_admissions_csv(
            **{"...Fim": 1, "Farol, O": 1, "Broken": 1, "Late": 1}
        ),
        "listings/listing_20251231_1.csv": make_admissions_csv(),
        "listings/listing_20251299_1.csv": make_admissions_csv(Undated=1),
        "weekly/...Fim_2025.csv": report("1.005,1", "Subtotal"),
        "weekly/O__Farol_2025.csv": report('"1,250.00",2'),
        "weekly/Broken_2025.csv": "<html>",
        "weekly/Unlisted_2025.csv": report("9,9"),
    }
    for name, text in file_contents.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)

    def read_output(name):
        return collect_sorted_tuples(spark.read.parquet(f"{tmp_path}/out/{name}"))

    for _ in range(2):
        ingested_df = queries.box_office_ingest(
            spark, "unused", f"{tmp_path}/out", landing_dir=str(tmp_path)
        )
        assert collect_sorted_tuples(ingested_df, "title", "week_no", "gross") == [
            ("...Fim", 1, Decimal("1.01")),
            ("O, Farol", 2, None),
        ]
    assert read_output("box_office_2025") == collect_sorted_tuples(ingested_df)
    assert read_output("report_status_counts") == [
        ("descargado", 3),
        ("no se descargo", 1),
    ]
    assert read_output("pending_titles") == [("Late", "Late_2025.csv")]
    assert read_output("unreadable_reports") == [("Broken", "Broken_2025.csv", None)]
    assert read_output("malformed_report_lines") == [("...Fim_2025.csv", 6, "Subtotal")]


def test_released_in_filters_latest_snapshot_by_release_year(spark):
    release_dates = [
        "12/31/2024",
        "1/1/2025",
        "12/31/2025",
        "12/31/2025",
        "2/30/2025",
        "2025-03-01",
        "",
        "1/1/2026",
    ]
    page = make_admissions_csv() + "".join(
        f"\n{release_date},,1,1,1" for release_date in release_dates
    )
    snapshots = Listings(
        make_files_df(
            spark,
            {
                "listing_20251229_1.csv": make_admissions_csv(Old=1),
                "listing_20251230_1.csv": page,
            },
        )
    )
    assert collect_sorted_tuples(snapshots.released_in(2025), "line_no", "title") == [
        (5, None),
        (6, None),
        (7, None),
    ]


def test_snapshots_are_retained_after_source_files_are_removed(spark, tmp_path):
    listings.compare_snapshots(
        make_files_df(spark, {"listing_20251201_1.csv": make_admissions_csv(A=1)}),
        str(tmp_path),
    )
    pages = {
        "listing_20251229_1.csv": make_admissions_csv(A=2, B=1, C=1),
        "listing_20251230_1.csv": make_admissions_csv(A=1, B=2, D=1),
    }
    pages["listing_20251230_2.csv"] = make_admissions_csv(A=1).replace("1.00", "")
    changes_df = listings.compare_snapshots(make_files_df(spark, pages), str(tmp_path))
    assert dict(collect_sorted_tuples(changes_df, "title", "change")) == {
        "A": "unchanged",
        "B": "changed",
        "C": "removed",
        "D": "added",
    }
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/titles_to_process"), "title"
    ) == [("B",), ("D",)]
    partitions = sorted(
        path.name for path in (tmp_path / "listing_snapshots").glob("day=*")
    )
    assert partitions == ["day=20251201", "day=20251229", "day=20251230"]


def test_single_day_run_diffs_against_stored_snapshot(spark, tmp_path):
    for day, admissions in ((29, 1), (30, 2)):
        data_dir = write_landing_table(
            spark,
            tmp_path,
            {
                f"listings/listing_202512{day}_1.csv": make_admissions_csv(
                    Same=1, Grown=admissions
                )
            },
        )
        changes_df = queries.listing_snapshot_diff(spark, data_dir, f"{tmp_path}/out")
    assert dict(collect_sorted_tuples(changes_df, "title", "change")) == {
        "Same": "unchanged",
        "Grown": "changed",
    }
    single_day_df = Listings(
        spark.read.parquet(f"{data_dir}/landing_files.parquet")
    ).records([date(2025, 12, 30)])
    assert "StringStartsWith(file_name,listing_20251230_)" in get_executed_plan(
        single_day_df
    )


def test_listing_history_is_incremental_and_idempotent(spark, tmp_path):
    for day, admissions in (
        (1, {"A": 1, "B": 1}),
        (2, {"A": 1, "B": 2}),
        (2, {"A": 1, "B": 2}),
        (4, {"A": 1}),
    ):
        data_dir = write_landing_table(
            spark,
            tmp_path,
            {f"listings/listing_2025120{day}_1.csv": make_admissions_csv(**admissions)},
        )
        history_df = queries.listing_history(
            spark, data_dir, f"{tmp_path}/out", date(2025, 12, day)
        )
    assert collect_sorted_tuples(
        history_df.selectExpr(
            "title", "day(valid_from)", "day(valid_to)", "change", "is_current"
        )
    ) == [
        ("A", 1, 2, "added", False),
        ("A", 4, 4, "added", True),
        ("B", 1, 1, "added", False),
        ("B", 2, 2, "changed", False),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/titles_to_process_20251202"), "title"
    ) == [("B",)]


def test_fetched_report_is_ingested_and_not_refetched(spark, tmp_path):
    file_contents = {
        "listings/listing_20251230_1.csv": make_admissions_csv(Here=1, Late=1, Lost=1),
        "weekly/Here_2025.csv": report("1,1"),
    }
    data_dir = write_landing_table(spark, tmp_path, file_contents)
    out_dir = f"{tmp_path}/out"
    for week in (7, 8):
        # The call ID collides with the ID of the delivered file.
        call = {
            "call_id": 2,
            "request": "Late",
            "http_status": 200,
            "reply": report(f"5,{week}"),
        }
        write_tables(
            tmp_path,
            service_calls=table(spark, "service_calls", [call], service="portal"),
        )
        rows = collect_sorted_tuples(
            queries.box_office_daily_run(spark, data_dir, out_dir),
            "title",
            "origin",
            "week_no",
        )
        assert rows == [
            ("Here", "delivered", 1),
            ("Late", "fetched", 7),
            ("Lost", "pending", None),
        ]
    assert collect_sorted_tuples(
        queries.box_office_ingest(spark, data_dir, out_dir), "title", "week_no"
    ) == [("Here", 1), ("Late", 7)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{out_dir}/pending_titles"), "title"
    ) == [("Lost",)]


def test_reprocess_reloads_only_changed_or_missing_titles_and_is_idempotent(
    spark, tmp_path
):
    target_table = VersionedTable(spark, str(tmp_path))
    pages = {
        "listing_20251229_1.csv": make_admissions_csv(Same=1, Grown=1, Gone=1, Late=1)
    }
    old_reports = {
        f"{title}_2025.csv": report("1,1", "1,2") for title in ("Same", "Grown", "Gone")
    }
    reports.reprocess(
        target_table,
        Listings(make_files_df(spark, pages)),
        make_files_df(spark, old_reports),
        run_no=1,
    )

    pages["listing_20251230_1.csv"] = make_admissions_csv(Same=1, Grown=2, Late=1)
    new_reports = {
        f"{title}_2025.csv": report("5,5")
        for title in ("Same", "Grown", "Gone", "Late")
    }
    for _ in range(2):
        reprocessed_df = reports.reprocess(
            target_table,
            Listings(make_files_df(spark, pages)),
            make_files_df(spark, new_reports),
            run_no=2,
        )
        weekly_rows = collect_sorted_tuples(
            reprocessed_df, "title", "week_no", "run_no"
        )
        assert weekly_rows == [
            ("Grown", 5, 2),
            ("Late", 5, 2),
            ("Same", 1, 1),
            ("Same", 2, 1),
        ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/loads/load_no=2"), "title"
    ) == [("Grown",), ("Late",)]


def test_market_shares_with_unknown_distributors_and_empty_markets(spark):
    weekly_rows = [
        ("The Sol", "AR", Decimal(3), None),
        ("Mar", "AR", Decimal(1), 2),
        ("Mar", None, None, None),
    ]
    weekly_df = spark.createDataFrame(
        weekly_rows,
        "title string, country string, gross decimal(18,2), admissions bigint",
    )
    title_lists_df = table(
        spark,
        "title_lists",
        [{"title": "SOL", "distributor": "Luz"}, {"title": "Sol", "distributor": "No"}],
    )
    assert collect_sorted_tuples(
        reports.aggregate_by_distributor(weekly_df, title_lists_df)
    ) == [
        (None, None, 1, 0, 0, None),
        (None, "AR", 1, 1, 2, 0.25),
        ("Luz", "AR", 1, 3, 0, 0.75),
    ]


def test_contact_ids_are_independent_of_append_batching(spark, tmp_path):
    file_contents = {
        "first": f"name,email\nAna,ana@x.example\n,bo@x.example\n{'n' * 101},\n ,\nstray",
        "second": "EMAIL,team,Name\nana@x.example,a,Again\nbo@x.example,b,Bo",
    }
    files_df = make_files_df(spark, file_contents)
    warehouse = Connection("parquet", {"path": str(tmp_path)})
    contacts_table = warehouse.table("contacts")
    rejects_table = warehouse.table("rejects")
    for batch_filters in (["true"], ["file_id = 1", "file_id = 2"]):
        contacts_table.reset(spark, loading.CONTACTS_SCHEMA)
        rejects_table.reset(spark, loading.REJECTS_SCHEMA)
        for batch_filter in batch_filters:
            loading.append_files(
                files_df.filter(batch_filter), contacts_table, rejects_table
            )
        assert collect_sorted_tuples(
            contacts_table.read(spark), "contact_id", "name"
        ) == [(1, "Ana"), (2, " "), (3, "Bo")]
        expected_rejects = [
            (1, 3, "name_null"),
            (1, 4, "name_too_long"),
            (1, 6, "malformed"),
            (2, 2, "email_duplicate"),
        ]
        assert (
            collect_sorted_tuples(
                rejects_table.read(spark), "file_id", "line_no", "violation"
            )
            == expected_rejects
        )
