"""End-to-end tests that run the CLI commands in sequence on a small synthetic feed."""

import json

import pytest

from mansard.cli import COULD_NOT_RUN, NOT_OK, OK, main
from mansard.sources.csv import stage_text_csv
from mansard.sources.tables import read_table
from tests.building import collect_column

HEADER = (
    "listing_id,transaction_type,item_type,item_subtype,start_date,change_date,price,area,"
    "site_area,floor,room_count,balcony_count,terrace_count,has_garden,city,zipcode,"
    "has_passenger_lift,is_new_construction,build_year,terrace_area,has_cellar,is_furnished,"
    "description_fr"
)
COMMON_FIELDS = "500,1.0,4,0,1,,Belrive,1000,non,False,1990,100 sqft,True,False"
FEED_CSV = f"""{HEADER}
1,T.SELL,I.HOUSE,I.HOUSE.VILLA,2024-01-01,2024-01-01,250000,90,{COMMON_FIELDS},old
1,T.SELL,I.HOUSE,I.HOUSE.VILLA,2024-01-01,2024-01-03,240000,90,{COMMON_FIELDS},"Jardin, ""vue""
et cave"
2,T.SELL,I.HOUSE,NA,2024-01-01,2024-01-02,12000000,"120,5",{COMMON_FIELDS},
3,T.RENT,I.APARTMENT,I.APARTMENT.FLAT,2024-01-01,2024-01-02,700,N/A,{COMMON_FIELDS},
"""


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        exit_code = main([str(arg) for arg in args])
        return exit_code, [
            json.loads(line) for line in capsys.readouterr().out.splitlines()
        ]

    return run_cli


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "feed.csv").write_text(FEED_CSV)
    return tmp_path / "feed.csv"


def test_profile_writes_one_directory_per_report(run, feed, tmp_path):
    assert run("profile", feed, tmp_path / "reports") == (OK, [])
    assert len(list((tmp_path / "reports").iterdir())) == 15
    (duplicates_path,) = (tmp_path / "reports" / "duplicates").glob("*.csv")
    assert (
        duplicates_path.read_text()
        == "full_row_duplicates,listing_id_duplicates\n0,1\n"
    )


def test_clean_applies_policy_file(run, spark, feed, tmp_path):
    policy_path = tmp_path / "policy.toml"
    policy_path.write_text("""
        steps = ["cast_numerics", "null_out_of_range", "impute_medians"]
        ranges = { price = [0, 1e6] }
        fill_values = { price = 1 }
        """)
    assert run(
        "clean", feed, tmp_path / "out", "--policy", policy_path, "--split-files"
    ) == (OK, [])
    cleaned_df = stage_text_csv(spark, str(tmp_path / "out" / "cleaned"))
    assert sorted(map(float, collect_column(cleaned_df, "price"))) == [
        1,
        700,
        240_000,
        250_000,
    ]


def test_end_to_end_from_raw_feed_to_search_and_monitoring(run, feed, tmp_path):
    store = tmp_path / "store"
    assert run("check", store)[0] == NOT_OK

    assert run("clean", feed, tmp_path / "out") == (OK, [])
    exit_code, (load_summary,) = run("load", store, tmp_path / "out" / "cleaned")
    assert (exit_code, load_summary["staged_rows"], load_summary["current_rows"]) == (
        OK,
        3,
        3,
    )

    _, (page,) = run(
        "search", store, "--item-type=HOUSE", "--no-is-furnished", "--sort-by=price"
    )
    results = [
        (item["price"], item["item_subtype"], item["zipcode"]) for item in page["items"]
    ]
    assert (page["total"], results) == (
        2,
        [(12e6, "nan", "01000"), (240e3, "VILLA", "01000")],
    )
    _, (listing,) = run("lookup", store, "1")
    assert (listing["description_fr"], listing["terrace_area"]) == (
        'Jardin, "vue"\net cave',
        9.29,
    )

    assert run("validate", store) == (OK, [])
    assert run("backfill", store) == (OK, [])
    passing_report = {"checks": 5, "passed": True, "issues": []}
    assert run("check", store, "--day=2024-01-03") == (OK, [passing_report])

    assert run("delete", store, "2", "3") == (OK, [])
    assert run("lookup", store, "2") == (NOT_OK, [])
    assert run("metrics", store, "--day=2024-01-04")[1][0]["total_current"] == 1
    exit_code, (check_report,) = run("check", store, "--day=2024-01-04")
    assert exit_code == NOT_OK and "from 3 to 1" in check_report["issues"][0]


def test_replays_request_log_against_imported_tables(run, spark, data_dir, tmp_path):
    store = tmp_path / "store"
    tables_dir = data_dir / "sf0.001"
    assert run("import", store, tables_dir) == (OK, [])
    assert run(
        "replay", store, tables_dir / "api_requests.parquet", tmp_path / "out"
    ) == (OK, [])

    def read_request_ids(folder, table_name):
        return collect_column(read_table(spark, str(folder), table_name), "request_id")

    output_ids = [
        read_request_ids(tmp_path / "out", name)
        for name in ("invalid", "totals", "lookups")
    ]
    assert sorted(sum(output_ids, [])) == sorted(
        set(read_request_ids(tables_dir, "api_requests"))
    )
    assert set(read_request_ids(tmp_path / "out", "pages")) <= set(output_ids[1])


def test_job_that_cannot_run_returns_distinct_exit_code(run, tmp_path):
    assert run("search", tmp_path, "--page-size=999") == (COULD_NOT_RUN, [])
    assert run("load", tmp_path, tmp_path / "absent.csv") == (COULD_NOT_RUN, [])
