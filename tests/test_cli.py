"""End-to-end CLI tests, from an empty directory to an exported report."""

import json

import pytest

from tests.sample_pages import GOLDEN_PAGE, EDGE_CASE_LISTINGS
from tests.support import june, write_tables
from wanderlake.cli import main


def test_setup_plan_crawl_and_show(spark, tmp_path, capsys):
    base_page = {"html": GOLDEN_PAGE, "status_code": 200, "fetched_at": june(15)}
    pages = [
        {**base_page, "page_id": n, "url": f"https://cities.example/{slug}"}
        for n, slug in enumerate("az")
    ]
    data_dir = write_tables(
        tmp_path / "data", city_pages=pages, listing_pages=EDGE_CASE_LISTINGS
    )
    store_arg = f"--store={tmp_path}/store"
    listings_arg = f"--listings={data_dir}/listing_pages.parquet"
    input_args = (
        f"--pages={data_dir}/city_pages.parquet",
        f"--responses={data_dir}/lookup_responses.parquet",
    )

    def run_cli(*args):
        main(args)
        return capsys.readouterr().out.replace(" ", "")

    assert "reviews" in run_cli("setup", store_arg)
    assert (
        run_cli("plan", listings_arg, f"--output={tmp_path}/plan", "-n", "2")
        == "addresses:2\n"
    )
    for _ in range(2):
        options = "--batch-id=june", f"--snapshots={tmp_path}/lookups"
        assert "|june|1|1|0|0|" in run_cli(
            "crawl", store_arg, listings_arg, *input_args, *options
        )
    show_output = run_cli("show", store_arg, "--continent=EUROPE", "-n", "5")
    assert "|7|PortAlder|Examplia|Europe|4.5/5(Rank#7)|" in show_output
    assert "|PortAlder|1|1|" in run_cli("search", store_arg, "CHEAP quiet")
    assert "citieskept2" in run_cli(
        "repair", store_arg, f"--output={tmp_path}/repaired"
    )

    run_cli("show", store_arg, "--sorted-by=Safety", f"--json={tmp_path}/report")
    (part_file,) = (tmp_path / "report").glob("part-*")
    assert json.loads(part_file.read_bytes())["Safety"] == "Okay,Good"


@pytest.mark.parametrize("options", [["-n", "5", "--sorted-by=size"], []])
def test_show_rejects_unknown_sort_key_or_missing_limit(tmp_path, options):
    with pytest.raises(SystemExit):
        main(["show", f"--store={tmp_path}", *options])
