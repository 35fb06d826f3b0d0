"""The everyday jobs as commands, for `spark-submit` or `python -m wanderlake`."""

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from wanderlake.operators import report
from wanderlake.operators.listings import DEFAULT_BASE_URL
from wanderlake.operators.lookups import RESOURCES, Lookups
from wanderlake.operators.ranking import top_per_group
from wanderlake.plans.crawl import write_fetch_list
from wanderlake.plans.ingest import new_batch_id, scrape
from wanderlake.plans.load import load_records
from wanderlake.plans.lookups import refresh_lookup
from wanderlake.plans.repair import repair_store
from wanderlake.plans.search import search_reviews
from wanderlake.session import ensure_parallelism
from wanderlake.sources import exports
from wanderlake.sources.landed import read_landed_path
from wanderlake.sources.store import Store, create_store
from wanderlake.sources.tables import DEFAULT_NUM_PARTITIONS
from wanderlake.streaming.pages import ingest_landed_pages

_EXPORTS = {"json": exports.write_report_json, "csv": exports.write_report_csv}


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _load_lookups(spark: SparkSession, args: argparse.Namespace) -> Lookups:
    if args.snapshots:
        paths = {name: f"{args.snapshots}/{name}.json" for name in RESOURCES}
        return Lookups(
            **{n: refresh_lookup(spark, args.responses, n, paths[n]) for n in paths}
        )
    return Lookups.from_responses(
        read_landed_path(spark, args.responses, "lookup_responses")
    )


def setup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the store's missing tables."""
    created = create_store(spark, args.store, args.force, args.parts)
    print("created:", ", ".join(created) or "nothing")


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small files that many loads have appended."""
    Store.open(spark, args.store).compacted()


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a copy of the store without orphans and clashes, and count what became of its rows."""
    outcomes = repair_store(spark, args.store, args.output, _utc_now())
    for row in sorted(outcomes.groupBy("table_name", "action").count().collect()):
        print(*row)


def plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the list of city pages to fetch."""
    listings = ensure_parallelism(
        read_landed_path(spark, args.listings, "listing_pages")
    )
    print(
        "addresses:",
        write_fetch_list(listings, args.output, args.base_url, args.limit).count(),
    )


def lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild a lookup's snapshot if it is missing or empty, and count or show its items."""
    items = refresh_lookup(spark, args.responses, args.resource, args.snapshot)
    print("items:", items.count())
    if args.limit:
        items.orderBy(items.columns[0]).show(args.limit, truncate=False)


def crawl(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the listed pages of a crawl into the store."""
    store = scrape(
        Store.open(spark, args.store),
        args.listings,
        args.pages,
        _load_lookups(spark, args),
        args.batch_id,
        _utc_now(),
        args.limit,
        args.base_url,
        args.change_feed,
    )
    counts = store.read("page_counts")
    counts.filter(counts["batch_id"] == args.batch_id).show(truncate=False)


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load nested city records into the store."""
    store = Store.open(spark, args.store)
    records = read_landed_path(spark, args.records, "city_records")
    lookups = _load_lookups(spark, args)
    store = load_records(
        store, records, lookups, args.batch_id, _utc_now(), args.change_feed
    )
    print("batches taken:", store.n_batches)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the pages that have landed since the last run."""
    lookups = _load_lookups(spark, args).materialized()
    ingest_landed_pages(spark, args.pages, args.store, lookups, args.change_feed)


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print or export the city report."""
    filters = args.country, args.continent, args.rank_from, args.rank_to
    rows = report.report_rows(Store.open(spark, args.store), *filters)
    rows = report.in_order(rows, args.sorted_by, args.order, args.limit)
    folders = {kind: getattr(args, kind) for kind in _EXPORTS if getattr(args, kind)}
    for kind, folder in folders.items():
        _EXPORTS[kind](rows, folder)
    if not folders:
        rows.toDF(*exports.CSV_HEADERS).show(args.limit, truncate=False)


def search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the cities whose reviews best match each search."""
    found = search_reviews(spark, args.store, args.searches)
    best = top_per_group(
        found, ["search"], [found["best_score"].desc(), "id_city"], args.limit
    )
    best.orderBy("search", "position").show(
        args.limit * len(args.searches), truncate=False
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wanderlake", description=__doc__)
    parser.add_argument(
        "-v", "--verbose", action="store_true", help="log what each load did"
    )
    commands = parser.add_subparsers(required=True)

    def command(job, *paths: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for path in paths:
            options.add_argument(f"--{path}", required=True, metavar="PATH")
        if job in (plan, crawl):
            options.add_argument(
                "-n", "--limit", type=int, help="tiles to take from each listing"
            )
            options.add_argument("--base-url", default=DEFAULT_BASE_URL)
        if job in (crawl, load):
            resume = (
                "name the batch, to resume it after a failure and never load it twice"
            )
            options.add_argument("--batch-id", default=new_batch_id(), help=resume)
        if job in (crawl, load, stream):
            options.add_argument(
                "--snapshots", metavar="PATH", help="save and reuse the lookups here"
            )
            feed = "log every inserted and updated row in the store's table of changes"
            options.add_argument("--change-feed", action="store_true", help=feed)
        return options

    options = command(setup, "store")
    options.add_argument(
        "-f", "--force", action="store_true", help="drop all tables first"
    )
    options.add_argument(
        "--parts", type=int, default=DEFAULT_NUM_PARTITIONS, help="of each large table"
    )
    command(compact, "store")
    command(repair, "store", "output")
    command(plan, "listings", "output")
    options = command(lookup, "responses", "snapshot")
    options.add_argument("resource", type=str.lower, choices=RESOURCES)
    options.add_argument("-n", "--limit", type=int, help="items to show, by name")
    command(crawl, "store", "listings", "pages", "responses")
    command(load, "store", "records", "responses")
    command(stream, "store", "pages", "responses")
    options = command(search, "store")
    options.add_argument("searches", nargs="+", help="such as 'fast wifi'")
    options.add_argument(
        "-n", "--limit", type=int, default=10, help="cities for each search"
    )

    options = command(show, "store")
    options.add_argument("-n", "--limit", type=int, help="cities to report")
    options.add_argument("--country")
    options.add_argument("--continent")
    options.add_argument("--rank-from", type=int)
    options.add_argument("--rank-to", type=int)
    options.add_argument(
        "--sorted-by", type=str.lower, choices=report.SORT_KEYS, default="rank"
    )
    options.add_argument(
        "--order", type=str.upper, choices=report.ORDERS, default="ASC"
    )
    for kind in _EXPORTS:
        options.add_argument(
            f"--{kind}", metavar="PATH", help="write to this new folder instead"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command on the session that `spark-submit` configured, or on a local one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is show and not (args.limit or args.json or args.csv):
        parser.error(
            "show needs a limit (-n) to print, or --json or --csv for the whole report"
        )
    logging.basicConfig()
    logging.getLogger("wanderlake").setLevel(
        logging.INFO if args.verbose else logging.WARNING
    )
    spark = SparkSession.getActiveSession()
    args.job(
        spark or SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate(),
        args,
    )


if __name__ == "__main__":
    main()
