"""Test which files loads read, write and leave behind in the store's directories."""

import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, collate

from tests.store_model import CITY_TABLES, StoreModel, snapshot_store
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    june,
    read_rows,
    make_record,
    sample_folder,
    settings,
    collect_tuples,
    write_table,
    write_tables,
)
from wanderlake.operators.lookups import Lookups
from wanderlake.plans import ingest
from wanderlake.plans.load import BatchLoad, load_records
from wanderlake.sources.buckets import enable_bucketed_joins
from wanderlake.sources.files import HadoopFiles
from wanderlake.sources.landed import read_landed, read_landed_path
from wanderlake.sources.schemas import VERSION_COLUMNS, STORE_SCHEMAS
from wanderlake.sources.store import Store, create_store
from wanderlake.sources.tables import Batch

APPEND_ONLY_TABLES = STORE_SCHEMAS.keys() - VERSION_COLUMNS.keys()


def list_data_files(root: str | Path) -> set[Path]:
    return {
        file
        for table in STORE_SCHEMAS
        for file in Path(root).glob(f"{table}.parquet/**/*.parquet")
    }


def n_rows(files) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


def table_of(file: Path) -> str:
    return next(parent.stem for parent in file.parents if parent.suffix == ".parquet")


def test_incremental_load_touches_only_affected_files(spark, tmp_path):
    data_dir = sample_folder("sf0.01")
    rows = read_rows(data_dir, "city_records")
    landed = read_landed(spark, data_dir, "city_records")
    lookups = Lookups.read(spark, data_dir).materialized()
    root = tmp_path / "a 'named' store"
    store = Store.open(spark, data_dir, n_parts=16).copy_to(root)

    files_before = list_data_files(root)
    store = load_records(store, landed, lookups, "all", june(28))
    files_after = list_data_files(root)
    model = StoreModel(data_dir).load(rows)
    assert {table_of(file) for file in files_before - files_after}.isdisjoint(
        APPEND_ONLY_TABLES - {"photos"}
    )
    for table, _, n_inserted, _, n_after in model.changes():
        assert (
            n_rows(file for file in files_after if table_of(file) == table) == n_after
        )
        if table in APPEND_ONLY_TABLES:
            assert (
                n_rows(f for f in files_after - files_before if table_of(f) == table)
                == n_inserted
            )

    watermark_files = set(root.glob("review_marks.parquet/*/*"))
    replayed = landed.filter(
        col("record_id").isin([row["record_id"] for row in rows[:20]])
    )
    store = load_records(store, replayed, lookups, "known", june(29))
    assert (
        list_data_files(root) == files_after
        and set(root.glob("review_marks.parquet/*/*")) == watermark_files
    )

    # Loading a new record for an existing city must not read other partitions or any review files.
    new_row = next(row for row in rows if row["scores"]) | {
        "record_id": -1,
        "fetched_at": june(40),
    }
    write_table(tmp_path / "fresh.parquet", "city_records", [new_row])
    city = store.read("cities").filter(
        collate("name", "UNICODE_CI_AI") == new_row["city"]
    )
    (partition,) = store.parts_of("photos", city.selectExpr("id AS id_city"))
    other_files = {
        f
        for f in files_after
        if table_of(f) in CITY_TABLES and f.parent.name != f"part={partition}"
    }
    original_contents = {file: file.read_bytes() for file in other_files}
    for file in other_files:
        file.write_text("spoilt on purpose, so that reading it would fail")
    records = read_landed_path(spark, str(tmp_path / "fresh.parquet"), "city_records")
    store = load_records(store, records, lookups, "fresh", june(41))
    for file, content in original_contents.items():
        assert file.exists()
        file.write_bytes(content)
    assert snapshot_store(store) == model.load([new_row]).tables
    assert not list(root.glob("_s*/*")) and not spark.catalog.listTables(
        "default", "wanderlake*"
    )


@pytest.mark.parametrize("table", ["cities", "city_attributes", "monthly_weather"])
def test_upsert_prunes_partitions_without_shuffling_stored_rows(
    spark, table, many_partitions
):
    data_dir = sample_folder("sf0.001")
    store = ingest.open_working_copy(
        spark, data_dir, needed={"cities", "tab_attributes", table}
    )
    records = read_landed(spark, data_dir, "city_records")
    with enable_bucketed_joins(spark), settings(
        spark, {"spark.sql.maxMetadataStringLength": "999"}
    ):
        lines = get_executed_plan(
            BatchLoad(store, records, "june", june(30)).compare(table)
        ).splitlines()

    (scan_idx,) = (n for n, line in enumerate(lines) if f"/{table}.parquet" in line)
    assert (
        "Bucketed: true" in lines[scan_idx]
        and "PartitionFilters: [part" in lines[scan_idx]
    )
    depth = re.search(r"[A-Z*]", lines[scan_idx]).start()
    for line in reversed(lines[:scan_idx]):
        if (indent := re.search(r"[A-Z*]", line).start()) < depth:
            assert "Exchange" not in line
            depth = indent


def test_next_writer_completes_interrupted_commit(spark, tmp_path, monkeypatch):
    data_dir = sample_folder("sf0.001")
    original_move = HadoopFiles.move
    n_moves = iter(range(10_000))

    def fail_midway(fs, source, target):
        if next(n_moves) > 6:
            raise OSError("made-up failure")
        original_move(fs, source, target)

    store = ingest.open_working_copy(spark, data_dir, str(tmp_path))
    load_args = (
        read_landed(spark, data_dir, "city_records"),
        Lookups.read(spark, data_dir),
        "june",
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(HadoopFiles, "move", fail_midway)
        load_records(store, *load_args, june(30))
    with pytest.raises(RuntimeError):
        BatchLoad(Store.open(spark, tmp_path), load_args[0], "july", june(31))
    model = StoreModel(data_dir).load(read_rows(data_dir, "city_records"))
    assert snapshot_store(load_records(store, *load_args, june(30))) == model.tables


def test_change_feed_counts_inserts_and_updates_per_batch(spark):
    data_dir = sample_folder("sf0.01")
    rows = read_rows(data_dir, "city_records")
    model = StoreModel(data_dir)
    expected = Counter()
    for batch in (1, 2):
        before = {
            table: dict(current_rows) for table, current_rows in model.tables.items()
        }
        model.load(
            row for row in rows if (row["fetched_at"] < june(14)) == (batch == 1)
        )
        for table, current_rows in model.tables.items():
            for key, value in current_rows.items():
                name = key if isinstance(key, str) else key[table == "tab_attributes"]
                group = batch, table, name
                if table == "reviews":
                    expected[group, True] += value - before[table].get(key, 0)
                elif key not in before[table] or before[table][key] != value:
                    expected[group, key not in before[table]] += 1
    changed_groups = {group for group, _ in +expected}
    assert_same_rows(
        ingest.load_change_feed(spark, data_dir),
        [
            (*group, expected[group, True], expected[group, False])
            for group in changed_groups
        ],
    )


def test_change_feed_has_old_and_new_rows_and_omits_reverted_changes(spark, tmp_path):
    records = [
        make_record(1, 1, "Alder", city_rank=9),
        make_record(2, 2, "Alder", city_rank=1),
        make_record(3, 3, "Birch", city_rank=2, photos=["/b.jpg"]),
    ]
    data_dir = write_tables(
        tmp_path,
        countries=[{"name": "Examplia", "continent": "Europe"}],
        cities=[{"name": "Alder", "city_rank": 1, "id_country": 1}, {"name": "BIRCH"}],
        city_records=records,
    )
    load_args = (
        read_landed(spark, data_dir, "city_records"),
        Lookups.empty(spark),
        "june",
        june(30.1),
    )
    store = load_records(Store.open(spark, data_dir), *load_args, with_change_feed=True)
    columns = (
        "action",
        "old.name",
        "old.city_rank",
        "new.name",
        "new.city_rank",
        "new.updated_on",
    )
    stub_update = "updated", "BIRCH", None, "Birch", 2, june(30.1)
    assert collect_tuples(store.changes("cities").select(*columns)) == [stub_update]
    (photo,) = collect_tuples(store.read("photos"))
    assert collect_tuples(store.changes("photos")) == [
        ("june", "inserted", None, photo)
    ]
    assert store.read("changes").count() == 2


def test_rebuilt_store_matches_initial_load(spark, tmp_path):
    data_dir = sample_folder("sf0.01")
    ids = {
        t: {row["id"] for row in read_rows(data_dir, t)}
        for t in ("cities", "tab_attributes")
    }
    foreign_keys = {
        "id_city": "cities",
        "id_related_city": "cities",
        "id_attribute": "tab_attributes",
    }
    orphan_counts = Counter(
        table
        for table in set(CITY_TABLES) - {"photos"}
        for row in read_rows(data_dir, table)
        if any(
            row[column] not in ids[foreign_keys[column]]
            for column in foreign_keys.keys() & row.keys()
        )
    )
    rows = read_rows(data_dir, "city_records")
    expected = [("reset", table, 0, 0, 0) for table in STORE_SCHEMAS]
    for table, _, _, n_updated, n_after in StoreModel(data_dir).load(rows).changes():
        expected.append(("loaded", table, n_after, n_updated, orphan_counts[table]))
    empty_store_dir = write_tables(
        tmp_path, lookup_responses=read_rows(data_dir, "lookup_responses")
    )
    for table, *_, n_after in StoreModel(empty_store_dir).load(rows).changes():
        expected.append(("rebuilt", table, n_after, 0, 0))
    assert_same_rows(ingest.rebuild_store(spark, data_dir), expected)


def test_force_create_deletes_current_run_files_and_backs_up_others(spark, tmp_path):
    source = Store.open(
        spark, write_tables(tmp_path / "origin", cities=[{"name": "Alder"}])
    )
    source_files = sorted((tmp_path / "origin").rglob("*"))
    copy = replace(source, n_parts=3).copy_to(tmp_path / "copy")
    assert copy.read("cities").count() == 1 and copy.n_parts == 3
    create_store(spark, copy.root, force=True)
    assert n_rows(f for f in (tmp_path / "copy").rglob("*.parquet") if f.is_file()) == 0
    assert sorted((tmp_path / "origin").rglob("*")) == source_files

    create_store(spark, source.root, force=True)
    assert n_rows(list_data_files(source.root)) == 0
    assert n_rows((tmp_path / "origin").glob("_superseded/*/cities.parquet")) == 1


def test_compaction_rewrites_only_partitions_over_file_limit(spark, tmp_path):
    create_store(spark, str(tmp_path), n_parts=997)
    store = Store.open(spark, tmp_path)
    for batch_id, id_city in enumerate([1, 1, 1, 2]):
        batch = Batch(store, str(batch_id))
        for table in ("photos", "reviews"):
            batch.append(
                table, spark.sql(f"SELECT {batch_id} AS id, {id_city} AS id_city")
            )
        store = batch.publish()
    files_before = list_data_files(tmp_path)
    store = store.compacted(max_files=2)
    # The fifth reviews file is the empty one written by create_store.
    assert Counter(map(table_of, files_before - list_data_files(tmp_path))) == {
        "photos": 3,
        "reviews": 5,
    }
    assert Counter(map(table_of, list_data_files(tmp_path) - files_before)) == {
        "photos": 1,
        "reviews": 1,
    }
    for table in ("photos", "reviews"):
        assert_same_rows(
            store.read(table).select("id", "id_city"), enumerate([1, 1, 1, 2])
        )
