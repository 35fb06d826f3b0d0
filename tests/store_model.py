"""In-memory reference model that loads one record at a time, used to verify set-based loads."""

import unicodedata
from collections import Counter
from copy import deepcopy

from tests.page_model import parse_date
from tests.support import read_rows, run_sql
from wanderlake.plans import shared_sql

GEODATA_COLUMNS = (
    "iata_code",
    "latitude",
    "longitude",
    "timezone",
    "gmt",
    "geoname_id",
)
COUNTRY_COLUMNS = (
    "iso2",
    "iso3",
    "iso_numeric",
    "population",
    "fips_code",
    "phone_prefix",
)
TABS = {"scores": "Scores", "guide": "Digital Nomad Guide", "costs": "Cost of Living"}
CITY_TABLES = (
    "city_attributes",
    "monthly_weather",
    "reviews",
    "photos",
    "pros_and_cons",
    "city_relationships",
)


def fold_case_and_accents(text):
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    ).lower()


def _read_lookup(data_dir, entity, lookup_cte):
    sql = f"WITH {shared_sql.LOOKUP_ITEMS}, {lookup_cte} SELECT * FROM {entity}_fields"
    return {row[entity]: row for row in run_sql(data_dir, sql).to_pylist()}


def _select_columns(row, columns):
    return tuple(row.get(column) for column in columns)


def snapshot_tables(get_rows):
    """Return each table as {natural key: values}. Unresolved ids in a key are kept as is."""
    keys_by_id = {
        table: {
            row["id"]: fold_case_and_accents(row["name"]) for row in get_rows(table)
        }
        for table in ("countries", "cities")
    }
    attributes = {
        row["id"]: (row["tab"], fold_case_and_accents(row["name"]))
        for row in get_rows("tab_attributes")
    }

    def get_city_key(row, column="id_city"):
        return keys_by_id["cities"].get(row[column], row[column])

    def get_attribute_key(row):
        return attributes.get(row["id_attribute"], row["id_attribute"])

    row_mappers = {
        "continents": lambda r: (fold_case_and_accents(r["name"]), r["name"]),
        "currencies": lambda r: (fold_case_and_accents(r["code"]), r["name"]),
        "countries": lambda r: (
            fold_case_and_accents(r["name"]),
            (
                r["name"],
                fold_case_and_accents(r["continent"]),
                r["currency_code"],
                _select_columns(r, COUNTRY_COLUMNS),
            ),
        ),
        "cities": lambda r: (
            fold_case_and_accents(r["name"]),
            (
                r["name"],
                r["city_rank"],
                keys_by_id["countries"].get(r["id_country"]),
                _select_columns(r, GEODATA_COLUMNS),
            ),
        ),
        "tabs": lambda r: (fold_case_and_accents(r["name"]), r["name"]),
        "tab_attributes": lambda r: (
            (r["tab"], fold_case_and_accents(r["name"])),
            r["name"],
        ),
        "city_attributes": lambda r: (
            (get_city_key(r), get_attribute_key(r)),
            _select_columns(r, ("attribute_value", "description", "url")),
        ),
        "monthly_weather": lambda r: (
            (get_city_key(r), get_attribute_key(r), r["month_number"]),
            _select_columns(r, ("attribute_value", "description")),
        ),
        "photos": lambda r: (
            (get_city_key(r), fold_case_and_accents(r["src"])),
            r["src"],
        ),
        "pros_and_cons": lambda r: (
            (
                get_city_key(r),
                r["type"].upper(),
                fold_case_and_accents(r["description"]),
            ),
            r["description"],
        ),
        "city_relationships": lambda r: (
            (get_city_key(r), get_city_key(r, "id_related_city"), r["type"]),
            None,
        ),
    }
    tables = {}
    for table, map_row in row_mappers.items():
        tables[table] = dict(map(map_row, rows := get_rows(table)))
        assert len(tables[table]) == len(rows), f"a merge key repeats in {table}"
    reviews = get_rows("reviews")
    tables["reviews"] = Counter(
        (get_city_key(r), r["published_date"], r["description"]) for r in reviews
    )
    return tables


def snapshot_store(store):
    """Apply `snapshot_tables` to a real store, asserting that its ids are unique and non-null."""
    tables = {
        table: store.read(table).toArrow().to_pylist()
        for table in list(store.schemas)[:12]
    }
    for table, rows in tables.items():
        assert len({row["id"] for row in rows} - {None}) == len(
            rows
        ), f"ids repeat in {table}"
    return snapshot_tables(tables.get)


class StoreModel:
    def __init__(self, data_dir):
        def group_rows(table, column):
            rows = [
                row for row in read_rows(data_dir, table) if row[column] is not None
            ]
            keys = {fold_case_and_accents(row[column]) for row in rows}
            return [
                [row for row in rows if fold_case_and_accents(row[column]) == key]
                for key in keys
            ]

        def min_non_null(rows, column):
            return min(
                (row[column] for row in rows if row[column] is not None), default=None
            )

        derived = {
            "continents": [
                {"name": min_non_null(g, "continent")}
                for g in group_rows("countries", "continent")
            ],
            "currencies": [
                {
                    "code": min_non_null(g, "currency_code"),
                    "name": min_non_null(g, "currency_name"),
                }
                for g in group_rows("countries", "currency_code")
            ],
            "tabs": [
                {"name": min_non_null(g, "tab")}
                for g in group_rows("tab_attributes", "tab")
            ],
            "photos": [],
        }
        self.tables = snapshot_tables(
            lambda t: derived[t] if t in derived else read_rows(data_dir, t)
        )
        self.initial = deepcopy(self.tables)
        self.countries = _read_lookup(data_dir, "country", shared_sql.COUNTRY_LOOKUP)
        self.cities = _read_lookup(data_dir, "city", shared_sql.CITY_LOOKUP)
        self.marks = {}
        for city_key, published_date, _ in self.tables["reviews"]:
            if published_date:
                self.marks[city_key] = max(
                    published_date, self.marks.get(city_key, published_date)
                )

    def load(self, records):
        for record in sorted(records, key=lambda r: (r["fetched_at"], r["record_id"])):
            self._load_place(record)
            self._load_lists(record, fold_case_and_accents(record["city"]))
        return self

    def _load_place(self, record):
        tables = self.tables
        country_key = fold_case_and_accents(record["country"])
        tables["continents"].setdefault(
            fold_case_and_accents(record["continent"]), record["continent"]
        )
        lookup_row = self.countries.get(record["country"], {})
        if lookup_row.get("currency_code") is not None:
            tables["currencies"][fold_case_and_accents(lookup_row["currency_code"])] = (
                lookup_row["currency_label"]
            )
        keep_existing = not lookup_row and country_key in tables["countries"]
        country_values = (
            tables["countries"][country_key][3]
            if keep_existing
            else _select_columns(lookup_row, COUNTRY_COLUMNS)
        )
        names = record["country"], fold_case_and_accents(record["continent"])
        tables["countries"][country_key] = (
            *names,
            lookup_row.get("currency_code"),
            country_values,
        )
        geodata = _select_columns(self.cities.get(record["city"], {}), GEODATA_COLUMNS)
        name, rank = record["city"], record["city_rank"]
        tables["cities"][fold_case_and_accents(name)] = name, rank, country_key, geodata

    def _load_lists(self, record, city_key):
        tables = self.tables

        def get_non_null_items(column):
            return [item for item in record.get(column) or [] if item is not None]

        def register_attributes(column, tab):
            for item in get_non_null_items(column):
                if item["name"] is not None:
                    tables["tabs"].setdefault(fold_case_and_accents(tab), tab)
                    tables["tab_attributes"].setdefault(
                        (tab, fold_case_and_accents(item["name"])), item["name"]
                    )
                    yield (tab, fold_case_and_accents(item["name"])), item

        for column, tab in TABS.items():
            for key, entry in register_attributes(column, tab):
                tables["city_attributes"][city_key, key] = _select_columns(
                    entry, ("value", "description", "url")
                )
        for key, metric in register_attributes("weather", "Weather"):
            for month, cell in enumerate(metric["months"] or [], 1):
                if cell is not None:
                    tables["monthly_weather"][city_key, key, month] = (
                        cell["value"],
                        cell["description"],
                    )
        for src in get_non_null_items("photos"):
            tables["photos"].setdefault((city_key, fold_case_and_accents(src)), src)
        for type_code, column in (("P", "pros"), ("C", "cons")):
            for text in get_non_null_items(column):
                tables["pros_and_cons"].setdefault(
                    (city_key, type_code, fold_case_and_accents(text)), text
                )
        relationship_columns = ("near_cities", "next_cities", "similar_cities")
        for name, relationship_type in sorted(
            (n, i)
            for i, column in enumerate(relationship_columns)
            for n in get_non_null_items(column)
        ):
            tables["cities"].setdefault(
                fold_case_and_accents(name),
                (name, None, None, _select_columns({}, GEODATA_COLUMNS)),
            )
            tables["city_relationships"][
                city_key, fold_case_and_accents(name), relationship_type
            ] = None
        high_water_mark = self.marks.get(city_key)
        for review in get_non_null_items("reviews"):
            if (published_date := parse_date(review["published"])) and (
                high_water_mark is None or published_date > high_water_mark
            ):
                tables["reviews"][city_key, published_date, review["description"]] += 1
                self.marks[city_key] = max(
                    published_date, self.marks.get(city_key, published_date)
                )

    def summary(self):
        """Return each city's key, rank, country, IATA code and row counts in `CITY_TABLES`."""
        counts = {
            table: Counter(key[0] for key in self.tables[table])
            for table in CITY_TABLES
        }
        counts["reviews"] = Counter(
            city_key for city_key, _, _ in self.tables["reviews"].elements()
        )
        return [
            (
                key,
                rank,
                country_key,
                geodata[0],
                *(counts[table][key] for table in CITY_TABLES),
            )
            for key, (_, rank, country_key, geodata) in self.tables["cities"].items()
        ]

    def changes(self):
        """Yield each table's name with its initial, inserted, updated and final row counts."""
        for table, after in self.tables.items():
            before = self.initial[table]
            count_rows = Counter.total if table == "reviews" else len
            updated = (
                0
                if table == "reviews"
                else sum(after[k] != v for k, v in before.items())
            )
            yield table, count_rows(before), count_rows(after) - count_rows(
                before
            ), updated, count_rows(after)
