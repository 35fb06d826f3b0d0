"""Entity resolution for city mentions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    lit,
    regexp_replace,
    struct,
    when,
)

from wanderlake.functions.geo import great_circle_km
from wanderlake.functions.text import fold, trim
from wanderlake.operators.spelling import join_within_one_edit
from wanderlake.sources.scratch import materialize

# Source priority for spellings, highest first: the city's own page, a link, an external service.
PROFILE, LINK, EXTERNAL = 2, 1, 0

# At this name length, a single edit is equally likely to be a typo or a different name. Each
# character below it doubles the evidence required.
_EVEN_ODDS_LENGTH = 5

# A spelling with n profiles is only merged into one with at least this ratio times n squared.
_DOMINANCE_RATIO = 10

# Place attributes that an external service may provide, in order of precedence.
PLACE_COLUMNS = ["place_id", "place_code", "position"]

# Maximum distance between two positions reported for the same city.
_CITY_WIDTH_KM = 100

_NO_COUNTRY = ""
_SPELLING_KEYS = ["name_key", "country_key"]


def _is_same_place() -> Column:
    """Check whether `city` and `meant` are the same place; null if `PLACE_COLUMNS` are inconclusive."""
    city_pos = col("city.position")
    candidate_pos = col("meant.position")
    is_too_far = (
        city_pos.isNotNull()
        & candidate_pos.isNotNull()
        & (great_circle_km(city_pos, candidate_pos) > _CITY_WIDTH_KM)
    )
    id_matches = (
        expr(f"city.{name} = meant.{name}") for name in ("place_id", "place_code")
    )
    return coalesce(*id_matches, when(is_too_far, False))


def _is_typo() -> Column:
    """Check whether `city` is a likely misspelling of `meant`, a name at edit distance 1."""
    length_sql = "greatest(length(city.name_key), length(meant.name_key))"
    odds_sql = f"meant.n_mentions / city.n_mentions * pow(2, {length_sql} - {_EVEN_ODDS_LENGTH})"
    dominance_sql = f"meant.n_profiles >= {_DOMINANCE_RATIO} * pow(city.n_profiles, 2)"
    is_match = coalesce(_is_same_place(), expr(f"{odds_sql} >= 1 AND {dominance_sql}"))
    return expr(f"meant > city OR city.country_key = '{_NO_COUNTRY}'") & is_match


def _find_typo_candidates(
    spellings: DataFrame, cities: DataFrame, blocking_keys: list[str]
) -> DataFrame:
    """Pair each spelling with every city (`meant`) that it may be a typo of."""
    candidates = cities.selectExpr(*blocking_keys, "city AS meant")
    fuzzy_matches = join_within_one_edit(
        spellings, col("name_key"), candidates, col("meant.name_key"), blocking_keys
    )
    return fuzzy_matches.filter((col("distance") > 0) & _is_typo())


def _find_best_matches(
    spellings: DataFrame, cities: DataFrame, blocking_keys: list[str]
) -> DataFrame:
    """Return each spelling's highest-ranked exact name match, falling back to typo matches.

    The result includes the matched city (`meant`), the edit `distance` and `n_candidates`.
    """
    candidates = cities.selectExpr("name_key", *blocking_keys, "city AS meant")
    exact_matches = spellings.join(candidates, ["name_key", *blocking_keys]).withColumn(
        "distance", lit(0)
    )
    unmatched = spellings.join(candidates, ["name_key", *blocking_keys], "left_anti")
    return (
        exact_matches.unionByName(
            _find_typo_candidates(unmatched, cities, blocking_keys)
        )
        .groupBy(*_SPELLING_KEYS, "distance")
        .agg(F.max("meant").alias("meant"), count("*").alias("n_candidates"))
    )


def resolve_mentions(mentions: DataFrame) -> DataFrame:
    """Resolve each mention to a city, adding `identity`, `city`, `city_country` and match details.

    A mention has a `name`, nullable `country` and `PLACE_COLUMNS`, `n_mentions` and `authority`.
    Matching ignores case, accents and spacing. Cities are keyed by name and country to distinguish
    those that share a name, and use their highest-priority spelling. `matched_by` records the rule:

    - 'name_and_country': a profile has the same name and country;
    - 'name': the country is unknown, so the highest-ranked city with that name is chosen;
    - 'typo': the name is one edit from that of a profile in the same country or, if the country
      is unknown, of any city. Place ids decide when both sides have one, followed by place codes;
      failing that, distant positions rule out a typo. Otherwise, a name that is short or has its
      own profiles only matches a much more frequent candidate;
    - 'itself': nothing matches, so the mention is treated as a separate city.

    `n_candidates` > 1 indicates an ambiguous match. Matching is not transitive, so typos cannot
    chain.
    """
    keyed_mentions = mentions.withColumns(
        {
            "name_key": regexp_replace(
                trim(fold("name")), r"[\p{IsWhite_Space}-]+", " "
            ),
            "country_key": coalesce(trim(fold("country")), lit(_NO_COUNTRY)),
        }
    )
    keyed_mentions = materialize(keyed_mentions, "city-mentions")
    # Field order makes the `city` struct rank spellings by profile count, then mention count.
    city = struct("n_profiles", "n_mentions", *_SPELLING_KEYS, *PLACE_COLUMNS)
    spellings = keyed_mentions.groupBy(_SPELLING_KEYS).agg(
        expr(f"sum(if(authority = {PROFILE}, n_mentions, 0)) AS n_profiles"),
        F.sum("n_mentions").alias("n_mentions"),
        *(
            F.min(when(col("authority") == EXTERNAL, col(name))).alias(name)
            for name in PLACE_COLUMNS
        ),
    )
    spellings = materialize(
        spellings.select(*_SPELLING_KEYS, city.alias("city")), "city-spellings"
    )

    has_country = col("country_key") != _NO_COUNTRY
    with_country = spellings.filter(has_country)
    with_profile = with_country.filter("city.n_profiles > 0")
    typo_keys = _find_typo_candidates(
        with_profile, with_profile, ["country_key"]
    ).select(_SPELLING_KEYS)
    canonical_cities = materialize(
        with_profile.join(typo_keys, _SPELLING_KEYS, "left_anti"), "attested-cities"
    )
    country_matches = _find_best_matches(
        with_country, canonical_cities, ["country_key"]
    )
    country_matches = materialize(country_matches, "placed-matches")
    cities = with_country.join(
        country_matches.filter("distance > 0"), _SPELLING_KEYS, "left_anti"
    )
    matches = country_matches.union(
        _find_best_matches(spellings.filter(~has_country), cities, [])
    )

    resolved_city = coalesce("meant", "city")
    matched_by = (
        when(col("meant").isNull(), "itself")
        .when(col("distance") > 0, "typo")
        .when(has_country, "name_and_country")
        .otherwise("name")
    )
    identity = concat_ws("|", *(resolved_city[key] for key in _SPELLING_KEYS))
    resolved = spellings.join(matches, _SPELLING_KEYS, "left").withColumn(
        "identity", identity
    )

    def get_canonical_value(column: str) -> Column:
        priority = when(
            col(column).isNotNull(), struct("authority", "n_mentions", column)
        )
        return F.max(priority).over(Window.partitionBy("identity"))[column]

    return keyed_mentions.join(resolved, _SPELLING_KEYS).select(
        *mentions.columns,
        "identity",
        get_canonical_value("name").alias("city"),
        get_canonical_value("country").alias("city_country"),
        matched_by.alias("matched_by"),
        coalesce("n_candidates", lit(0)).alias("n_candidates"),
    )
