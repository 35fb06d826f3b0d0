"""Map each job that can be expressed in SQL to its reference query."""

from wanderlake.plans import (
    crawl,
    crawl_sql,
    insights,
    insights_sql,
    lookups,
    lookups_sql,
    merges,
    merges_sql,
    network,
    network_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    timelines,
    timelines_sql,
)

STATEMENTS = {
    reports.top_cities: reports_sql.TOP_CITIES,
    reports.report_by_country_and_rank: reports_sql.REPORT_BY_COUNTRY_AND_RANK,
    reports.report_sorted_by_column: reports_sql.REPORT_SORTED_BY_COLUMN,
    reports.report_sorted_by_score: reports_sql.REPORT_SORTED_BY_SCORE,
    reports.report_sorted_by_label: reports_sql.REPORT_SORTED_BY_LABEL,
    reports.export_report_json: reports_sql.WHOLE_REPORT,
    reports.export_report_csv: reports_sql.WHOLE_REPORT,
    crawl.archive_pages: crawl_sql.ARCHIVED_PAGES,
    lookups.flatten_lookup_responses: lookups_sql.FLATTENED_ITEMS,
    lookups.lookup_page_coverage: lookups_sql.PAGE_COVERAGE,
    lookups.refresh_country_lookup: lookups_sql.COUNTRY_SNAPSHOT,
    lookups.refresh_city_lookup: lookups_sql.CITY_SNAPSHOT,
    lookups.enrich_countries: lookups_sql.ENRICHED_COUNTRIES,
    lookups.enrich_cities: lookups_sql.ENRICHED_CITIES,
    lookups.lookup_miss_candidates: lookups_sql.MISS_CANDIDATES,
    merges.merge_continents: merges_sql.MERGED_CONTINENTS,
    merges.merge_currencies: merges_sql.MERGED_CURRENCIES,
    merges.merge_countries: merges_sql.MERGED_COUNTRIES,
    merges.merge_cities: merges_sql.MERGED_CITIES,
    merges.preview_city_changes: merges_sql.CITY_CHANGES,
    merges.insert_stub_cities: merges_sql.STUB_CITIES,
    merges.backfill_city_geodata: merges_sql.BACKFILLED_CITIES,
    merges.merge_attribute_dictionary: merges_sql.MERGED_ATTRIBUTE_DICTIONARY,
    merges.merge_city_attributes: merges_sql.MERGED_CITY_ATTRIBUTES,
    merges.merge_weather: merges_sql.MERGED_WEATHER,
    merges.merge_photos: merges_sql.MERGED_PHOTOS,
    merges.merge_pros_cons: merges_sql.MERGED_PROS_AND_CONS,
    merges.merge_relationships: merges_sql.MERGED_RELATIONSHIPS,
    merges.append_new_reviews: merges_sql.APPENDED_REVIEWS,
    quality.check_constraints: quality_sql.BROKEN_CONSTRAINTS,
    quality.duplicate_reviews: quality_sql.DUPLICATE_REVIEWS,
    quality.withdrawn_attributes: quality_sql.WITHDRAWN_ATTRIBUTES,
    quality.namesake_conflicts: quality_sql.NAMESAKE_CONFLICTS,
    timelines.review_high_water: timelines_sql.REVIEW_HIGH_WATER,
    timelines.review_activity: timelines_sql.REVIEW_ACTIVITY,
    timelines.reviews_lost_to_mark: timelines_sql.LOST_REVIEWS,
    timelines.attribute_history: timelines_sql.ATTRIBUTE_HISTORY,
    insights.top_cities_per_country: insights_sql.TOP_CITIES_PER_COUNTRY,
    insights.score_rollup: insights_sql.SCORE_ROLLUP,
    insights.living_costs_by_country: insights_sql.LIVING_COSTS_BY_COUNTRY,
    insights.common_pros_cons: insights_sql.COMMON_PROS_CONS,
    insights.monthly_shortlist: insights_sql.MONTHLY_SHORTLIST,
    insights.city_skyline: insights_sql.CITY_SKYLINE,
    insights.best_season: insights_sql.BEST_SEASON,
    profiles.export_city_profiles: profiles_sql.CITY_PROFILE_SUMMARIES,
    network.nearest_cities: network_sql.NEAREST_CITIES,
    network.two_hop_destinations: network_sql.TWO_HOP_DESTINATIONS,
    network.near_regions: network_sql.NEAR_REGIONS,
}
