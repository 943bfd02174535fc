"""Jobs against SQL that states their expected result, run by DuckDB over the same Parquet tables."""

import datetime as dt
import os

import duckdb
import pytest

from panelflow import jobs
from panelflow.plans import analytics as AN
from panelflow.plans import cleanse as C
from panelflow.plans import landing as L
from panelflow.plans import quality as Q
from panelflow.plans import restatement as RS

CASES = [
    (jobs.checkout_cleanse_view, C.CHECKOUT_CLEANSE_SQL),
    (jobs.url_rule_filter, C.URL_RULE_FILTER_SQL),
    (jobs.constant_projection, C.CONSTANT_PROJECTION_SQL),
    (jobs.dimension_sum, C.DIMENSION_SUM_SQL),
    (jobs.pattern_match, C.PATTERN_MATCH_SQL),
    (jobs.checkout_rule_hits, C.CHECKOUT_RULE_HITS_SQL),
    (jobs.checkout_conversion_rate, C.CHECKOUT_CONVERSION_RATE_SQL),
    (jobs.checkout_confirmed_variation, C.CHECKOUT_CONFIRMED_VARIATION_SQL),
    (jobs.daily_total, Q.DAILY_TOTAL_SQL),
    (jobs.previous_value, Q.PREVIOUS_VALUE_SQL),
    (jobs.percent_change, Q.PERCENT_CHANGE_SQL),
    (jobs.threshold_filter, Q.THRESHOLD_FILTER_SQL),
    (jobs.qa_variation_by_segment, Q.QA_VARIATION_BY_SEGMENT_SQL),
    (jobs.duplicate_groups, Q.DUPLICATE_GROUPS_SQL),
    (jobs.qa_duplicate_dates, Q.QA_DUPLICATE_DATES_SQL),
    (jobs.qa_missing_dates, Q.QA_MISSING_DATES_SQL),
    (jobs.qa_missing_dates_all, Q.QA_MISSING_DATES_ALL_SQL),
    (jobs.qa_duplicates_all, Q.QA_DUPLICATES_ALL_SQL),
    (jobs.distinct_values, Q.DISTINCT_VALUES_SQL),
    (jobs.tier_union_job, Q.TIER_UNION_SQL),
    (jobs.append_table, Q.TIER_UNION_SQL),
    (jobs.replace_table, RS.REPLACE_TABLE_SQL),
    (jobs.calendar_anti_join_job, Q.CALENDAR_ANTI_JOIN_SQL),
    (jobs.date_range_filter, Q.DATE_RANGE_FILTER_SQL),
    (jobs.tier_overlap_days, Q.TIER_OVERLAP_DAYS_SQL),
    (jobs.overlap_restatements, Q.OVERLAP_RESTATEMENTS_SQL),
    (jobs.late_arrivals, Q.LATE_ARRIVALS_SQL),
    (jobs.top_episodes_monthly, AN.TOP_EPISODES_MONTHLY_SQL),
    (jobs.viewing_rollup, AN.VIEWING_ROLLUP_SQL),
    (jobs.monthly_visitors_by_country, AN.MONTHLY_VISITORS_BY_COUNTRY_SQL),
    (jobs.season_retention, AN.SEASON_RETENTION_SQL),
    (jobs.variation_drivers, AN.VARIATION_DRIVERS_SQL),
    (jobs.loan_approval_rates, AN.LOAN_APPROVAL_RATES_SQL),
    (jobs.loan_amount_histogram, AN.LOAN_AMOUNT_HISTOGRAM_SQL),
    (jobs.episode_lifetime, AN.EPISODE_LIFETIME_SQL),
    (jobs.hot_key_report, AN.HOT_KEY_REPORT_SQL),
    (jobs.dedup_consolidate, RS.DEDUP_CONSOLIDATE_SQL),
    (jobs.upsert_increment_by_day, RS.UPSERT_INCREMENT_BY_DAY_SQL),
    (jobs.latest_restatement_by_key, RS.LATEST_RESTATEMENT_BY_KEY_SQL),
    (jobs.merge_new_deliveries, RS.LATEST_RESTATEMENT_BY_KEY_SQL),
    (jobs.checkout_cleanse_incremental, C.CHECKOUT_CLEANSE_SQL),
    (jobs.name_strings, L.NAME_STRINGS_SQL),
    (jobs.landing_listing, L.LANDING_LISTING_SQL),
    (jobs.table_discovery, L.TABLE_DISCOVERY_SQL),
    (jobs.load_manifest, L.LOAD_MANIFEST_SQL),
    (jobs.table_selection, L.TABLE_SELECTION_SQL),
    (jobs.common_tables, L.COMMON_TABLES_SQL),
    (jobs.delivery_volume_daily, L.DELIVERY_VOLUME_DAILY_SQL),
    (jobs.sidecar_match, L.SIDECAR_MATCH_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    return v


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def _compare(spark, folder, job, sql):
    got = sorted((tuple(_norm(x) for x in r) for r in job(spark, folder).collect()), key=repr)
    exp = sorted((tuple(_norm(x) for x in r) for r in _duck(folder).execute(sql).fetchall()), key=repr)
    assert len(got) == len(exp)
    assert got == exp


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_expected_sql(spark, sf001, job, sql):
    _compare(spark, sf001, job, sql)


ODD = [c for c in CASES if c[0] not in (jobs.checkout_cleanse_incremental, jobs.merge_new_deliveries,
                                         jobs.upsert_increment_by_day)]


@pytest.mark.parametrize("job,sql", ODD, ids=[c[0].__name__ for c in ODD])
def test_matches_expected_sql_on_odd_rows(spark, data_root, job, sql):
    _compare(spark, f"{data_root}/odd", job, sql)
