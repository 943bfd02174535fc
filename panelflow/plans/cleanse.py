"""Checkout cleanse: confirmed purchases per day and demographic cell.

Checkout page views are reduced to the rows that meet a purchase-confirmation
URL rule, summed per (day, country, platform, age, gender) and fitted back to
the source's 12-column layout with the collapsed columns set to constants.

Plan shape: ``Scan -> Filter -> partial HashAggregate -> Exchange(keys) ->
final HashAggregate -> Project``: a single shuffle, of partially aggregated
rows only, and the filter runs inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.change import exceeds, percent_change
from ..functions.patterns import CHECKOUT_RULES, Rule, any_rule, domain_patterns, like_ci
from ..operators.aggregates import null_safe_sum, zero_sum
from ..operators.filters import url_rule_filter
from ..operators.projection import constant_projection
from ..operators.windows import previous_value

# The 12-column layout of checkout traffic, as (name, Spark type).
CLEAN_LAYOUT = (
    ("udate", "date"), ("domain", "string"), ("countrycode", "string"), ("platform", "string"),
    ("browsertype", "string"), ("gender", "string"), ("age", "string"), ("episodeid", "string"),
    ("path", "string"), ("params", "string"), ("uniqueguids", "bigint"), ("pageviews", "int"),
)
# Columns the cleanse collapses, and the constants that replace them.
CLEAN_CONSTANTS = {
    "domain": "ebay", "browsertype": "CHROME", "episodeid": "", "path": "", "params": "", "pageviews": 0,
}
CLEAN_KEYS = ("udate", "countrycode", "platform", "age", "gender")
CLEAN_MEASURE = "uniqueguids"


def checkout_cleanse(df: DataFrame, rules: tuple[Rule, ...] = CHECKOUT_RULES, keys=CLEAN_KEYS,
                     measure: str = CLEAN_MEASURE, constants=CLEAN_CONSTANTS, layout=CLEAN_LAYOUT) -> DataFrame:
    """Confirmed checkout rows summed per key cell, in the source layout."""
    confirmed = url_rule_filter(df.select(*keys, measure, "domain", "path", "params"), rules)
    summed = confirmed.groupBy(*keys).agg(null_safe_sum(measure).alias(measure))
    return constant_projection(summed, layout, constants)


def fit_layout(df: DataFrame, layout=CLEAN_LAYOUT, constants=CLEAN_CONSTANTS) -> DataFrame:
    """Every row in the source layout, collapsed columns replaced by constants (no aggregation)."""
    layout = tuple((n, "int" if n == CLEAN_MEASURE else t) for n, t in layout)
    return constant_projection(df, layout, constants)


def rule_hits(df: DataFrame, rules: tuple[Rule, ...] = CHECKOUT_RULES, measure: str = CLEAN_MEASURE) -> DataFrame:
    """Rows and measure total per rule (``rule`` 1..n) and for any rule (``rule`` 0).

    One pass: each row's rule flags are computed once and summed with
    conditional aggregates, then the single result row is unpivoted.
    """
    flags = [(r.number, r.to_column()) for r in rules] + [(0, any_rule(rules))]
    aggs = []
    for n, cond in flags:
        aggs.append(F.count_if(cond).alias(f"rows_{n}"))
        aggs.append(zero_sum(F.when(cond, F.col(measure))).alias(f"sum_{n}"))
    wide = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(f"rows_{n}").alias("rows"), F.col(f"sum_{n}").alias(measure))
        for n, _ in sorted(flags)
    ]))
    return wide.select(stacked.alias("r")).select("r.rule", "r.rows", F.col(f"r.{measure}").alias(measure))


def conversion_rate(df: DataFrame, rules: tuple[Rule, ...] = CHECKOUT_RULES, measure: str = CLEAN_MEASURE) -> DataFrame:
    """Share of checkout visitors per (day, country) that reached a confirmed purchase."""
    out = df.groupBy("udate", "countrycode").agg(
        null_safe_sum(measure).alias("visitors"),
        zero_sum(F.when(any_rule(rules), F.col(measure))).alias("confirmed"),
    )
    rate = F.when((F.col("visitors") == 0) | F.col("visitors").isNull(), F.lit(None).cast("double")).otherwise(
        F.col("confirmed").cast("double") / F.col("visitors").cast("double"))
    return out.withColumn("rate", rate)


def confirmed_variation(df: DataFrame, threshold: float = 10.0, rules: tuple[Rule, ...] = CHECKOUT_RULES) -> DataFrame:
    """Days whose total confirmed visitors moved more than ``threshold`` percent
    from the previous present day, over the whole cleansed history."""
    clean = checkout_cleanse(df, rules)
    daily = clean.groupBy("udate").agg(null_safe_sum(CLEAN_MEASURE).alias("visitors"))
    with_prev = previous_value(daily, "udate", "visitors")
    pct = with_prev.withColumn("pct_diff", percent_change(F.col("visitors"), F.col("prev_visitors")))
    return pct.filter(exceeds(F.col("pct_diff"), threshold)).select("udate", "visitors", "prev_visitors", "pct_diff")


def pattern_matches(df: DataFrame, patterns: list[str] | None = None) -> DataFrame:
    """Every distinct non-NULL domain tested against each domain pattern of the rules."""
    pats = patterns if patterns is not None else domain_patterns()
    domains = df.select("domain").filter(F.col("domain").isNotNull()).distinct()
    # The pattern list is a fixed handful of literals: exploding it per domain
    # keeps the work on the (distinct, already reduced) domains, with no join.
    pat = F.explode(F.array(*[F.lit(p) for p in pats])).alias("pattern")
    return domains.select("domain", pat).select("domain", "pattern", like_ci(F.col("domain"), F.col("pattern")).alias("matches"))


_RULES_SQL = """(
        (path = '/xo/view' AND params = 'success')
        OR (domain ILIKE '%checkout.payments.%ebay.%' AND path ILIKE '/ws/eBayISAPI.dll' AND params = 'success')
        OR (domain ILIKE '%mbuy%' AND params = 'success')
        OR (domain ILIKE 'pay.ebay%' AND params = 'success')
        OR (domain ILIKE '%ebay.vn' AND path ILIKE '/frontend/payment/success')
        OR (domain = 'order2.ebay.in' AND path ILIKE '/_sparkrop/OrderConfirm'))"""

# Expected-result SQL (DuckDB) for the cleanse over the raw checkout table.
CHECKOUT_CLEANSE_SQL = f"""
SELECT udate, 'ebay' AS domain, countrycode, platform, 'CHROME' AS browsertype, gender, age,
       '' AS episodeid, '' AS path, '' AS params, CAST(SUM(uniqueguids) AS BIGINT) AS uniqueguids,
       CAST(0 AS INTEGER) AS pageviews
FROM checkout_visits
WHERE {_RULES_SQL}
GROUP BY udate, countrycode, platform, age, gender
"""

URL_RULE_FILTER_SQL = f"SELECT * FROM checkout_visits WHERE {_RULES_SQL}"

CONSTANT_PROJECTION_SQL = """
SELECT udate, 'ebay' AS domain, countrycode, platform, 'CHROME' AS browsertype, gender, age,
       '' AS episodeid, '' AS path, '' AS params, uniqueguids, CAST(0 AS INTEGER) AS pageviews
FROM checkout_visits
"""

DIMENSION_SUM_SQL = """
SELECT udate, countrycode, platform, age, gender, CAST(SUM(uniqueguids) AS BIGINT) AS uniqueguids,
       CAST(COUNT(*) AS BIGINT) AS n_rows
FROM checkout_visits GROUP BY udate, countrycode, platform, age, gender
"""

CHECKOUT_CONVERSION_RATE_SQL = f"""
SELECT udate, countrycode, visitors, confirmed,
       CASE WHEN visitors = 0 OR visitors IS NULL THEN NULL ELSE confirmed / visitors END AS rate
FROM (
  SELECT udate, countrycode, CAST(SUM(uniqueguids) AS BIGINT) AS visitors,
         CAST(COALESCE(SUM(CASE WHEN {_RULES_SQL} THEN uniqueguids END), 0) AS BIGINT) AS confirmed
  FROM checkout_visits GROUP BY udate, countrycode)
"""

PATTERN_MATCH_SQL = """
SELECT domain, pattern, domain ILIKE pattern AS matches
FROM (SELECT DISTINCT domain FROM checkout_visits WHERE domain IS NOT NULL)
CROSS JOIN (VALUES ('%checkout.payments.%ebay.%'), ('%mbuy%'), ('pay.ebay%'), ('%ebay.vn')) p(pattern)
"""

CHECKOUT_RULE_HITS_SQL = """
WITH f AS (
  SELECT uniqueguids,
    COALESCE(path = '/xo/view' AND params = 'success', FALSE) AS r1,
    COALESCE(domain ILIKE '%checkout.payments.%ebay.%' AND path ILIKE '/ws/eBayISAPI.dll' AND params = 'success', FALSE) AS r2,
    COALESCE(domain ILIKE '%mbuy%' AND params = 'success', FALSE) AS r3,
    COALESCE(domain ILIKE 'pay.ebay%' AND params = 'success', FALSE) AS r4,
    COALESCE(domain ILIKE '%ebay.vn' AND path ILIKE '/frontend/payment/success', FALSE) AS r5,
    COALESCE(domain = 'order2.ebay.in' AND path ILIKE '/_sparkrop/OrderConfirm', FALSE) AS r6
  FROM checkout_visits)
SELECT rule, CAST(COUNT(*) FILTER (WHERE hit) AS BIGINT) AS rows,
       CAST(COALESCE(SUM(uniqueguids) FILTER (WHERE hit), 0) AS BIGINT) AS uniqueguids
FROM (
  SELECT 0 AS rule, (r1 OR r2 OR r3 OR r4 OR r5 OR r6) AS hit, uniqueguids FROM f
  UNION ALL SELECT 1, r1, uniqueguids FROM f UNION ALL SELECT 2, r2, uniqueguids FROM f
  UNION ALL SELECT 3, r3, uniqueguids FROM f UNION ALL SELECT 4, r4, uniqueguids FROM f
  UNION ALL SELECT 5, r5, uniqueguids FROM f UNION ALL SELECT 6, r6, uniqueguids FROM f)
GROUP BY rule
"""

CHECKOUT_CONFIRMED_VARIATION_SQL = f"""
WITH d AS (
  SELECT udate, CAST(SUM(uniqueguids) AS BIGINT) AS visitors FROM checkout_visits WHERE {_RULES_SQL} GROUP BY udate),
p AS (SELECT udate, visitors, LAG(visitors) OVER (ORDER BY udate) AS prev_visitors FROM d),
c AS (
  SELECT udate, visitors, prev_visitors,
    CASE WHEN visitors IS NULL OR prev_visitors IS NULL THEN NULL
         WHEN prev_visitors = visitors THEN 0.0
         WHEN prev_visitors = 0 THEN 999999.99
         ELSE sign(visitors - prev_visitors) * sign(prev_visitors)
              * ((abs(visitors - prev_visitors) * 20000 + abs(prev_visitors)) // (2 * abs(prev_visitors))) / 100.0
    END AS pct_diff FROM p)
SELECT udate, visitors, prev_visitors, CAST(pct_diff AS DOUBLE) AS pct_diff FROM c WHERE pct_diff > 10 OR pct_diff < -10
"""
