"""Reference SQL (DuckDB) for the questions about thin data, written from their definitions."""

from __future__ import annotations

from econpanel.functions.sqltext import rr_sql
from econpanel.plans.industry_sql import INDUSTRY_WAGE_CHANGES_SQL
from econpanel.plans.national_sql import PANEL_CTE

MISJUDGED_WAGE_DECLINES_SQL = f"""
WITH changes AS ({INDUSTRY_WAGE_CHANGES_SQL}),
rows_once AS (
    SELECT DISTINCT id, industry_branch_code AS code, payroll_year AS year, payroll_quarter AS quarter, value FROM payroll
    WHERE value_type_code = 5958 AND calculation_code = 200 AND unit_code = 200
),
quarters AS (SELECT code, year, quarter, avg(value) AS wage FROM rows_once GROUP BY ALL HAVING count(value) > 0),
matched AS (
    SELECT c.industry_branch_code, c.year, c.avg_salary, c.prev_salary, c.decline_flag, count(*) AS shared_quarters,
           {rr_sql("CAST(avg(a.wage) AS DECIMAL(24,6))", "1")} AS matched_salary,
           {rr_sql("CAST(avg(b.wage) AS DECIMAL(24,6))", "1")} AS matched_prev_salary
    FROM changes c
    JOIN quarters a ON a.code IS NOT DISTINCT FROM c.industry_branch_code AND a.year = c.year
    JOIN quarters b ON b.code IS NOT DISTINCT FROM a.code AND b.quarter = a.quarter
    WHERE b.year = (SELECT max(r.year) FROM rows_once r WHERE r.code IS NOT DISTINCT FROM c.industry_branch_code AND r.year < c.year)
    GROUP BY ALL
)
SELECT industry_branch_code, year, avg_salary, prev_salary, shared_quarters, matched_salary, matched_prev_salary,
       CASE decline_flag WHEN 1 THEN 'false_decline' ELSE 'hidden_decline' END AS verdict
FROM matched WHERE (decline_flag = 1) <> (matched_salary < matched_prev_salary)
"""


def _filled(c: str) -> str:
    """One column filled between the nearest known years, and whether it was."""

    def near(pick: str, side: str) -> str:
        return f"(SELECT {pick} FROM economies k WHERE k.country = e.country AND k.year {side} e.year AND k.{c} IS NOT NULL)"

    y0, v0 = near("max(k.year)", "<"), near(f"max_by(CAST(k.{c} AS DOUBLE), k.year)", "<")
    y1, v1 = near("min(k.year)", ">"), near(f"min_by(CAST(k.{c} AS DOUBLE), k.year)", ">")
    line = f"({v0} + ({v1} - {v0}) * (e.year - {y0}) / ({y1} - {y0}))"
    return f"coalesce(CAST(e.{c} AS DOUBLE), {line}) AS {c}, (e.{c} IS NULL AND {line} IS NOT NULL) AS {c}_filled"


FILLED_MACRO_PANEL_SQL = f"""
WITH {PANEL_CTE}
SELECT e.year, e.country, c.iso3 AS country_code, {_filled("gdp")}, {_filled("gini")}, {_filled("population")}
FROM economies e JOIN countries c ON c.country = e.country
WHERE c.continent = 'Europe' AND e.year IN (SELECT DISTINCT year FROM panel)
"""

REGIONAL_SERIES_GAPS_SQL = """
WITH days AS (
    SELECT DISTINCT region_code, category_code, CAST(date_from AS DATE) AS day FROM prices
    WHERE region_code IS NOT NULL AND category_code IN (SELECT code FROM categories)
),
gaps AS (SELECT *, lead(day) OVER (PARTITION BY region_code, category_code ORDER BY day) - day AS gap FROM days),
ranked AS (SELECT *, row_number() OVER (PARTITION BY region_code, category_code ORDER BY gap DESC NULLS LAST, day) AS k FROM gaps)
SELECT region_code, category_code, min(day) AS first_date, max(day) AS last_date, count(*) AS measured_dates,
       CAST(max(gap) AS INTEGER) AS longest_gap_days, max(CASE WHEN k = 1 AND gap IS NOT NULL THEN day END) AS gap_start
FROM ranked GROUP BY region_code, category_code
"""

PRICE_GROWTH_CONTRIBUTIONS_SQL = f"""
WITH {PANEL_CTE},
p AS (SELECT year, category_code, category_name, avg_price FROM panel WHERE industry_branch_code IS NULL AND avg_price IS NOT NULL),
years AS (
    SELECT year, s, m, lag(year) OVER w AS before, lag(s) OVER w AS s0, lag(m) OVER w AS m0
    FROM (SELECT year, sum(avg_price) AS s, count(*) AS m FROM p GROUP BY year) WINDOW w AS (ORDER BY year)
),
both_years AS (
    SELECT y.year, a.category_code, a.category_name, a.avg_price - b.avg_price AS d, y.s0, y.m0,
           count(*) OVER (PARTITION BY y.year) AS n
    FROM years y JOIN p a ON a.year = y.year JOIN p b ON b.year = y.before AND b.category_code = a.category_code
),
moved AS (SELECT year, sum(d) AS d, count(*) AS n FROM both_years GROUP BY year)
SELECT year, category_code, category_name, {rr_sql("d * m0 * 100", "n * s0")} AS contribution FROM both_years
UNION ALL
SELECT y.year, NULL, NULL,
       {rr_sql("(y.s * y.m0 * coalesce(v.n, 1) - y.s0 * y.m * coalesce(v.n, 1) - coalesce(v.d, 0) * y.m * y.m0) * 100", "y.m * coalesce(v.n, 1) * y.s0")}
FROM years y LEFT JOIN moved v ON v.year = y.year WHERE y.before IS NOT NULL
"""
