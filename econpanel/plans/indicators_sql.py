"""Reference SQL (DuckDB) for the derived indicators, written from their definitions."""

from __future__ import annotations

from econpanel.functions.sqltext import growth_sql, mean_sql, rr_sql
from econpanel.plans.national_sql import (
    CATEGORY_PRICE_GROWTH_SQL,
    NATIONAL_CTE,
    PANEL_CTE,
    WAGES_CTE,
)

REAL_WAGE_INDEX_SQL = f"""
WITH {PANEL_CTE},
steady AS (
    SELECT * FROM panel WHERE category_code IN (
        SELECT category_code FROM panel GROUP BY category_code
        HAVING count(DISTINCT year) = (SELECT count(DISTINCT year) FROM panel)
    )
),
{NATIONAL_CTE.replace("FROM panel", "FROM steady")},
based AS (
    SELECT year, avg_salary, avg_price,
           first_value(avg_salary) OVER (ORDER BY year) AS s0,
           first_value(avg_price) OVER (ORDER BY year) AS p0
    FROM national
)
SELECT year, avg_salary, avg_price,
       {rr_sql("avg_salary", "avg_price")} AS wage_in_baskets,
       {rr_sql("avg_salary * p0 * 100", "s0 * avg_price")} AS real_wage_index
FROM based
"""

HEADS_CTE = f"""heads AS (
    SELECT payroll_year AS year, industry_branch_code, {mean_sql("value")} AS avg_headcount
    FROM payroll
    WHERE value_type_code = 316 AND calculation_code = 200 AND unit_code = 80403
    GROUP BY payroll_year, industry_branch_code
)"""

HEADCOUNT_WEIGHTED_WAGE_SQL = f"""
WITH {WAGES_CTE}, {HEADS_CTE},
detail AS (
    SELECT w.year, w.avg_salary, h.avg_headcount
    FROM wages w JOIN heads h ON h.year = w.year AND h.industry_branch_code = w.industry_branch_code
    WHERE w.industry_branch_code IN (SELECT code FROM industries WHERE length(code) = 1)
      AND w.avg_salary IS NOT NULL AND h.avg_headcount IS NOT NULL
),
weighted AS (
    SELECT year, count(*) AS industry_count,
           {rr_sql("sum(avg_salary * avg_headcount)", "sum(avg_headcount)")} AS weighted_salary
    FROM detail GROUP BY year
)
SELECT g.year, g.industry_count, g.weighted_salary, t.avg_salary AS total_salary,
       g.weighted_salary - t.avg_salary AS difference
FROM weighted g LEFT JOIN wages t ON t.year = g.year AND t.industry_branch_code IS NULL
"""

CATEGORY_PRICE_VOLATILITY_SQL = f"""
WITH g AS ({CATEGORY_PRICE_GROWTH_SQL})
SELECT category_code, category_name, count(yoy_growth) AS rate_count,
       {mean_sql("yoy_growth")} AS avg_yoy_growth,
       stddev_samp(CAST(yoy_growth AS DOUBLE)) AS growth_stddev
FROM g GROUP BY category_code, category_name
"""

INDUSTRY_WAGE_DISPERSION_SQL = f"""
WITH {WAGES_CTE},
known AS (
    SELECT year, avg_salary FROM wages
    WHERE industry_branch_code IN (SELECT code FROM industries WHERE length(code) = 1) AND avg_salary IS NOT NULL
)
SELECT year, count(*) AS industry_count, min(avg_salary) AS min_salary, max(avg_salary) AS max_salary,
       {rr_sql("max(avg_salary)", "min(avg_salary)")} AS max_to_min_ratio,
       stddev_pop(CAST(avg_salary AS DOUBLE)) / avg(CAST(avg_salary AS DOUBLE)) AS coefficient_of_variation
FROM known GROUP BY year
"""

INDUSTRY_HEADCOUNT_GROWTH_SQL = f"""
WITH {WAGES_CTE}, {HEADS_CTE},
both_measures AS (
    SELECT w.year, w.industry_branch_code, w.industry_branch_name, w.avg_salary, h.avg_headcount
    FROM wages w JOIN heads h
      ON h.year = w.year AND h.industry_branch_code IS NOT DISTINCT FROM w.industry_branch_code
),
l AS (
    SELECT *, lag(year) OVER s AS py, lag(avg_headcount) OVER s AS ph, lag(avg_salary) OVER s AS ps
    FROM both_measures
    WINDOW s AS (PARTITION BY industry_branch_code ORDER BY year)
)
SELECT industry_branch_code, industry_branch_name, year, avg_headcount,
       {growth_sql("avg_headcount", "ph")} AS headcount_growth,
       avg_salary, {growth_sql("avg_salary", "ps")} AS salary_growth
FROM l WHERE py IS NOT NULL
"""

QUARTERLY_FOOD_PRICES_SQL = f"""
SELECT q.category_code, c.name AS category_name, q.year, q.quarter, q.avg_price, q.value_count
FROM (
    SELECT category_code, CAST(year(date_from) AS INTEGER) AS year,
           CAST(quarter(date_from) AS INTEGER) AS quarter,
           {mean_sql("value")} AS avg_price, count(*) AS value_count
    FROM prices
    WHERE region_code IS NULL AND category_code IN (SELECT code FROM categories)
    GROUP BY 1, 2, 3
) q JOIN categories c ON c.code = q.category_code
"""

QUARTERLY_PRICE_WAGE_GAP_SQL = f"""
WITH qp AS ({QUARTERLY_FOOD_PRICES_SQL}),
prices_q AS (
    SELECT year, quarter, {mean_sql("avg_price")} AS avg_price FROM qp GROUP BY year, quarter
),
wages_q AS (
    SELECT payroll_year AS year, payroll_quarter AS quarter, {mean_sql("value")} AS avg_salary
    FROM payroll
    WHERE value_type_code = 5958 AND calculation_code = 200 AND unit_code = 200
      AND industry_branch_code IS NULL
    GROUP BY 1, 2
),
s AS (
    SELECT p.year, p.quarter, p.avg_price, w.avg_salary,
           lag(p.avg_price) OVER q AS pp, lag(w.avg_salary) OVER q AS ps
    FROM prices_q p JOIN wages_q w ON w.year = p.year AND w.quarter = p.quarter
    WINDOW q AS (ORDER BY p.year, p.quarter)
)
SELECT year, quarter, avg_price, avg_salary,
       {growth_sql("avg_price", "pp")} AS price_growth_pct,
       {growth_sql("avg_salary", "ps")} AS salary_growth_pct,
       {rr_sql("(avg_price * ps - avg_salary * pp) * 100", "pp * ps")} AS diff_growth_pct
FROM s WHERE pp IS NOT NULL AND ps IS NOT NULL
"""
