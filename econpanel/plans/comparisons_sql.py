"""Reference SQL (DuckDB) for the comparisons, written from their definitions. Geometric means are rounded
in the tests, since the two engines add logarithms in another order."""

from __future__ import annotations

from econpanel.functions.sqltext import mean_sql, rr_sql
from econpanel.plans.national_sql import MACRO_CTE, PANEL_CTE, PRICES_CTE

_REGIONAL_CTE = f"""regional AS (
    SELECT region_code, CAST(year(date_from) AS INTEGER) AS year, category_code, {mean_sql("value")} AS avg_price
    FROM prices WHERE region_code IS NOT NULL AND category_code IN (SELECT code FROM categories) GROUP BY 1, 2, 3
)"""

CHAINED_FOOD_PRICE_INDEX_SQL = f"""
WITH RECURSIVE {PRICES_CTE},
years AS (SELECT year, lag(year) OVER (ORDER BY year) AS before, row_number() OVER (ORDER BY year) AS k FROM (SELECT DISTINCT year FROM cats)),
links AS (
    SELECT y.year, y.k, count(b.avg_price) AS n,
           exp(avg(CASE WHEN b.avg_price > 0 THEN ln(CAST(a.avg_price AS DOUBLE) / CAST(b.avg_price AS DOUBLE)) END)) AS link
    FROM years y LEFT JOIN cats a ON a.year = y.year AND a.avg_price > 0
    LEFT JOIN cats b ON b.year = y.before AND b.category_code = a.category_code AND b.avg_price > 0
    GROUP BY y.year, y.k
),
chain AS (
    SELECT year, k, n, link, CAST(100 AS DOUBLE) AS price_index FROM links WHERE k = 1
    UNION ALL
    SELECT l.year, l.k, l.n, l.link, c.price_index * l.link FROM links l JOIN chain c ON l.k = c.k + 1
)
SELECT year, n AS matched_categories, link, price_index FROM chain
"""

REGIONAL_PRICE_LEVEL_SQL = f"""
WITH {PRICES_CTE}, {_REGIONAL_CTE}
SELECT r.region_code, (SELECT name FROM price_regions g WHERE g.code = r.region_code) AS region_name, r.year,
       count(*) AS category_count,
       100 * exp(avg(ln(CAST(r.avg_price AS DOUBLE) / CAST(c.avg_price AS DOUBLE)))) AS price_level
FROM regional r JOIN cats c ON c.year = r.year AND c.category_code = r.category_code
WHERE r.avg_price > 0 AND c.avg_price > 0
GROUP BY r.region_code, r.year
"""

EUROPEAN_GDP_PER_HEAD_RANKING_SQL = f"""
WITH {PANEL_CTE}, {MACRO_CTE},
heads AS (
    SELECT year, country, country_code, {rr_sql("gdp", "population")} AS gdp_per_head
    FROM macro WHERE gdp IS NOT NULL AND population > 0
)
SELECT h.year, h.country, h.country_code, h.gdp_per_head,
       CAST(1 + (SELECT count(*) FROM heads o WHERE o.year = h.year AND o.gdp_per_head > h.gdp_per_head) AS INTEGER) AS rank,
       {rr_sql("h.gdp_per_head * 100", "z.gdp_per_head")} AS pct_of_home
FROM heads h LEFT JOIN heads z ON z.year = h.year AND z.country_code = 'CZE'
"""

REGIONAL_REAL_WAGE_INDEX_SQL = f"""
WITH {PANEL_CTE}, {_REGIONAL_CTE},
years AS (SELECT year, max(CASE WHEN industry_branch_code IS NULL THEN avg_salary END) AS avg_salary FROM panel GROUP BY year),
basket AS (
    SELECT region_code, category_code FROM regional JOIN years USING (year) WHERE avg_price IS NOT NULL
    GROUP BY 1, 2 HAVING count(*) = (SELECT count(*) FROM years)
),
yearly AS (
    SELECT region_code, year, count(*) AS category_count, {mean_sql("avg_price")} AS basket_price, avg_salary
    FROM regional JOIN basket USING (region_code, category_code) JOIN years USING (year) GROUP BY region_code, year, avg_salary
),
based AS (
    SELECT *, first_value(basket_price) OVER w AS p0, first_value(avg_salary) OVER w AS s0
    FROM yearly WINDOW w AS (PARTITION BY region_code ORDER BY year)
)
SELECT region_code, year, category_count, basket_price, avg_salary,
       {rr_sql("avg_salary", "basket_price")} AS baskets_bought,
       {rr_sql("avg_salary * p0 * 100", "basket_price * s0")} AS real_wage_index
FROM based
"""
