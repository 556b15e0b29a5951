"""Reference SQL (DuckDB) for the regional questions; see ``national_sql``."""

from __future__ import annotations

from econpanel.functions.sqltext import growth_sql, mean_sql, rr_sql
from econpanel.plans.national_sql import MACRO_CTE, PANEL_CTE, WAGES_CTE

REGIONAL_CTE = f"""regional AS (
    SELECT a.region_code, r.name AS region_name, a.year, a.category_code, a.avg_price, a.value_count
    FROM (
        SELECT p.region_code, CAST(year(p.date_from) AS INTEGER) AS year, p.category_code,
               {mean_sql("p.value")} AS avg_price, count(*) AS value_count
        FROM prices p
        WHERE p.region_code IS NOT NULL AND p.category_code IN (SELECT code FROM categories)
        GROUP BY 1, 2, 3
    ) a LEFT JOIN price_regions r ON r.code = a.region_code
)"""

TOTAL_WAGE_CTE = f"""{WAGES_CTE},
total_wage AS (SELECT year, avg_salary FROM wages WHERE industry_branch_code IS NULL)"""

BASKET_CTE = f"""basket AS (
    SELECT region_code, year, {mean_sql("avg_price")} AS regional_basket
    FROM regional GROUP BY region_code, year
)"""

REGIONAL_ANNUAL_PRICES_SQL = f"WITH {REGIONAL_CTE} SELECT * FROM regional"

REGIONAL_PRICE_GROWTH_SQL = f"""
WITH {REGIONAL_CTE},
t AS (
    SELECT region_code, category_code, year, avg_price,
           lag(avg_price) OVER (PARTITION BY region_code, category_code ORDER BY year) AS prev_price
    FROM regional
)
SELECT *, {growth_sql("avg_price", "prev_price")} AS yoy_growth FROM t WHERE prev_price IS NOT NULL
"""

REGIONAL_SLOWEST_RISING_CATEGORY_SQL = f"""
WITH g AS ({REGIONAL_PRICE_GROWTH_SQL}),
m AS (
    SELECT region_code, category_code, {mean_sql("yoy_growth")} AS avg_yoy_growth
    FROM g GROUP BY region_code, category_code
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY region_code ORDER BY avg_yoy_growth ASC NULLS LAST, category_code) AS rk
    FROM m
)
SELECT r.region_code, r.category_code, c.name AS category_name, r.avg_yoy_growth
FROM ranked r LEFT JOIN categories c ON c.code = r.category_code
WHERE rk = 1
"""

REGIONAL_PURCHASING_POWER_SQL = f"""
WITH {REGIONAL_CTE}, {TOTAL_WAGE_CTE}
SELECT g.region_code, g.year, g.category_code, g.avg_price, w.avg_salary,
       {rr_sql("w.avg_salary", "g.avg_price", 0)} AS purchasable_units
FROM regional g JOIN total_wage w ON w.year = g.year
"""

REGIONAL_PURCHASING_POWER_ENDPOINTS_SQL = f"""
WITH {PANEL_CTE}, rp AS ({REGIONAL_PURCHASING_POWER_SQL})
SELECT * FROM rp
WHERE category_code IN (211101, 214201)
  AND year IN ((SELECT min(year) FROM panel), (SELECT max(year) FROM panel))
"""

REGIONAL_PRICE_WAGE_GAP_SQL = f"""
WITH {REGIONAL_CTE}, {TOTAL_WAGE_CTE}, {BASKET_CTE},
t AS (
    SELECT b.region_code, b.year, b.regional_basket, w.avg_salary,
           lag(b.regional_basket) OVER x AS pp, lag(w.avg_salary) OVER x AS ps
    FROM basket b JOIN total_wage w ON w.year = b.year
    WINDOW x AS (PARTITION BY b.region_code ORDER BY b.year)
)
SELECT region_code, year, regional_basket,
       {growth_sql("regional_basket", "pp")} AS price_growth_pct,
       {growth_sql("avg_salary", "ps")} AS salary_growth_pct,
       {rr_sql("(regional_basket * ps - avg_salary * pp) * 100", "pp * ps")} AS diff_growth_pct
FROM t WHERE pp IS NOT NULL AND ps IS NOT NULL
"""

REGIONAL_PRICE_DECLINE_SUMMARY_SQL = f"""
WITH {REGIONAL_CTE},
t AS (
    SELECT region_code, category_code, year, avg_price,
           lag(avg_price) OVER (PARTITION BY region_code, category_code ORDER BY year) AS prev
    FROM regional
)
SELECT region_code, category_code,
       count(*) FILTER (WHERE avg_price < prev) AS decline_years,
       CAST(min(year) FILTER (WHERE avg_price < prev) AS INTEGER) AS first_decline_year,
       CAST(max(year) FILTER (WHERE avg_price < prev) AS INTEGER) AS last_decline_year
FROM t GROUP BY region_code, category_code HAVING count(*) >= 2
"""

REGIONAL_GDP_PRICE_RESPONSE_SQL = f"""
WITH {PANEL_CTE}, {MACRO_CTE}, {REGIONAL_CTE}, {BASKET_CTE},
base AS (
    SELECT b.region_code, b.year, m.gdp, b.regional_basket,
           lag(m.gdp) OVER x AS pg, lag(b.regional_basket) OVER x AS pp
    FROM basket b JOIN macro m ON m.year = b.year AND m.country_code = 'CZE'
    WINDOW x AS (PARTITION BY b.region_code ORDER BY b.year)
)
SELECT c.region_code, c.year,
       {rr_sql(growth_sql("c.regional_basket", "c.pp"), growth_sql("c.gdp", "c.pg"))}
           AS price_vs_gdp_growth,
       {rr_sql("(c.regional_basket - c.pp) * nullif(p.pg, 0)", "c.pp * (p.gdp - p.pg)")}
           AS price_vs_gdp_growth_lag
FROM base c JOIN base p ON p.region_code = c.region_code AND c.year = p.year + 1
WHERE c.pg IS NOT NULL AND c.pp IS NOT NULL AND p.pg IS NOT NULL
"""

REGIONAL_BASKET_COVERAGE_SQL = """
SELECT a.region_code, r.name AS region_name, a.year, a.category_count, a.row_count
FROM (
    SELECT p.region_code, CAST(year(p.date_from) AS INTEGER) AS year,
           count(DISTINCT p.category_code) AS category_count, count(*) AS row_count
    FROM prices p
    WHERE p.region_code IS NOT NULL AND p.category_code IN (SELECT code FROM categories)
    GROUP BY 1, 2
) a LEFT JOIN price_regions r ON r.code = a.region_code
"""
