"""Reference SQL (DuckDB) for the per-industry questions; see ``national_sql``."""

from __future__ import annotations

from econpanel.functions.sqltext import growth_sql, mean_sql, rr_sql
from econpanel.plans.national_sql import MACRO_CTE, NATIONAL_CTE, PANEL_CTE, WAGES_CTE

WAGE_CHANGES_CTE = f"""{WAGES_CTE},
changes AS (
    SELECT industry_branch_code, year, avg_salary,
           lag(avg_salary) OVER (PARTITION BY industry_branch_code ORDER BY year) AS prev_salary
    FROM wages
)"""

INDUSTRY_WAGE_CHANGES_SQL = f"""
WITH {WAGE_CHANGES_CTE}
SELECT industry_branch_code, year, avg_salary, prev_salary,
       CAST(avg_salary - prev_salary AS DECIMAL(18,2)) AS salary_diff,
       CASE WHEN avg_salary < prev_salary THEN 1 ELSE 0 END AS decline_flag
FROM changes WHERE prev_salary IS NOT NULL
"""

INDUSTRY_WAGE_GROWTH_SQL = f"""
WITH {WAGE_CHANGES_CTE}
SELECT industry_branch_code, year, avg_salary, prev_salary,
       {growth_sql("avg_salary", "prev_salary")} AS wage_growth_pct
FROM changes WHERE prev_salary IS NOT NULL
"""

INDUSTRY_WAGE_GROWTH_RANKING_SQL = f"""
WITH g AS ({INDUSTRY_WAGE_GROWTH_SQL}),
m AS (
    SELECT industry_branch_code, {mean_sql("wage_growth_pct")} AS avg_wage_growth,
           count(wage_growth_pct) AS rate_count
    FROM g WHERE industry_branch_code IS NOT NULL GROUP BY industry_branch_code
)
SELECT *, CAST(row_number() OVER (
           ORDER BY avg_wage_growth ASC NULLS LAST, industry_branch_code COLLATE "C") AS INTEGER)
       AS growth_rank
FROM m
"""

INDUSTRY_DECLINE_BY_CODE_SQL = f"""
WITH c AS ({INDUSTRY_WAGE_CHANGES_SQL})
SELECT c.industry_branch_code, i.name AS industry_branch_name,
       count(*) FILTER (WHERE decline_flag = 1) AS decline_years,
       CAST(min(year) FILTER (WHERE decline_flag = 1) AS INTEGER) AS first_decline_year,
       CAST(max(year) FILTER (WHERE decline_flag = 1) AS INTEGER) AS last_decline_year
FROM c LEFT JOIN industries i ON i.code = c.industry_branch_code
WHERE c.industry_branch_code IS NOT NULL
GROUP BY c.industry_branch_code, i.name
"""

QUARTERLY_WAGE_GROWTH_SQL = f"""
WITH q AS (
    SELECT industry_branch_code, payroll_year, payroll_quarter, {mean_sql("value")} AS avg_salary
    FROM payroll
    WHERE value_type_code = 5958 AND calculation_code = 200 AND unit_code = 200
    GROUP BY 1, 2, 3
),
t AS (
    SELECT *, lag(avg_salary) OVER (
        PARTITION BY industry_branch_code ORDER BY payroll_year, payroll_quarter) AS prev_salary
    FROM q
)
SELECT industry_branch_code, payroll_year, payroll_quarter, avg_salary, prev_salary,
       {growth_sql("avg_salary", "prev_salary")} AS growth_pct
FROM t WHERE prev_salary IS NOT NULL
"""

FTE_VS_PHYSICAL_WAGES_SQL = f"""
WITH m AS (
    SELECT payroll_year AS year, industry_branch_code,
           {mean_sql("CASE WHEN calculation_code = 200 THEN value END")} AS fte_wage,
           {mean_sql("CASE WHEN calculation_code = 100 THEN value END")} AS physical_wage
    FROM payroll
    WHERE value_type_code = 5958 AND unit_code = 200 AND calculation_code IN (100, 200)
    GROUP BY 1, 2
)
SELECT *, {rr_sql("fte_wage", "physical_wage", 4)} AS fte_to_physical FROM m
"""

INDUSTRY_PRICE_WAGE_GAP_SQL = f"""
WITH {PANEL_CTE}, {NATIONAL_CTE},
rows AS (
    SELECT DISTINCT p.industry_branch_code, p.year, p.avg_salary
    FROM panel p WHERE p.industry_branch_code IS NOT NULL
),
t AS (
    SELECT r.industry_branch_code, r.year, n.avg_price, r.avg_salary,
           lag(n.avg_price) OVER w AS pp, lag(r.avg_salary) OVER w AS ps
    FROM rows r LEFT JOIN national n ON n.year = r.year
    WINDOW w AS (PARTITION BY r.industry_branch_code ORDER BY r.year)
)
SELECT industry_branch_code, year,
       {growth_sql("avg_price", "pp")} AS price_growth_pct,
       {growth_sql("avg_salary", "ps")} AS salary_growth_pct,
       {rr_sql("(avg_price * ps - avg_salary * pp) * 100", "pp * ps")} AS diff_growth_pct
FROM t WHERE pp IS NOT NULL AND ps IS NOT NULL
"""

INDUSTRY_GDP_RESPONSE_SQL = f"""
WITH {PANEL_CTE}, {MACRO_CTE},
rows AS (
    SELECT DISTINCT p.industry_branch_code, p.year, p.avg_salary
    FROM panel p WHERE p.industry_branch_code IS NOT NULL
),
base AS (
    SELECT r.industry_branch_code, r.year, m.gdp, r.avg_salary,
           lag(m.gdp) OVER w AS pg, lag(r.avg_salary) OVER w AS ps
    FROM rows r JOIN macro m ON m.year = r.year AND m.country_code = 'CZE'
    WINDOW w AS (PARTITION BY r.industry_branch_code ORDER BY r.year)
)
SELECT c.industry_branch_code, c.year,
       {rr_sql(growth_sql("c.avg_salary", "c.ps"), growth_sql("c.gdp", "c.pg"))} AS salary_vs_gdp_growth,
       {rr_sql("(c.avg_salary - c.ps) * nullif(p.pg, 0)", "c.ps * (p.gdp - p.pg)")}
           AS salary_vs_gdp_growth_lag
FROM base c JOIN base p
  ON p.industry_branch_code = c.industry_branch_code AND c.year = p.year + 1
WHERE c.pg IS NOT NULL AND c.ps IS NOT NULL AND p.pg IS NOT NULL
"""
