"""Reference SQL (DuckDB) for the cleaning jobs, written from their definitions."""

from __future__ import annotations

from econpanel.plans.national_sql import PANEL_CTE

PRICE_OUTLIER_SCREEN_SQL = """
WITH measured AS (
    SELECT DISTINCT id, category_code, region_code, CAST(year(date_from) AS INTEGER) AS year, value
    FROM prices WHERE category_code IN (SELECT code FROM categories)
),
usual AS (
    SELECT category_code, year, median(value) AS median_value FROM measured GROUP BY category_code, year
),
judged AS (
    SELECT id, category_code, region_code, year, value, median_value,
           CASE WHEN value <= 0 THEN 'not_positive'
                WHEN CAST(value AS DECIMAL(24,6)) > 10 * CAST(median_value AS DECIMAL(24,6)) THEN 'high'
                WHEN 10 * CAST(value AS DECIMAL(24,6)) < CAST(median_value AS DECIMAL(24,6)) THEN 'low' END AS reason
    FROM measured JOIN usual USING (category_code, year)
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

_PLAIN = "translate(trim({code}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def _repaired(code: str, codes: str) -> str:
    """The listed code that a delivered one means, as a scalar expression."""
    same = f"{_PLAIN.format(code='l.code')} = {_PLAIN.format(code=code)}"
    return f"""coalesce(
        (SELECT l.code FROM {codes} l WHERE l.code = {code}),
        (SELECT CASE WHEN count(*) = 1 THEN min(l.code) END FROM {codes} l WHERE {same})
    )"""


_JUDGED = f"""
judged_prices AS (
    SELECT p.*, category_code IN (SELECT code FROM categories) AS fits,
           {_repaired("p.region_code", "price_regions")} AS repaired_code
    FROM (SELECT DISTINCT * FROM main.prices) p
),
judged_payroll AS (
    SELECT p.*, value_type_code IN (SELECT code FROM payroll_value_types)
           AND unit_code IN (SELECT code FROM payroll_units)
           AND calculation_code IN (SELECT code FROM payroll_calculations)
           AND payroll_quarter BETWEEN 1 AND 4 AS fits,
           {_repaired("p.industry_branch_code", "industries")} AS repaired_code
    FROM (SELECT DISTINCT * FROM main.payroll) p
)"""

RECOVER_QUARANTINED_ROWS_SQL = f"""
WITH {_JUDGED}
SELECT 'prices' AS source_table, id, region_code AS delivered_code, repaired_code,
       fits AND (region_code IS NULL OR repaired_code IS NOT NULL) AS recovered
FROM judged_prices
WHERE NOT fits OR region_code NOT IN (SELECT code FROM price_regions)
UNION ALL
SELECT 'payroll', id, industry_branch_code, repaired_code,
       fits AND (industry_branch_code IS NULL OR repaired_code IS NOT NULL)
FROM judged_payroll
WHERE NOT fits OR industry_branch_code NOT IN (SELECT code FROM industries)
"""

CLEANED_WAGE_PRICE_PANEL_SQL = f"""
WITH {_JUDGED},
published AS (WITH {PANEL_CTE} SELECT * FROM panel),
cleaned AS (
    WITH prices AS (
        SELECT * REPLACE (repaired_code AS region_code) FROM judged_prices
        WHERE fits AND (region_code IS NULL OR repaired_code IS NOT NULL)
          AND id NOT IN (SELECT id FROM ({PRICE_OUTLIER_SCREEN_SQL.replace("FROM prices", "FROM main.prices")}))
    ),
    payroll AS (
        SELECT * REPLACE (repaired_code AS industry_branch_code) FROM judged_payroll
        WHERE fits AND (industry_branch_code IS NULL OR repaired_code IS NOT NULL)
    ),
    {PANEL_CTE}
    SELECT * FROM panel
)
SELECT c.year, c.category_code, c.industry_branch_code, c.avg_price, c.avg_salary,
       p.avg_price AS published_avg_price, p.avg_salary AS published_avg_salary
FROM cleaned c LEFT JOIN published p
  ON c.year = p.year AND c.category_code = p.category_code
 AND c.industry_branch_code IS NOT DISTINCT FROM p.industry_branch_code
"""
