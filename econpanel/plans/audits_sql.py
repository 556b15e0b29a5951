"""Reference SQL (DuckDB) for the input audits; see ``national_sql``."""

from __future__ import annotations

from econpanel.functions.sqltext import mean_sql


def _profile(table: str, columns: tuple[str, ...], year: str) -> str:
    parts = [
        f"""SELECT '{c}' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(DISTINCT {c}) AS distinct_count,
       (SELECT CAST(min({year}) AS INTEGER) FROM {table}) AS first_year,
       (SELECT CAST(max({year}) AS INTEGER) FROM {table}) AS last_year
FROM {table}"""
        for c in columns
    ]
    return "\nUNION ALL\n".join(parts)


PROFILE_PRICES_SQL = _profile(
    "prices",
    ("id", "value", "category_code", "date_from", "date_to", "region_code"),
    "year(date_from)",
)
PROFILE_PAYROLL_SQL = _profile(
    "payroll",
    (
        "id",
        "value",
        "value_type_code",
        "unit_code",
        "calculation_code",
        "industry_branch_code",
        "payroll_year",
        "payroll_quarter",
    ),
    "payroll_year",
)
PROFILE_ECONOMIES_SQL = _profile(
    "economies", ("country", "year", "gdp", "gini", "population"), "year"
)

PAYROLL_CODE_PAIR_AUDIT_SQL = """
SELECT value_type_code, unit_code, count(*) AS row_count,
       coalesce((value_type_code = 5958 AND unit_code = 80403)
                OR (value_type_code = 316 AND unit_code = 200), false) AS allowed
FROM payroll GROUP BY 1, 2
"""

REPAIR_UNIT_CODES_SQL = """
SELECT id, value, value_type_code,
       CASE unit_code WHEN 200 THEN 80403 WHEN 80403 THEN 200 ELSE unit_code END AS unit_code,
       calculation_code, industry_branch_code, payroll_year, payroll_quarter
FROM payroll
"""

PAYROLL_GRAIN_CHECK_SQL = """
SELECT payroll_year, payroll_quarter, industry_branch_code, value_type_code,
       count(*) AS row_count, count(DISTINCT calculation_code) AS calculation_count
FROM payroll GROUP BY 1, 2, 3, 4 HAVING count(*) <> 2
"""

ECONOMIES_GRAIN_CHECK_SQL = """
SELECT country, year, count(*) AS row_count FROM economies GROUP BY 1, 2 HAVING count(*) > 1
"""

PRICE_GRAIN_CHECK_SQL = """
SELECT category_code, region_code, date_from, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM prices GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

DIMENSION_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS row_count
FROM {t} GROUP BY {k} HAVING count(*) > 1"""
    for t, k in (
        ("industries", "code"),
        ("categories", "code"),
        ("price_regions", "code"),
        ("payroll_value_types", "code"),
        ("payroll_units", "code"),
        ("payroll_calculations", "code"),
        ("countries", "country"),
    )
)

FOREIGN_KEY_COVERAGE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{fact}.{key}' AS relation, count(*) AS fact_rows,
       count(*) FILTER (WHERE f.{key} IS NULL) AS null_rows,
       count(*) FILTER (WHERE f.{key} IN (SELECT {dkey} FROM {dim})) AS matched_rows,
       count(*) FILTER (WHERE f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT {dkey} FROM {dim}))
           AS orphan_rows,
       count(DISTINCT f.{key}) FILTER (
           WHERE f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT {dkey} FROM {dim})) AS orphan_keys
FROM {fact} f"""
    for fact, key, dim, dkey in (
        ("prices", "category_code", "categories", "code"),
        ("prices", "region_code", "price_regions", "code"),
        ("payroll", "industry_branch_code", "industries", "code"),
        ("payroll", "value_type_code", "payroll_value_types", "code"),
        ("payroll", "unit_code", "payroll_units", "code"),
        ("payroll", "calculation_code", "payroll_calculations", "code"),
        ("economies", "country", "countries", "country"),
    )
)

RECONCILE_PRICE_TOTALS_SQL = f"""
WITH g AS (
    SELECT CAST(year(date_from) AS INTEGER) AS year, category_code,
           {mean_sql("CASE WHEN region_code IS NULL THEN value END")} AS total_mean,
           {mean_sql("CASE WHEN region_code IS NOT NULL THEN value END")} AS detail_mean,
           count(*) FILTER (WHERE region_code IS NULL) AS total_rows,
           count(*) FILTER (WHERE region_code IS NOT NULL) AS detail_rows
    FROM prices WHERE category_code IN (SELECT code FROM categories)
    GROUP BY 1, 2
)
SELECT year, category_code, total_mean, detail_mean,
       CAST(total_mean - detail_mean AS DECIMAL(18,2)) AS difference, total_rows, detail_rows
FROM g
"""

RECONCILE_WAGE_TOTALS_SQL = f"""
WITH g AS (
    SELECT payroll_year, payroll_quarter, value_type_code, calculation_code, unit_code,
           {mean_sql("CASE WHEN industry_branch_code IS NULL THEN value END")} AS total_mean,
           {mean_sql("CASE WHEN industry_branch_code IS NOT NULL THEN value END")} AS detail_mean
    FROM payroll GROUP BY 1, 2, 3, 4, 5
)
SELECT *, CAST(total_mean - detail_mean AS DECIMAL(18,2)) AS difference FROM g
"""
