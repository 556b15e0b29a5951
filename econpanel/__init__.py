"""Economic panel analysis on Spark.

Rolls wage, food-price and macroeconomic observations up into aligned annual tables, audits and
repairs their codes, and answers questions about them: where wages fell, what a wage buys, which
prices rose slowest, when prices outran wages, and how both respond to GDP growth in the same and
the following year. Every operator is a function from DataFrames to a DataFrame built from
Spark's own expressions, with exact decimal rounding, and works on one series or many at once.
"""

__version__ = "0.1.0"
