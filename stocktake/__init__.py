"""stocktake: inventory analytics on Spark DataFrames.

Loads category, product, employee and stock-count tables, assigns dense keys,
checks keys and business rules as distributed jobs, and produces price lists,
monthly stock reports, previous-count comparisons and an up/same/down stock
indicator, as DataFrame functions and as Spark SQL views and functions.
"""

__version__ = "0.1.0"
