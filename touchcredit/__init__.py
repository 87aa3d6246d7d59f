"""Touch-based marketing attribution on Spark.

Cleans touch, order and ad-spend tables, rebuilds each buyer's path to
purchase, splits order value along it under five credit rules and reports
return on ad spend, CPM and cost per buyer, with data-quality checks.
"""

__version__ = "0.1.0"
