"""starloom: dimensional modelling on Spark.

Turns raw activity files into star schemas and answers questions over them:
readers and typed staging (``sources``), column functions (``functions``),
reusable relational steps and load modes (``operators``), the music and shop
star builders, reports and whole jobs (``plans``), and file-stream loads
(``streaming``).  Every step is a DataFrame transformation that Spark plans
and distributes; only check results and key maxima reach the driver.
"""

__version__ = "0.1.0"
