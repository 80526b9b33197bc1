"""Authorship e-mail analytics on Spark.

The library builds a fractionally weighted authorship x country x e-mail fact table from bibliographic tables and
reports how scholarly authors use institutional and non-institutional e-mail addresses: by year, field, country,
language, publisher, open-access and retraction status, plus data-quality checks on the inputs.

Every operator is a function from DataFrames to a DataFrame built from Spark's own expressions, joins, windows and
aggregations, so the same code runs on a laptop sample and on a cluster.
"""

__version__ = "0.1.0"
