"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries are grouped by topic. The ``.sql`` files next to each topic's ``queries.py`` are reference
implementations in plain SQL; the tests check that the Spark code produces the same results.
"""
