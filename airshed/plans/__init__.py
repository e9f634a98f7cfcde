"""Predefined pipelines that take a session and a directory of exported tables.

Each plan returns a DataFrame and only wires library code to the tables and to the dates in
:mod:`airshed.plans.setting`. The exported tables are read-only; any output is written to a new
directory on shared storage. Each module has a ``MODULE_sql`` counterpart that computes the same
results independently in DuckDB SQL.
"""
