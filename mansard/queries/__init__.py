"""Predefined queries: functions that take ``(spark, folder)`` and read a folder of Parquet tables.

The folder contains the warehouse tables in ``mansard.model.TABLE_SCHEMAS`` and three inputs:
``raw_listings`` (the raw feed), ``staged_listings`` (deliveries waiting to be loaded) and
``api_requests`` (the search service's request log). One query cleans order lines from ``lineitem``
to demonstrate a cleaning policy for data other than listings.

Each module has a ``_sql`` counterpart with equivalent DuckDB SQL, used as a reference in tests.
"""
