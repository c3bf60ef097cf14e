"""Warehouse jobs that compose operators into lazy views, materialized stages and incremental loads."""
