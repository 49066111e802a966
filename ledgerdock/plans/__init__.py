"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

The data folder is never modified. Queries that load or publish data write to a scratch warehouse
under the session's checkpoint folder, seeded with the data folder's stored tables.
"""
