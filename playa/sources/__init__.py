"""Readers for raw input: Parquet feeds, landed files, drought JSON and zipped shapefiles.

A landed file is called an object. Object DataFrames have the columns ``object_key``, ``last_modified``
and ``payload``, whether they are read from a folder of files or from a bronze table.
"""
