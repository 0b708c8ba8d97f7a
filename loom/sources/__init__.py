"""Readers, writers and stored tables: Parquet tables with fixed schemas,
headerless delimited text, adjacency lines, stage tables that let a job resume,
and keyed tables that take each batch once."""
