"""Named queries over a data folder.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` with their fixed schemas and returns a lazy DataFrame. Jobs
that write files, keep stage tables or run streams put them under the
session's scratch folder (``spark.checkpoint.dir``). Module constants ending
in ``_SQL`` state the same results in DuckDB SQL over tables registered under
their names; the tests compare the two.
"""
