"""Named end-to-end queries over a folder of landed tables.

Every function takes (spark, root), where `root` holds one Parquet dataset
per landed table (``<root>/startup_msgs.parquet`` and so on), and returns a
DataFrame. Constants ending in ``_SQL`` state the same result in DuckDB SQL
over views named like the tables; the test suite compares the two."""
