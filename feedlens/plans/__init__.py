"""Ready-to-run queries: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder of Parquet tables (feed_records, relay_lines,
archive_lines). Every query reads those tables, so its work grows with them.
"""
