"""Readers and writers: source tables, CSV and text landings, Parquet
warehouse tables, single-file report export, JDBC and the table catalog."""
