"""Readers and writers: warehouse tables (Parquet, JDBC), frame messages (Kafka, files), image folders."""
