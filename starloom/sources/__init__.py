"""Readers and writers: Parquet tables, the relational source, landed files
and the versioned warehouse folder."""
