"""Readers and writers: source tables, report snapshots, returned tracker files."""
