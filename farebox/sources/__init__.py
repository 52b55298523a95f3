"""Readers and writers: lake files, lookups, typed raw loads and stored tables."""
