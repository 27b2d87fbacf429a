"""Readers and writers for encounter tables, catalogs and warehouse tables."""
