"""Readers and writers for landed tables, the store, archives, snapshots and exports."""
