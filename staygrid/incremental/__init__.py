"""Incremental updates to stored tables, without a full rebuild.

Every merge compares against the table's current state, so duplicate, late and out-of-order batches are safe.
"""
