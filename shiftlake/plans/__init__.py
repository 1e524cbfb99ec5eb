"""Idempotent jobs that update a warehouse. An interrupted job can safely be rerun."""
