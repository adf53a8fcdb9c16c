"""Readers and writers: landed rows, snapshot CSV folders, keyed tables, the model registry."""
