"""Readers and writers for warehouse tables, object listings, CSV shards and JSON documents."""
