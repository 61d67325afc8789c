"""Readers and writers: catalog tables, the sidecar store and manifests."""
