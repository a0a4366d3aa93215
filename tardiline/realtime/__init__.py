"""Derive observed delays from sequences of realtime snapshots."""
