"""Readers and writers: raw tables, marts, the order lake and checkpoints."""
