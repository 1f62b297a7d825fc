"""Structured Streaming forms of the feed and request jobs.

Each job reads a streaming source (files landing in a folder), keeps its
progress and state in a checkpoint location, and writes through sinks that
are idempotent per micro-batch, so stops and restarts neither lose nor
repeat rows.
"""
