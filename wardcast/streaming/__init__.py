"""Structured Streaming jobs that keep warehouse tables up to date.

Each function starts a stream and returns its `StreamingQuery`. By default the stream processes the available data and
stops; with `every="1 minute"` it keeps running at that trigger interval. On restart it resumes from its checkpoint and
replays any interrupted batch without data loss or duplicates. No watermarks are used, as late rows must not be dropped.
"""
