"""Structured Streaming jobs that keep warehouse tables up to date.

No job sets a watermark, so late data is never dropped. The final tables are the same regardless of
batch boundaries, arrival order or restarts.
"""
