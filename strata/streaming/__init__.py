"""Structured Streaming jobs: landing lines into Bronze and applying change files.

Both read files as they land in a folder. The streaming checkpoint records
which files were consumed, so a stopped job restarts where it left off.
"""

from strata.streaming.bronze import stream_bronze, stream_ingest_bronze
from strata.streaming.changes import stream_cdc, stream_cdc_apply

__all__ = ["stream_bronze", "stream_cdc", "stream_cdc_apply", "stream_ingest_bronze"]
