"""Structured Streaming rollups and quarantine with restartable checkpoints."""

from rigsense.streaming.quarantine import read_clean, read_quarantine, run_quarantine

__all__ = [
    
     "read_clean",
    "read_quarantine",
    "run_quarantine",
]
