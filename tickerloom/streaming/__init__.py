"""Streaming jobs that incrementally update tables as files arrive in a source table's directory.

Corrections can arrive years late and must never be dropped, so these jobs use no watermarks.
Per-bar and per-delivery state is therefore persisted in tables rather than in executor state.
"""
