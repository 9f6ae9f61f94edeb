"""Runnable jobs: batch reports and tables (``batch``) and streaming jobs (``streams``)."""
