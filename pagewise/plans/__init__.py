"""Runnable jobs: per-folder queries, the file-to-file job and table upserts."""
