"""Multi-stage plans over stored tables: the full refresh, view publishing,
incremental merges and layout maintenance."""
