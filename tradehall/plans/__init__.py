"""Multi-job workflows: startup, import, table maintenance and trial runs on an extract."""
