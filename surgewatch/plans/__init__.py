"""Whole jobs: compositions of operators over a folder of tables, stage
storage, checkpointing and resumable runs."""
