"""Batch jobs that read inputs, apply the plans and write outputs. All are safe to rerun."""
