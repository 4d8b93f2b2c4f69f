"""Batch jobs that validate inputs, run plans and write the results to an output directory."""
