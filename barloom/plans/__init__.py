"""Batch jobs: each reads its inputs, runs operators and writes named tables to an output directory."""
