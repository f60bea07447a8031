"""Batch jobs that persist their results to a directory. Each can be interrupted at any point and safely rerun."""
