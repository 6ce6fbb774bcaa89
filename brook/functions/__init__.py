"""Column expressions shared by the jobs: parsing, tokenizing, rendering, time."""
