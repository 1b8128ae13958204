"""Column expressions shared by all jobs: parsing, rounding, labels and text keys."""
