"""Column expressions shared by the jobs: ids, hashes, time parsing, exact rates, labels."""
