"""Queries: compositions of the operators, each with a job that reads a folder of tables."""
