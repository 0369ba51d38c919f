"""Column expressions shared by the staging jobs and the marts."""
