"""DataFrame operators: staging, marts, checks and reports."""
