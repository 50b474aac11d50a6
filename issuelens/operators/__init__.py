"""DataFrame operators: staging, summaries, merges, checks and report panels."""
