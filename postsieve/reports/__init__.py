"""Read-only summaries of runs, searches, files and the job market."""
