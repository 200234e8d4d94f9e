"""Models for job postings, with both training and inference running on Spark."""
