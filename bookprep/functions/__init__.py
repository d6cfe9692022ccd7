"""Column-level building blocks: dates, status and month codes, text normalisation, numbers."""
