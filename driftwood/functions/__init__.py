"""Column expressions used inside the jobs: text, log fields, time and numbers."""
