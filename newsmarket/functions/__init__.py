"""Column expressions shared by the jobs: text, dates, URLs and scoring."""
