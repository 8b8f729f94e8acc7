"""DataFrame-to-DataFrame steps of the daily job, grouped by concern."""
