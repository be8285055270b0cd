"""Statistical models fitted to every country's weekly totals."""
