"""Composed jobs: rosters, agency reports, the monthly run and named jobs."""
