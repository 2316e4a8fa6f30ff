"""DataFrame-to-DataFrame steps: cleaning, statistics, trends, activity, audits, changes, models."""
