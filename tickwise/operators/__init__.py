"""DataFrame-to-DataFrame operators: cleaning, indicators, reshaping, reports, quality and monitoring."""
