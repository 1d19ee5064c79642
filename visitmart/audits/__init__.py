"""Data quality reports on raw deliveries, records dropped during loading, and star schema inaccuracies."""
