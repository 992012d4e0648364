"""Data quality reports for the feed and its upstream scrapers."""
