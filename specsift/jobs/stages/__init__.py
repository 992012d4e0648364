"""Jobs that run each cleaning stage in isolation, to inspect its effect on the feed."""
