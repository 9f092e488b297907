"""Product extraction and price reporting for JSON catalogue feeds."""
