"""Where data comes from and goes to: raw feeds, JSON records, stored tables."""
