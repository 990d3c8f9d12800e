"""Reading and writing: raw feeds, raw CSV lines, stored datasets, working storage."""
