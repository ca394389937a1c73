"""Jobs that modify stored data: loads, deletions, restatements and publishing."""
