"""Column expressions for row-level logic on titles, headlines, pages and feed lines."""
