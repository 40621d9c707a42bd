"""DataFrame transformations shared by queries, jobs and streams."""
