"""DataFrame transformations shared by streaming jobs, batch jobs and reports."""
