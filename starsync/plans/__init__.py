"""The warehouse jobs: staging, calendar, the load loop and the queries over its results."""
