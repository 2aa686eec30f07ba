"""DataFrame transformations that implement the business logic of the jobs."""
