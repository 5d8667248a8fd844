"""DataFrame transformations that take their inputs as arguments and are independent of source and sink locations."""
