"""DataFrame-to-DataFrame transformations. None of them reads from or writes to the data lake."""
