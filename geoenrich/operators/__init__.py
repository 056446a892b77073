"""DataFrame operators: each takes and returns a DataFrame and adds to one lazy plan."""
