"""DataFrame -> DataFrame transforms over game logs and box scores."""
