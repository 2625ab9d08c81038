"""Clean the exports, load them into the star schema, and validate the result."""
