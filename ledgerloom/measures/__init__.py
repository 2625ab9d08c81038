"""Business measures that analysts evaluate under any grouping and filter of the star schema."""
