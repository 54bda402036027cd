"""Business rules as Column expressions. Input columns are passed by name."""
