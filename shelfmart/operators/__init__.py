"""Domain-agnostic DataFrame operators for dimensional models, parameterized by column name."""
