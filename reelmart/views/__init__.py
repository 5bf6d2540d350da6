"""The nine analytical views over the star schema."""
