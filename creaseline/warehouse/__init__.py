"""The cleaned (silver) tables, the star schema (gold) and their maintenance."""
