"""The mart layer: a star schema with five dimensions and one fact table, plus related views."""
