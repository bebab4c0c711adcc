"""Staging layer: raw feeds cleaned, typed and deduplicated to their latest state."""
