"""Approximate aggregates from mergeable sketches, where exact results need a large shuffle."""
