"""Approximate aggregations using bounded-size sketches, for when exact results would shuffle all sales."""
