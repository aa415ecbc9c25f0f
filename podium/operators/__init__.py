"""Reusable DataFrame shapes: roll-ups, top-k, treated-versus-control arms."""
from podium.operators.rollup import distinct_counts, distinct_per_period_total, two_level_rollup

__all__ = [
    
    
    "distinct_counts", "distinct_per_period_total", "two_level_rollup",
]
