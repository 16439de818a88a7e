"""Gap filling across time, the variable hierarchy and scales, with accuracy metrics for the filled values."""
