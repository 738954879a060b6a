"""Approximate reports for dashboards at full scale: sketches, quantiles and samples."""
