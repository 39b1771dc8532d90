"""Jobs over loaded trips: reports, data-quality checks, loads, sketches, models."""
