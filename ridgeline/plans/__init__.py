"""The sales warehouse: silver cleansing, the gold star, reports and quality checks."""
