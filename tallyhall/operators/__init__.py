"""Generic DataFrame operators: dedup, numbering, dimensions, periods, drill-across, quality checks."""
