"""Row-set operators: marks and increments, reports, quality checks, estimates and the
current-state merge.  All are DataFrame-in, DataFrame-out."""
