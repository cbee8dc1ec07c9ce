FROM null_violations
